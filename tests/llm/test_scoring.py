"""Classifiers, language identification, license scan and neighbour search.

Accuracy is measured on held-out documents; the other texts and vectors are made up.
"""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd import no_documents, odd_documents
from orderstar.llm import language, licenses, neighbours, quality, toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels", "embeddings")}


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int, text string")


def balanced_accuracy(found, truth, label):
    rows = found.where("held_out").join(truth.where(f"{label} is not null"), "doc_id").select(label, "predicted").collect()
    rates = [np.mean([r["predicted"] == y for r in rows if r[label] == y]) for y in (0, 1)]
    return sum(rates) / 2


def test_quality_of_held_out_documents(tables):
    found = quality.quality(tables["documents"], tables["labels"])
    assert balanced_accuracy(found, tables["labels"], "quality") >= 0.9


def test_toxicity_of_held_out_documents(tables):
    found = toxicity.toxicity(tables["documents"], tables["labels"])
    assert balanced_accuracy(found, tables["labels"], "toxic") >= 0.85


def test_language_of_held_out_documents(tables):
    found = language.identify_languages(tables["documents"])
    both = found.where("held_out and lang_pred <> 'und'").join(tables["documents"].where("lang is not null"), "doc_id")
    assert both.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_folds_follow_the_checksum_of_the_id(spark):
    docs = odd_documents(spark)
    for found, folds, held_out in ((quality.quality(docs, labels(spark)), 5, 0), (toxicity.toxicity(docs, labels(spark)), 3, 1),
                                   (language.identify_languages(docs), 4, 2)):
        for r in found.where("doc_id is not null").collect():
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held_out)


@pytest.mark.parametrize("make", [odd_documents, no_documents])
@pytest.mark.parametrize("known", [(), [(i, i % 2, i % 2, "x") for i in range(1, 12)], [(1, None, None, None), (1, 1, 1, "x")]])
def test_scores_of_odd_tables(spark, make, known):
    docs, own = make(spark), labels(spark, known)
    for found, limit in ((quality.quality(docs, own), 0.3), (toxicity.toxicity(docs, own), 0.7)):
        rows = found.collect()
        assert len(rows) == docs.count()
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= limit) for r in rows)
    kept = toxicity.drop_toxic(docs, own)
    assert kept.columns == docs.columns


def test_toxic_rows_go_whatever_their_ids(spark, tables):
    docs, own = tables["documents"], tables["labels"]
    found = toxicity.toxicity(docs, own).where("doc_id is not null")
    bad, good = (found.where(f"predicted = {p}").orderBy("doc_id").first()["doc_id"] for p in (1, 0))
    texts = {r["doc_id"]: r["text"] for r in docs.where(F.col("doc_id").isin(bad, good)).collect()}
    extra = spark.createDataFrame([(None, texts[bad], "toxic"), (bad, texts[good], "clean"), (None, texts[good], "clean")],
                                  "doc_id long, text string, source string")
    both = docs.select("doc_id", "text", F.lit("given").alias("source")).union(extra)
    left = toxicity.drop_toxic(both, own).where("source <> 'given'").select("doc_id", "source").collect()
    assert sorted(map(str, left)) == sorted(map(str, extra.where("source = 'clean'").select("doc_id", "source").collect()))


def test_rare_and_many_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language.fit, "__defaults__", (50,))
    rng, letters = np.random.default_rng(1), list("abcdefghijklmnopqrstuvwxyz")
    words = {f"made-up {i}": ["".join(rng.choice(letters, 6)) for _ in range(30)] for i in range(70)}
    rows = [(lang, " ".join(rng.choice(own, 20))) for i, (lang, own) in enumerate(words.items())
            for _ in range(3_000 if i == 0 else 12)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    found = language.identify_languages(docs).join(docs, "doc_id")
    assert found.where("lang <> lang_pred").count() == 0


def test_texts_without_letters_have_no_language(spark):
    found = language.identify_languages(odd_documents(spark)).collect()
    by_id = {r["doc_id"]: r for r in found if r["doc_id"] is not None}
    assert len(found) == odd_documents(spark).count()
    assert {i for i, r in by_id.items() if r["lang_pred"] == "und"} == {3, 4, 5, 8, 10}
    assert language.identify_languages(no_documents(spark)).count() == 0
    unknown = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language.identify_languages(unknown).collect()} == {"und"}


def test_notices_are_found_wherever_they_stand(spark):
    filler = [f"plain{i}" for i in range(3_000)]
    rows, expected = [], set()
    for n, (name, notice) in enumerate(licenses.NOTICES):
        for at in (0, 700, 3_000):
            rows.append((len(rows), " ".join(filler[:at]) + "\n" + notice.upper() + "\n" + " ".join(filler[at:])))
            expected.add((rows[-1][0], n, name))
    rows += [(900, " ".join(filler)), (901, None), (902, ""), (903, "the MIT License"),
             (904, "Permission is hereby granted, free of charge, to any person who likes boats")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert expected <= {(r["doc_id"], r["notice"], r["license"]) for r in found}
    assert all(r["containment"] >= 0.8 and r["doc_id"] < 900 for r in found)


def test_short_notices_are_found_word_for_word(spark):
    rows = [(1, "A made-up page.\nAll rights  reserved."), (2, "all rights are reserved"), (3, "Licensed under CC BY 4.0."),
            (4, "ALL RIGHTS RESERVED"), (5, "all rights"), (6, "reserved")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["first_word"], r["last_word"]) for r in licenses.license_notices(docs).collect()}
    assert found == {(1, "All rights reserved", 4, 6), (3, "CC-BY-4.0", 0, 5), (4, "All rights reserved", 0, 2)}
    only = licenses.license_notices(docs, notices=[("x", "rights reserved")]).collect()
    assert {r["doc_id"] for r in only} == {1, 4}


def test_notices_in_odd_tables(spark):
    assert licenses.license_notices(odd_documents(spark)).count() == 0
    assert licenses.license_notices(no_documents(spark)).count() == 0


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if i != q][:k]
        out[int(ids[q])] = [(int(ids[i]), float(distance[i])) for i in order]
    return out


def test_neighbours_reach_the_recall_of_brute_force(tables):
    rows = neighbours.valid_vectors(tables["embeddings"], "vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    expected = brute_force(ids, vectors, np.flatnonzero(ids % 20 == 0), 10)
    found = neighbours.nearest_neighbours(tables["embeddings"], tables["embeddings"].where("vec_id % 20 = 0")).collect()
    hits = sum(r["vec_id"] in {i for i, _ in expected[r["query_id"]]} for r in found)
    assert hits >= 0.98 * sum(map(len, expected.values()))


def test_neighbours_are_the_same_in_many_blocks(tables, monkeypatch):
    asked = tables["embeddings"].where("vec_id % 20 = 0")
    at_once = neighbours.nearest_neighbours(tables["embeddings"], asked).toPandas()
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", max(2, asked.count() // 2))
    in_blocks = neighbours.nearest_neighbours(tables["embeddings"], asked).toPandas()
    shared = at_once.merge(in_blocks, on=["query_id", "vec_id"])
    assert len(at_once) == len(in_blocks) and len(shared) >= 0.98 * len(at_once)


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [0.0, 2.0, 0.0]), (4, None), (5, []),
            (6, [0.0, 0.0, 0.0]), (7, [nan, 1.0, 1.0]), (8, [inf, 1.0, 1.0]), (9, [None, 1.0, 1.0]), (None, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    found = [tuple(r) for r in neighbours.nearest_neighbours(df, df.where("vec_id in (0, 4, 6)")).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, pytest.approx(5 ** 0.5))]
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0
