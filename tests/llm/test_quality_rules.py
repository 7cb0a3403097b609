"""Counts against a plain version, and verdicts on made-up and labelled documents."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from odd import no_documents, odd_documents
from orderstar.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows, repeated = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            repeated.update(p + j for p in places for j in range(8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_the_plain_version(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "the", "é|", "#x", "\n", "\v", "\x85", "\U0001F600"], k=rng.randint(0, n)))
             for n in (5, 9, 20, 60, 300) for _ in range(12)]
    texts += [None, "", "  \n ", "\r\nx\r\nx\n x", "one two three four five six seven eight " * 3, "same " * 40_000,
              " ".join(map(str, range(150_000))) + " " + " ".join(map(str, range(9)))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: tuple(r[c] for c in quality_rules.COUNTS[:5]) for r in quality_rules.count_features(rows).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_odd_rows_are_all_judged(spark, make):
    docs = make(spark)
    found = quality_rules.judge_quality(docs).collect()
    assert len(found) == docs.count()
    assert all(r["base_failed"] and not r["kept"] for r in found if r["n_words"] == 0)


def test_verdicts_agree_with_labels_never_seen(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    found = (quality_rules.judge_quality(docs).select("doc_id", "n_words", "kept").join(labels, "doc_id")
             .where("n_words >= 20").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    kept = {r[0]: r[1] for r in found.collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05
