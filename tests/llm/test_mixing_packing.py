"""Source mixing and sequence packing: sums, limits and exact round trips. All texts are made up."""

import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from odd import no_documents, odd_documents
from orderstar.llm import mixing, packing


def test_targets_stop_at_the_limit_and_reshare_the_excess():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1], 450, 2) == pytest.approx([200, 166.6667, 83.3333], rel=1e-5)
    assert mixing.target_sizes([10, 1000, 0], [5, 2, 1], 1515, 2) == pytest.approx([20, 1495, 0])
    assert mixing.target_sizes([], [], 0, 2) == []


def test_permutation_visits_every_index_once():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_shards_add_up_to_the_totals():
    slots = [700, 0, 333, 41]
    shards = [mixing.shard_counts(slots, i, 100, 9) for i in range(11)]
    assert sum(c for c, _ in shards).tolist() == slots
    assert all(c.sum() == 100 for c, _ in shards[:-1])
    assert all((shards[i][1] + shards[i][0] == shards[i + 1][1]).all() for i in range(10))


def test_draws_are_fair_and_exact_at_every_size():
    count = np.array([7, 0, 5, 3])
    drawn = np.array([mixing.draw_counts(np.random.default_rng([1, i]), count, 6) for i in range(20_000)])
    assert (drawn.sum(axis=1) == 6).all() and (drawn <= count).all() and (drawn >= 0).all()
    assert drawn.mean(axis=0) == pytest.approx(count * 6 / 15, abs=0.03)
    assert drawn.var(axis=0) == pytest.approx(6 * 9 / 14 * count / 15 * (1 - count / 15), abs=0.05)
    huge = np.array([5 * 10**12, 10**12, 3])
    halves = [mixing.draw_counts(np.random.default_rng(i), huge, 3 * 10**12) for i in range(20)]
    assert all(h.sum() == 3 * 10**12 and (h <= huge).all() for h in halves)
    assert len({int(h[0]) for h in halves}) == 20


def made_up_corpus(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(rng.choice([0, 3, 40, 700, 9_000]))), rng.choice(["b", "a", "a", "c", None]))
            for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_mix_takes_the_target_and_repeats_no_document_more_than_twice(spark):
    docs = made_up_corpus(spark)
    found = mixing.mixed_sizes(docs).collect()
    assert len(found) == 400
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mixed_sizes(docs.repartition(9)).collect()), key=str)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        own = r["source_size"]
    assert size[found[-1]["source"]] == own
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    expected = mixing.target_sizes([size[s] for s in weights], list(weights.values()), 1.5 * sum(size.values()), 2)
    assert [target[s] for s in weights] == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 1 + size[s] / 1_000 for s in weights)


def test_mixed_texts_hold_the_words_taken(spark):
    docs = made_up_corpus(spark)
    taken = {r["doc_id"]: r["taken"] for r in mixing.mixed_sizes(docs).collect() if r["taken"]}
    words = defaultdict(int)
    whole = {r["doc_id"]: r["text"].split() for r in docs.collect()}
    for r in mixing.mix_documents(docs).collect():
        own = r["text"].split()
        words[r["doc_id"]] += len(own)
        assert len(set(own)) == len(own) and set(own) <= set(whole[r["doc_id"]])
    assert words == taken


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_mix_of_odd_tables(spark, make):
    docs = make(spark)
    assert mixing.mixed_sizes(docs).count() == docs.count()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("text is null").count() == 0


def byte_tokenizer() -> str:
    """A small byte-level tokenizer: an end id, all bytes, then a few merges."""
    merges = [("t", "h"), ("th", "e"), ("Ġ", "the"), ("a", "n"), ("an", "d"), ("Ġ", "and"), ("Ġ", "Ġ")]
    names = ["<|none|>", "<|endoftext|>", *sorted(pre_tokenizers.ByteLevel.alphabet()), *("".join(m) for m in merges)]
    t = Tokenizer(models.BPE({n: i for i, n in enumerate(names)}, merges))
    t.pre_tokenizer, t.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    t.add_special_tokens(["<|none|>", "<|endoftext|>"])
    return t.to_str()


def check_packed(docs, rows, definition, capacity):
    """Every id of every row lies in one piece, and pieces fill their sequences without gaps."""
    tokenizer = Tokenizer.from_str(definition)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["row_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    found = []
    for own in pieces.values():
        own.sort(key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"]
        found.append((str(own[0]["doc_id"]), [(r["start"], r["length"], r["ids_crc32"]) for r in own]))
    expected = []
    for d in docs:
        ids = np.array(tokenizer.encode(d["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((str(d["doc_id"]), ids))
    totals = sorted((i, p[-1][0] + p[-1][1]) for i, p in found)
    assert totals == sorted((i, len(ids)) for i, ids in expected)
    for doc_id, own in found:
        assert any(i == doc_id and all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in own) for i, ids in expected)
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) <= capacity


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_is_an_exact_round_trip(spark, capacity):
    definition = byte_tokenizer()
    docs = odd_documents(spark).where("doc_id is null or doc_id <> 6").unionByName(
        made_up_corpus(spark).where("doc_id < 60"), allowMissingColumns=True)
    rows = packing.pack(docs, definition, capacity=capacity).collect()
    check_packed(docs.collect(), rows, definition, capacity)
    sequences = len({r["sequence_id"] for r in rows})
    assert sum(r["length"] for r in rows) >= 0.95 * (sequences - 2) * capacity
    assert packing.pack(no_documents(spark), definition).count() == 0


def test_very_short_documents_leave_little_padding(spark):
    docs = spark.range(50_000, numPartitions=8).selectExpr("id AS doc_id", "'a b cd' AS text")
    rows = packing.pack(docs, byte_tokenizer())
    found = rows.selectExpr("sum(length) AS tokens", "count(distinct sequence_id) AS sequences", "max(length) AS longest").first()
    assert (found["tokens"], found["longest"]) == (350_000, 7)
    assert found["tokens"] >= 0.95 * found["sequences"] * packing.CAPACITY


def test_ids_equal_those_of_the_tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    definition = packing.read_tokenizer()
    tokenizer, fast = Tokenizer.from_str(definition), packing.load_tokenizer(definition)
    rng = random.Random(5)
    signs = "abc THE '\" 's 'LL \t\n\r 0123 ½²٣ éÉßñ 中文字   ​﻿ \U0001F600 é .,;!?-_<|>[]{} \0"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 80))) for _ in range(3_000)]
    texts += [*json.loads(definition)["model"]["vocab"]][::97]
    texts += ["a" * 300_000, " " * 300_000, "\n " * 100_000 + "x", "<|endoftext|> and <pad> </s>", "é" * 100_000]
    texts += [t["content"] + " x " + t["content"] for t in json.loads(definition).get("added_tokens", [])]
    for text in texts:
        assert fast.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids, text[:99]
