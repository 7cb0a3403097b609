"""Importance weights and the draw against a plain version. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from odd import no_documents, odd_documents
from orderstar.llm import resampling


def runs(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target):
    own, wanted = (Counter(b for t in texts for b in runs(t)[1]) for texts in ([t for _, t in docs], target))
    total, wanted_total = own.total(), wanted.total()

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((own[b] + 1) * (wanted_total + 10_000))))
    out = {}
    for doc_id, text in docs:
        words, buckets = runs(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        out[doc_id] = [len(words), len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-v[3], k) for k, v in out.items() if v[0] >= 20)
    for rank, (_, doc_id) in enumerate(able[:5 * len(able) // 100], 1):
        out[doc_id][4] = rank
    return out


def test_draw_matches_the_plain_version(spark):
    rng = random.Random(5)
    vocabulary = ["The", "ferry", "é", "naïve", "42", "x1", "harbour", "_", "it's", "ÄÖ", "end.", "\n", "日本語", "w" * 300]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 25, 60, 400])))) for i in range(300)]
    docs += [(300, None), (301, "!!"), (302, " ".join(f"word{i % 7919}" for i in range(200_000))), (303, "one " * 30_000)]
    target = [" ".join(rng.choices(vocabulary[:6], k=50)) for _ in range(20)] + [None]
    found = resampling.draw_by_weight(resampling.importance_weights(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"))).collect()
    assert {r["doc_id"]: [r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == plain_draw(docs, target)


def test_plane_sums_are_sums_of_products():
    rng = np.random.default_rng(1)
    counts, gains = rng.poisson(0.3, (9, 10_000)), rng.integers(-9_000, 9_000, 10_000)
    counts[3] = 0
    counts[4, 7] = 70_000
    assert (resampling.plane_sums(counts, resampling.bit_planes(gains, 15)) == counts @ gains).all()


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_odd_rows_are_all_returned(spark, make):
    docs = make(spark)
    for target in (docs, no_documents(spark)):
        weighed = resampling.importance_weights(docs, target)
        found = resampling.draw_by_weight(weighed, percent=50).collect()
        assert len(found) == docs.count()
        able = sum(r["n_words"] >= 20 for r in found)
        assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, able // 2 + 1))
