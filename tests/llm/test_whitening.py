"""Whitened vectors against numpy. All vectors are made up."""

import math

import numpy as np

from orderstar.llm import whitening


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 5) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1_000 + i, vectors[0].tolist(), "x") for i in range(300)]
    rows += [(2_000, None, "x"), (2_001, [1.0, None, *[0.0] * 4], "x"), (2_002, [math.inf, *[0.0] * 5], "x"),
             (2_003, [math.nan, *[0.0] * 5], "x"), (2_004, [], "x"), (2_005, [1.0], "x"), (None, [0.0] * 6, "x"), (7, [0.0] * 6, "x")]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(4)).collect()
    good = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    key = lambda r: (r[0] is None, r[0] or 0, list(r[1]))
    found, good = sorted(found, key=key), sorted(good, key=key)
    fit = np.unique([x for _, x in good], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    expected = (np.array([x for _, x in good]) - sums / n) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([r["whitened"] for r in found])
    assert [(r["vec_id"], r["x"]) for r in found] == [(i, x.tolist()) for i, x in good]
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(np.abs((got * expected).sum(axis=0)), np.abs(got * expected).sum(axis=0))  # one sign for all rows
    assert [int(r["deviation"]) for r in found] == [int(((n * x - sums) ** 2).sum()) for _, x in good]
    assert {r["n"] for r in found} == {n}
    assert np.allclose(found[0]["explained"], values[:-5:-1] / np.trace(covariance))
    assert found[0]["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r["whitened"], r["explained"], int(r["deviation"]), r["n"]) for r in same] == [([None] * 2, [None] * 2, 0, 1)] * 2
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 0.0])], schema)).collect()
    assert sorted(round(r["whitened"][0], 9) for r in line) == [-1, 1] and {r["whitened"][1] for r in line} == {None}
