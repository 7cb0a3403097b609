"""Pairs of lines that share a band value, whatever the batches are."""

import numpy as np
import pyarrow as pa
import pytest

from orderstar.llm import line_dedup


@pytest.mark.parametrize("size", [1, 3, 50, 10_000])
def test_small_groups_are_compared_whole_and_large_ones_stay_connected(size):
    rng = np.random.default_rng(6)
    rows = []
    for group, n in enumerate([1, 2, 4, 4, 8, 60, 3]):
        for key in rng.choice(10_000, n, replace=False):
            rows += [(group << 20 | int(rng.integers(4)), int(key))] * int(rng.integers(1, 4))
    rows.sort()
    batches = [pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows[i:i + size])], names=["band", "key"])
               for i in range(0, len(rows), size)]
    found = {(r["a"], r["b"]) for b in line_dedup._candidates(iter(batches)) for r in b.to_pylist()}
    for group in range(7):
        keys = sorted({k for v, k in rows if v >> 20 == group})
        pairs = {(a, b) for a in keys for b in keys if a < b}
        assert len(keys) > line_dedup.WINDOW + 1 or pairs <= found
        first = next(k for v, k in rows if v >> 20 == group)
        assert {tuple(sorted((first, k))) for k in keys if k != first} <= found
