"""Vectorized work on many texts at once, held as one array of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 21
_ODD = 0x9E3779B97F4A7C15
_BASE = np.uint64(_ODD)
_INVERSE = np.uint64(pow(_ODD, -1, 1 << 64))


def chunks(texts: Sequence[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: (index of the first, bytes, offsets).

    Text i of a run is ``bytes[offsets[i]:offsets[i + 1] - 1]``; one space
    follows each text and eight more end the array.
    """
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text) + 1
        if total >= size or i == len(texts) - 1:
            run = texts[first:i + 1]
            data = np.frombuffer(b" ".join(run) + b" " * 9, np.uint8)
            yield first, data, np.cumsum([0, *(len(t) + 1 for t in run)])
            first, total = i + 1, 0


def words(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes for which the 256-entry table ``inside`` is true."""
    mask = inside[data]
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """The first n powers of the hash base and of its inverse, kept for the next call."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            powers = np.full(n + n // 4, base)
            powers[0] = 1
            _powers[i] = np.multiply.accumulate(powers)
    return _powers


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span, the same wherever the span lies."""
    powers, back = _powers_to(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:len(data)])))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one integer with the first byte lowest; seven positions shorter."""
    return np.array(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
