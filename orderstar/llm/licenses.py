"""License notices in texts: MinHash bands over text windows, then exact shingle containment."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.llm.textbytes import chunks, mixed, word_hashes, words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# One minimum to a band. A window around a notice shares at least a quarter of
# their shingles, so 24 bands miss it with probability 0.75 ** 24 = 0.001.
BANDS = 24

# Notices by license; one of fewer than five words is found word for word.
NOTICES: Sequence[tuple[str, str]] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version."),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("All rights reserved", "All rights reserved."),
)

_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_FACTORS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: list[str | None], sizes: Sequence[int] = (SHINGLE_WORDS,)
             ) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """Word shingles of texts: index of the first text, and by size the text, word number and hash of each shingle.

    Words are runs of letters and digits, lower-cased. Texts of fewer words give none.
    """
    for first, data, at in chunks([(t or "").lower().encode() for t in texts]):
        starts, ends = words(data, _WORD)
        hashes = word_hashes(data, starts, ends)
        owner = np.searchsorted(at, starts, side="right") - 1
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        joined, by_size = np.zeros(len(hashes), np.uint64), {}
        for i in range(max(sizes)):
            n = max(0, len(hashes) - i)
            joined = mixed(joined[:n] * np.uint64(31) + hashes[i:i + n])
            if i + 1 in sizes:
                whole = owner[:n] == owner[i:]
                by_size[i + 1] = owner[:n][whole], place[:n][whole], joined[whole]
        yield first, [by_size[size] for size in sizes]


@dataclass
class Templates:
    """Notices as shingle sets, and their minima by band and window size; short notices as one shingle each."""

    notices: Sequence[tuple[str, str]]
    sets: list[frozenset[int]] = field(init=False)
    by_shingle: dict[int, list[int]] = field(init=False)
    minima: dict[int, list[np.ndarray]] = field(init=False)
    short: dict[int, dict[int, list[int]]] = field(init=False)

    def __post_init__(self) -> None:
        found, self.short = [], {}
        for i, (_, text) in enumerate(self.notices):
            (_, by_size), = shingles([text], range(1, SHINGLE_WORDS + 1))
            size = max((n for n, s in enumerate(by_size, 1) if len(s[2])), default=0)
            if not size:
                raise ValueError("a notice needs words")
            if size < SHINGLE_WORDS:
                self.short.setdefault(size, {}).setdefault(int(by_size[size - 1][2][0]), []).append(i)
            found.append(by_size[-1][2])
        self.sets = [frozenset(f.tolist()) for f in found]
        self.by_shingle = {}
        for i, own in enumerate(self.sets):
            for s in own:
                self.by_shingle.setdefault(s, []).append(i)
        self.minima = {}
        for f in filter(len, found):
            bands = self.minima.setdefault(1 << (len(f) - 1).bit_length(), [])
            bands.append(np.array([band_values(f, k).min() for k in range(BANDS)]))

    def near(self, found: np.ndarray) -> np.ndarray:
        """Which shingles lie in or next to a window that shares a band with a notice."""
        close = np.zeros(len(found) + 1, np.int64)
        for k in range(BANDS):
            block, size = band_values(found, k), 1
            for reach in range(max(self.minima, default=0).bit_length()):
                length = 1 << reach
                if length > 2:  # blocks are half as long as the notices sought
                    block = np.minimum(block[::2], np.append(block[1::2], block[-1:])[:len(block[::2])])
                    size *= 2
                if length in self.minima:
                    window = block
                    if length > 1:
                        ends = np.concatenate((block, block[-1:], block[-1:]))
                        window = np.minimum(np.minimum(block, ends[1:-1]), ends[2:])
                    for i in np.flatnonzero(_member(window, np.array([m[k] for m in self.minima[length]]))) * size:
                        close[max(0, i - 2 * length)] += 1
                        close[min(len(found), i + 4 * length)] -= 1
        return np.cumsum(close[:-1]) > 0


def band_values(found: np.ndarray, k: int) -> np.ndarray:
    return (found * _FACTORS[k] >> np.uint64(32)).astype(np.uint32)


def _member(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Like np.isin, fast for few wanted values."""
    maybe = np.zeros(1 << 16, bool)
    maybe[wanted & 0xFFFF] = True
    hit = maybe[values & 0xFFFF]
    hit[hit] = np.isin(values[hit], wanted)
    return hit


def _matches(numbers: list[int], found: list[int], wanted: frozenset[int]) -> Iterator[tuple[int, int, float]]:
    """Stretches of a text that contain enough of a notice: first and last word, and the share contained."""
    reach, i = len(wanted) / CONTAINMENT + SHINGLE_WORDS, 0
    while i < len(numbers):
        j = i
        while j < len(numbers) and numbers[j] < numbers[i] + reach:
            j += 1
        share = len(set(found[i:j])) / len(wanted)
        if share >= CONTAINMENT:
            yield numbers[i], numbers[j - 1] + SHINGLE_WORDS - 1, share
            i = j
        else:
            i += 1


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Every place where a text holds at least 0.8 of a notice's five-word shingles, or all of a shorter notice.

    Returns one row per match: ``doc_id``, ``license``, ``notice`` (its number in
    ``notices``), ``first_word`` and ``last_word`` (from 0) and ``containment``.
    Notices that share wording can match at one place. Texts without a notice,
    null and empty ones give no rows; repeated rows give theirs each.

    Each text is cut into windows one and a half times as long as the notices
    sought, moving on by a third. Those that share a MinHash band with a notice
    are checked exactly. Only the notices are sent to the tasks.
    """
    templates = Templates(notices)

    def scan(batches):
        known = np.array(sorted(templates.by_shingle), np.uint64)
        for b in batches:
            rows = []
            for first, ((owner, number, found), *others) in shingles(b.column(1).to_pylist(), (SHINGLE_WORDS, *templates.short)):
                for (size, wanted), (o, n, s) in zip(templates.short.items(), others):
                    at = np.flatnonzero(_member(s, np.array(list(wanted), np.uint64)))
                    rows += [(first + o[i], t, n[i], n[i] + size - 1, 1.0) for i in at for t in wanted[int(s[i])]]
                if not len(found):
                    continue
                at = np.flatnonzero(templates.near(found))
                at = at[np.isin(found[at], known)]
                hits: dict[tuple[int, int], tuple[list[int], list[int]]] = {}
                for o, n, s in zip(owner[at].tolist(), number[at].tolist(), found[at].tolist()):
                    for t in templates.by_shingle[s]:
                        numbers, own = hits.setdefault((first + o, t), ([], []))
                        numbers.append(n)
                        own.append(s)
                rows += [(i, t, *m) for (i, t), h in hits.items() for m in _matches(*h, templates.sets[t])]
            i, t, start, end, share = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([b.column(0).take(pa.array(i, pa.int64())),
                                   pa.array([templates.notices[x][0] for x in t], pa.string()), pa.array(t, pa.int32()),
                                   pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(share, pa.float64())],
                                  names=["doc_id", "license", "notice", "first_word", "last_word", "containment"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, license string, notice int, first_word long, last_word long, containment double"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, tables_dir, "documents"))
