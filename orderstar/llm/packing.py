"""Packing of tokenized documents into fixed-length sequences by harmonic classes."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.session import cut

CAPACITY = 2048
END_ID = 1
# Pieces of at most capacity / MOST_PER_BIN tokens share the last class.
MOST_PER_BIN = 64
# Tasks of the first pass whose unfilled bins meet in one task of the second.
WORKERS_PER_GROUP = 64

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SCHEMA = ("doc_id long, row_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the text of its ``tokenizer.json``, with the ids that file gives."""
    model = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, then one or two that fit their class closely."""
    full, rest = divmod(tokens, capacity)
    pieces = [capacity] * full
    if rest:
        count = capacity // rest
        if count < MOST_PER_BIN and (capacity // count - rest) * MOST_PER_BIN > capacity:
            pieces.append(capacity // (count + 1))
            rest -= pieces[-1]
        pieces.append(rest)
    return pieces


def _fill_classes(definition: str, capacity: int):
    """Tokenize, cut and pack the documents of one task.

    Class k's bins take k pieces of at most capacity / k; those of the last
    class, whose pieces can be much shorter, take pieces until one doesn't fit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(definition).encode_to_numpy
        task, sequence, row = TaskContext.get().partitionId() << 33, 0, 0
        open_bins: dict[int, list[tuple]] = {}
        shortest = 0  # tokens in the open bin of the last class
        for b in batches:
            out = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids = np.append(encode(text or "", allowed_special="all"), END_ID).astype("<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity):
                    piece = (doc_id, task + row, start, length, zlib.crc32(ids[start:start + length]), len(ids))
                    start += length
                    count = min(MOST_PER_BIN, capacity // length)
                    if count == MOST_PER_BIN:
                        if shortest + length > capacity:
                            out += _placed(open_bins.pop(count), task + sequence)
                            sequence, shortest = sequence + 1, 0
                        shortest += length
                    bin_ = open_bins.setdefault(count, [])
                    bin_.append(piece)
                    if len(bin_) == count < MOST_PER_BIN:
                        out += _placed(open_bins.pop(count), task + sequence)
                        sequence += 1
                row += 1
            yield _batch(out)
        yield _batch([(*p, None, None) for bin_ in open_bins.values() for p in bin_])
    return run


def _placed(pieces: list[tuple], sequence: int) -> list[tuple]:
    offsets = np.cumsum([0, *(p[3] for p in pieces)]).tolist()
    return [(*p, sequence, o) for p, o in zip(pieces, offsets)]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)


def _best_fit(capacity: int):
    """Pack one group of pieces: longest first, each into the fullest sequence with room."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        pieces = sorted(zip(*(c.to_pylist() for c in table.columns[:6])), key=lambda p: (-p[3], p[1], p[2]))
        room: list[list[list]] = [[] for _ in range(capacity + 1)]
        usable, bins = 0, []
        for p in pieces:
            fits = usable >> p[3]
            if fits:
                left = p[3] + (fits & -fits).bit_length() - 1
                bin_ = room[left].pop()
                if not room[left]:
                    usable ^= 1 << left
            else:
                left, bin_ = capacity, []
                bins.append(bin_)
            bin_.append(p)
            room[left - p[3]].append(bin_)
            usable |= 1 << (left - p[3])
        first = (1 << 62) + (key[0].as_py() << 33)
        return pa.Table.from_batches([_batch([r for i, x in enumerate(bins) for r in _placed(x, first + i)])])
    return run


def pack(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces of sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the text of a byte-level BPE ``tokenizer.json``. A
    document is its ids and an end id; a null text has the end id alone.
    Returns one row per piece: ``doc_id``, ``row_id`` (tells rows with equal or
    null doc_id apart), ``start`` in the document, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Every task fills bins on its own: class k holds pieces between capacity /
    (k + 1) and capacity / k long, k to a bin; the last class holds all shorter
    ones, as many to a bin as fit. A document's end is cut once if that makes
    both parts fit their classes. A task leaves at most one open bin in each of
    its 64 classes; those of 64 tasks are packed together by best fit, which
    leaves about one sequence with room per group.
    """
    pieces = cut(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
                 .mapInArrow(_fill_classes(tokenizer_json, capacity), _SCHEMA))
    group = F.shiftright(F.shiftright("row_id", 33), WORKERS_PER_GROUP.bit_length() - 1)
    rest = pieces.where("sequence_id is null").groupBy(group.alias("workers")).applyInArrow(_best_fit(capacity), _SCHEMA)
    return pieces.where("sequence_id is not null").unionByName(rest)


def read_tokenizer(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a tokenizer file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), read_tokenizer())
