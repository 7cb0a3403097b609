"""Near-duplicate documents by SimHash fingerprints within a small bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.operators.components import connected_components
from orderstar.session import cut, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_BLOCK = 16
_REST = np.uint64((1 << 48) - 1)
_FLIPS = np.array([0, *(1 << i for i in range(48))], dtype=np.uint64)
_TRIPLES = [sum(1 << i for i in c) for c in combinations(range(_BLOCK), 3)]


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text over its lower-cased word shingles.

    A bit is set when it is set in more than half of the shingles' XXH64
    values; repeats count. Fewer words than a shingle make one shingle; no
    words give zero.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    spans = zip(starts[:n].tolist(), (ends[words - 1:] if len(parts) >= words else ends[-1:]).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t, words) for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([b.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                  names=["doc_id", "print"])
    return run


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): the fingerprint of every row's whole text; null counts as empty."""
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(_fingerprints(words), "doc_id long, print long"))


def _rotated(prints: np.ndarray, block) -> np.ndarray:
    """Fingerprints turned so that the 16 bits of ``block`` come on top."""
    low = np.asarray(_BLOCK * (block + 1) % 64, np.uint64)
    return (prints >> low) | (prints << ((np.uint64(64) - low) % np.uint64(64)))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        prints = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for i in range(0, len(prints), 4096):
            part = prints[i:i + 4096]
            for block in range(4):
                near = (_rotated(part, block) & _REST)[:, None] ^ _FLIPS | np.uint64(block << 48)
                yield pa.record_batch([pa.array(near.ravel().view(np.int64)),
                                       pa.array(np.repeat(part, len(_FLIPS)).view(np.int64))],
                                      names=["variant", "print"])


def _links(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within distance 3 that share a variant."""
    if len(key) < 2:
        return prints[:0], prints[:0]
    same = key[1:] == key[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False)
    key, prints = key[shared], prints[shared]
    if not len(key):
        return prints, prints
    turned = _rotated(prints, (key >> np.uint64(48)).astype(np.int64))
    block = (turned >> np.uint64(48)).astype(np.int64)
    run = np.cumsum(np.insert(key[1:] != key[:-1], 0, False)) << _BLOCK
    codes, first, member = np.unique(run | block, return_index=True, return_inverse=True)
    pairs = [(prints, prints[first[member]])]

    def partners(codes: np.ndarray, heads: np.ndarray, masks) -> None:
        for mask in masks:
            other = codes ^ mask
            at = np.minimum(np.searchsorted(codes, other), len(codes) - 1)
            hit = (codes[at] == other) & (other > codes)
            if hit.any():
                pairs.append((heads[hit], heads[at[hit]]))

    partners(codes, prints[first], [1 << i for i in range(_BLOCK)])
    plain = (turned ^ key) & _REST == 0
    codes, order = np.unique((run | block)[plain], return_index=True)
    runs = codes >> _BLOCK
    several = np.isin(runs, runs[1:][runs[1:] == runs[:-1]])
    if several.any():
        partners(codes[several], prints[plain][order][several], _TRIPLES)
    a, b = (np.concatenate(x) for x in zip(*pairs))
    close = (a != b) & (np.bitwise_count(a ^ b) <= MAX_DISTANCE)
    return np.minimum(a, b)[close], np.maximum(a, b)[close]


def _colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each variant's fingerprints; rows come sorted by variant."""
    key = prints = np.empty(0, np.uint64)

    def out(key, prints):
        a, b = _links(key, prints)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for b in batches:
        key = np.concatenate((key, b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)))
        prints = np.concatenate((prints, b.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
        whole = len(key) and np.flatnonzero(key != key[-1])
        done = int(whole[-1]) + 1 if len(key) and len(whole) else 0
        if done:
            yield out(key[:done], prints[:done])
            key, prints = key[done:], prints[done:]
    yield out(key, prints)


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links between distinct 64-bit fingerprints that differ in at most three bits.

    Meet in the middle: two fingerprints at distance two share a variant one
    bit away from both. For distance three, one 16-bit block is left out in
    turn, so that at most two of the differing bits remain. Each fingerprint
    therefore emits 4 x 49 variants, and only equal variants are compared. The
    links returned connect every such pair, directly or through others, and
    grow with the number of fingerprints that share a variant, not with its
    square. At most 49 x 65,536 distinct fingerprints can share one.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows come in, many go out
    return (prints.select("print").distinct().repartition(tasks, "print")
            .mapInArrow(_variants, "variant long, print long")
            .repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(_colliding, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents whose fingerprints are linked at three or fewer bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links. Null and
    wordless texts share the fingerprint zero and are linked like any others.
    Rows with equal text are grouped before any comparison. Null ids never
    name a group unless all its ids are null. Other columns are ignored.
    """
    prints = cut(fingerprints(docs, doc_id, text, words))
    roots = connected_components(near_fingerprints(prints))
    firsts = cut(prints.groupBy("print").agg(F.min("doc_id").alias("first"))
                 .join(roots.toDF("print", "root"), "print", "left")
                 .withColumn("root", F.coalesce("root", "print")))
    groups = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(firsts.join(groups, "root").select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the first row of each group of near duplicates."""
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = near_duplicates(rows.select("row", F.col(f"doc.{text}").alias("text")), "row", words=words)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return rows.join(later, "row", "left_anti").select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
