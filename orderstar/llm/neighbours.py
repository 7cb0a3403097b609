"""Approximate nearest neighbours by randomly rotated one-bit codes with error bounds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.llm.labelled import bounded
from orderstar.session import stored

NEIGHBOURS = 10
# Queries sent to the tasks at a time, and vectors read to find the centre.
QUERY_BLOCK = 8_192
CENTRE_SAMPLE = 10_000
# Standard errors that an estimate may be off; 3 leaves out about one true neighbour in a thousand.
ERRORS = 3.0
_TILE = 256


@dataclass(frozen=True)
class Rotation:
    """Centre and random rotation shared by all codes."""

    centre: np.ndarray
    turn: np.ndarray

    @classmethod
    def random(cls, centre: np.ndarray, seed: int = 3) -> Rotation:
        q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(centre), len(centre))))
        return cls(centre, q * np.sign(np.diag(r)))

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed sign bits, distance from the centre, and the code's inner product with the unit vector."""
        y = (x - self.centre) @ self.turn
        norm = np.linalg.norm(y, axis=1)
        return np.packbits(y > 0, axis=1), norm, np.abs(y).sum(axis=1) / np.maximum(norm, 1e-30) / np.sqrt(x.shape[1])


def valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vector has finite components only, and not all of them zero."""
    v = F.col(vector).cast("array<double>")
    good = (F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
            & F.exists(v, lambda x: x != 0))
    return rows.where(F.col(vec_id).isNotNull() & good).select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("vector"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _index(rotation: Rotation):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes, norm, fit = rotation.encode(_matrix(b.column(1), len(rotation.centre)))
            yield pa.record_batch([b.column(0), b.column(1), pa.array([c.tobytes() for c in codes], pa.binary()),
                                   pa.array(norm), pa.array(fit)], names=["vec_id", "vector", "code", "norm", "fit"])
    return run


def _nearest(query: np.ndarray, distance: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k smallest (distance, vec_id) of every query."""
    order = np.lexsort((vec_id, distance, query))
    query = query[order]
    start = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(start, np.diff(np.append(start, len(query))))
    return order[rank < k]


def _search(rotation: Rotation, ids: np.ndarray, queries: np.ndarray, k: int):
    """The k nearest rows of a task for each query of a block."""
    dims = len(rotation.centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = (queries - rotation.centre) @ rotation.turn
        far = np.linalg.norm(turned, axis=1)
        limit = np.full(len(ids), np.inf)
        best = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]  # query, distance, vec_id
        for b in batches:
            for i in range(0, b.num_rows, 4096):
                part = b.slice(i, 4096)
                own, x = part.column(0).to_numpy(), _matrix(part.column(1), dims)
                packed = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(own), -1)
                bits = np.unpackbits(packed, axis=1, count=dims).astype(np.float32) * 2 - 1
                norm, fit = part.column(3).to_numpy(), part.column(4).to_numpy()
                off = ERRORS * np.sqrt(np.maximum(0, 1 - fit ** 2) / max(1, dims - 1)) / np.maximum(fit, 1e-9) * norm
                for q in range(0, len(ids), _TILE):
                    # Inner products of the centred vectors, estimated from the codes alone.
                    inner = (turned[q:q + _TILE].astype(np.float32) @ bits.T) * (norm / np.maximum(fit, 1e-9) / np.sqrt(dims))
                    near = far[q:q + _TILE, None] ** 2 + norm ** 2 - 2 * inner
                    spread = 2 * far[q:q + _TILE, None] * off + 1e-5 * (1 + norm ** 2)
                    bound = limit[q:q + _TILE]
                    if len(own) > k:
                        bound = np.minimum(bound, np.partition(near + spread, k, axis=1)[:, k])
                    at, row = np.nonzero(near - spread <= bound[:, None])
                    at += q
                    other = own[row] != ids[at]
                    at, row = at[other], row[other]
                    exact = np.concatenate([np.empty(0), *(
                        np.sqrt(((queries[at[j:j + 65536]] - x[row[j:j + 65536]]) ** 2).sum(axis=1))
                        for j in range(0, len(at), 65536))])
                    keep = _nearest(at, exact, own[row], k)
                    best = [np.concatenate(p) for p in zip(best, (at[keep], exact[keep], own[row[keep]]))]
                keep = _nearest(*best, k)
                best = [p[keep] for p in best]
                count = np.bincount(best[0], minlength=len(ids))
                worst = np.zeros(len(ids))
                np.maximum.at(worst, best[0], best[1])
                limit = np.where(count >= k, worst ** 2 * (1 + 1e-9), np.inf)
        yield pa.record_batch([pa.array(ids[best[0]]), pa.array(best[2]), pa.array(best[1])],
                              names=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(rows: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                       k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows to every query by Euclidean distance, never the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    distance in double precision; ties go to the smaller id. Queries with fewer
    candidates get them all. Vectors that are null, empty, zero, or hold null or
    non-finite components take no part, nor do those of another length than most.

    All rows are indexed: centred on the mean of a bounded sample, rotated at
    random and reduced to one bit per dimension, with two correction scalars.
    Blocks of at most 8,192 queries go to the tasks that hold the index; there
    the codes give an estimate and an error bound for every inner product, and
    only rows that may be among the nearest are compared exactly. Nothing is
    shuffled but each task's nearest rows. A block's result is stored before the
    next block is read, so the driver holds one block of queries at any time.
    """
    spark, own = rows.sparkSession, valid_vectors(rows, vec_id, vector)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    common = own.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return empty
    dims = common["n"]
    own = own.where(F.size("vector") == dims)
    sample = bounded(own, "vec_id", CENTRE_SAMPLE).select("vector").collect()
    rotation = Rotation.random(np.mean([r[0] for r in sample], axis=0) if sample else np.zeros(dims))
    index = stored(own.mapInArrow(_index(rotation), "vec_id long, vector array<double>, code binary, norm double, fit double"))

    asked = stored(valid_vectors(queries, vec_id, vector).where(F.size("vector") == dims))
    blocks = -(-asked.count() // (QUERY_BLOCK // 2))  # half full on average, as a hash deals the queries out
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = empty
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).collect()
        if block:
            ids, vectors = np.array([r[0] for r in block], np.int64), np.array([r[1] for r in block])
            near = index.mapInArrow(_search(rotation, ids, vectors, k), "query_id long, vec_id long, score double")
            found = found.union(stored(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                                       .select("query_id", "rank", "vec_id", "score")))
    return found


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))
