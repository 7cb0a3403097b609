"""Embeddings projected on their strongest independent directions, each scaled to unit variance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.operators.keys import assign_keys
from orderstar.session import stored

COMPONENTS = 4
# Steps per unit to which entries are rounded down, so that sums are exact and equal vectors are found.
STEPS = 256
# Entries of one matrix block (4 MB of doubles).
_BLOCK_ENTRIES = 1 << 19
# Directions with a smaller share of the largest variance hold rounding errors only.
_LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors: their number, sums, variances and the projection."""

    n: int
    sums: list[int]
    variances: np.ndarray  # of each component, largest first
    total: float           # variance over all dimensions
    matrix: np.ndarray     # dimensions x components; zero where there is no variance
    identity_error: float | None


def grid_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", steps: int = STEPS) -> DataFrame:
    """(vec_id, x): entries in whole steps, for the rows whose vector has only finite entries."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return rows.where(finite).select(F.col(vec_id).alias("vec_id"),
                                     F.transform(v, lambda c: F.floor(steps * c).cast("long")).alias("x"))


def _blocks(vectors: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """The centred ``x`` of every row as distributed blocks; ``at`` numbers the rows from 0."""
    centre = F.array(*[F.lit(float(m)) for m in mean])
    centred = vectors.select("at", array_to_vector(F.zip_with("x", centre, lambda a, b: a - b)).alias("v"))
    rows = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "v"), numCols=len(mean))
    return rows.toBlockMatrix(max(1, _BLOCK_ENTRIES // len(mean)), len(mean))


def _gram(m: BlockMatrix) -> np.ndarray:
    """The matrix transposed times itself; its row blocks are shared out over tasks and their products added."""
    splits = -(-m.numRows() // m.rowsPerBlock)
    product = m.transpose()._java_matrix_wrapper.call("multiply", m._java_matrix_wrapper._java_model, min(splits, 1000))
    return BlockMatrix(product, m.colsPerBlock, m.colsPerBlock).toLocalMatrix().toArray()


def _times(m: BlockMatrix, small: np.ndarray) -> BlockMatrix:
    spark = SparkSession.active()
    rows = spark.createDataFrame([(i, Vectors.dense(r)) for i, r in enumerate(small.tolist())], ["at", "v"])
    return m.multiply(IndexedRowMatrix(rows, *small.shape).toBlockMatrix(*small.shape))


def fit_whitening(vectors: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Learn the projection from ``vectors`` (column ``x``), each distinct one counted once.

    The scatter matrix is a product of distributed blocks; only it, dimensions
    squared, is taken apart on the driver.
    """
    distinct = assign_keys(vectors.select("x").distinct(), "x", "at").withColumn("at", F.col("at") - 1)
    distinct = stored(distinct)
    sums = [0] * dims
    for i, total in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect():
        sums[i] = total
    n = distinct.count()
    blocks = _blocks(distinct, np.array(sums, float) / n)
    covariance = _gram(blocks) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    directions = directions * np.where(directions[np.abs(directions).argmax(axis=0), range(len(values))] < 0, -1, 1)
    varies = values > _LEAST_VARIANCE * max(values[0], 0)
    matrix = np.where(varies, directions / np.sqrt(np.where(varies, values, 1)), 0)
    error = None
    if varies.any():
        whitened = _gram(_times(blocks, matrix[:, varies])) / n
        error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return Whitening(n, sums, np.where(varies, values, 0), float(np.trace(covariance)), matrix, error)


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector on the ``components`` directions of largest variance, scaled to unit variance.

    Entries are rounded down to steps of 1/256. Mean and directions come from
    the distinct vectors, so copies have no weight of their own. Returns one row
    per vector: ``vec_id``, ``x`` (entries in steps), ``whitened`` (one value per
    component, by falling variance, null where there is none), ``deviation``
    (squared distance from the mean, times ``n`` squared, exact), and for all
    rows alike ``n`` distinct vectors, ``explained`` (each component's share of
    the variance) and ``identity_error`` (largest difference between the
    covariance of the whitened distinct vectors and the identity matrix).

    Vectors that are null or empty, hold null or non-finite entries, or have
    another length than most, take no part. Null and repeated ids stay. Other
    columns are ignored.
    """
    own = grid_vectors(rows, vec_id, vector)
    common = (own.groupBy(F.size("x").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first())
    schema = ("vec_id long, x array<long>, whitened array<double>, deviation decimal(38,0), n long, "
              "explained array<double>, identity_error double")
    if common is None:
        return rows.sparkSession.createDataFrame([], schema)
    own = stored(assign_keys(own.where(F.size("x") == common["n"]), "vec_id", "at").withColumn("at", F.col("at") - 1))
    fit = fit_whitening(own, common["n"], components)
    projected = _times(_blocks(own, np.array(fit.sums, float) / fit.n), fit.matrix).toIndexedRowMatrix()
    values = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("at", "v")
    values = values.select("at", vector_to_array("v").alias("w"))
    varies = F.array(*[F.lit(bool(v > 0)) for v in fit.variances])
    whole, zero = "decimal(38,0)", F.lit(0).cast("decimal(38,0)")
    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in fit.sums]), lambda a, s: (fit.n * a - s).cast("decimal(19,0)"))
    shares = [float(v / fit.total) if fit.total else None for v in fit.variances]
    return own.join(values, "at").select(
        F.col("vec_id").cast("long").alias("vec_id"), "x", F.zip_with("w", varies, lambda v, ok: F.when(ok, v)).alias("whitened"),
        F.aggregate(apart, zero, lambda total, d: (total + d * d).cast(whole)).alias("deviation"), F.lit(fit.n).cast("long").alias("n"),
        F.array(*[F.lit(s).cast("double") for s in shares]).alias("explained"),
        F.lit(fit.identity_error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four strongest directions, one row per vector and component."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    parts = F.arrays_zip(F.col("whitened"), F.col("explained"))
    return (found.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", F.posexplode(parts))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"))
