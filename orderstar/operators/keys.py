"""Gap-free positions 1..N and running totals in a given order, without a single-task window.

A plain ``row_number()`` over an unpartitioned window moves every row to one
task. Here Spark's own range partitioning puts the rows in order over all
tasks; each row's place in its partition, plus the rows in the partitions
before it, is its position. The sorted rows are checkpointed first, so that a
partition computed again after a lost executor keeps its numbers. The plan is
the same for ten rows as for any number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.session import ensure_checkpoint_dir

# monotonically_increasing_id() holds the partition above these bits and the row below.
_ROW_BITS = 33


def _in_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` sorted over all its partitions, with ``_part`` and the place ``_at`` in it, from 0."""
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    return (placed.withColumns({"_part": F.shiftright("_id", _ROW_BITS),
                                "_at": F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))}).drop("_id"))


def _before(parts: DataFrame, values: dict[str, str]) -> DataFrame:
    """Per partition, each value's sum or maximum over the partitions before it; one row per partition."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("_part", *[getattr(F, how)(v).over(earlier).alias("_before_" + v) for v, how in values.items()])


def assign_keys(df: DataFrame, order: str | Sequence[str], key: str) -> DataFrame:
    """Append ``key`` numbering the rows 1..N by ascending ``order``.

    ``order`` (one column or several, compared left to right) must be unique and
    not null, so that the numbering does not depend on the partitions.
    """
    placed = _in_order(df, [order] if isinstance(order, str) else order)
    before = _before(placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")), {"n": "sum"})
    return (placed.join(F.broadcast(before), "_part")
                  .withColumn(key, (F.coalesce("_before_n", F.lit(0)) + F.col("_at") + 1).cast("bigint"))
                  .drop("_part", "_at", "_before_n"))


def running_aggregate(df: DataFrame, order: str | Sequence[str], values: Sequence[str], how: str = "sum",
                      suffix: str = "_running") -> DataFrame:
    """Append running sums or maxima of ``values`` in ascending ``order`` (rows up to and including each).

    ``order`` must be unique.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    placed = _in_order(df, [order] if isinstance(order, str) else order)
    before = _before(placed.groupBy("_part").agg(*[agg(v).alias(v) for v in values]), {v: how for v in values})
    upto = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = placed.withColumns({v + suffix: agg(v).over(upto) for v in values}).join(F.broadcast(before), "_part")

    def total(v: str):
        own, earlier = F.col(v + suffix), F.col("_before_" + v)
        return F.greatest(own, earlier) if how == "max" else F.coalesce(own + earlier, own, earlier)
    return out.withColumns({v + suffix: total(v) for v in values}).drop("_part", "_at", *["_before_" + v for v in values])
