"""Structured Streaming jobs: change feed merged continuously, monthly revenue kept current.

Both streams keep their progress in a checkpoint folder, so a stopped query
restarts where it stopped. Every micro-batch writes into a folder named after
its batch id and commits it with a marker, so a batch replayed after a failure
overwrites its own output instead of adding it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions import expressions as X
from orderstar.operators import changes as CH
from orderstar.operators import cleaning as C
from orderstar.sources import warehouse as W


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders of committed micro-batches under ``root`` (older than ``before``), oldest first."""
    fs, base = W._fs(spark, root)
    if not fs.exists(base):
        return []
    found = []
    for st in fs.listStatus(base):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith("batch=") and \
                fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, W.COMMIT_MARKER)):
            batch_id = int(p.getName().split("=", 1)[1])
            if before is None or batch_id < before:
                found.append((batch_id, p.toString()))
    return [path for _, path in sorted(found)]


def last_batch(spark: SparkSession, root: str) -> int:
    """Highest batch id with a folder under ``root``; -1 if there is none."""
    fs, base = W._fs(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(base)] if fs.exists(base) else []
    return max((int(n.split("=", 1)[1]) for n in names if n.startswith("batch=")), default=-1)


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    path = _batch_dir(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    W.commit(df.sparkSession, path)


# Batches that are merged into one folder, and such folders into one of the next level.
MERGED_AT_ONCE = 8


def _landed_dir(root: str, level: int, first: int) -> str:
    """Folder of the MERGED_AT_ONCE ** level batches from ``first`` on."""
    return f"{root.rstrip('/')}/merged={level}-{first:012d}" if level else _batch_dir(root, first)


def land_batch(df: DataFrame, root: str, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Write one micro-batch, and merge full runs of earlier ones, so that a reader never has many folders to read.

    ``combine`` reduces rows of several batches to those that still count. A
    row is rewritten once per level, so the work of a batch hardly grows with
    their number. A replayed batch overwrites exactly what it wrote before.
    """
    spark = df.sparkSession
    _write_batch(df, root, batch_id)
    level = 1
    while (batch_id + 1) % MERGED_AT_ONCE ** level == 0:
        first, step = batch_id + 1 - MERGED_AT_ONCE ** level, MERGED_AT_ONCE ** (level - 1)
        parts = [_landed_dir(root, level - 1, first + i * step) for i in range(MERGED_AT_ONCE)]
        path = _landed_dir(root, level, first)
        combine(spark.read.parquet(*[p for p in parts if W.is_committed(spark, p)])).write.mode("overwrite").parquet(path)
        W.commit(spark, path)
        level += 1


def landed(spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """All rows landed by :func:`land_batch` that still count; None if there are no batches."""
    last, at, folders = last_batch(spark, root), 0, []
    while at <= last:
        level = 0
        while at % MERGED_AT_ONCE ** (level + 1) == 0 and at + MERGED_AT_ONCE ** (level + 1) <= last + 1 \
                and W.is_committed(spark, _landed_dir(root, level + 1, at)):
            level += 1
        if level or W.is_committed(spark, _batch_dir(root, at)):
            folders.append(_landed_dir(root, level, at))
        at += MERGED_AT_ONCE ** level
    return combine(spark.read.parquet(*folders)) if folders else None


# Change feed ---------------------------------------------------------------

def _winner():
    """The change that wins per key: latest changed_at, then larger change_id."""
    return F.struct("changed_at", "change_id", "op", *CH.VALUE_COLUMNS)


def _latest_winners(winners: DataFrame) -> DataFrame:
    return winners.groupBy(*C.LINE_KEY).agg(F.max(_winner()).alias("w")).select(*C.LINE_KEY, "w.*")


def start_change_merge(changes: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True):
    """Start the stream that keeps the winning change per line key.

    Each micro-batch lands the maximum (changed_at, change_id) change of every
    key in it under ``out_dir/winners``, and :func:`merged_view` takes the
    winner of all batches. So changes may arrive in any order, nothing is held
    in memory between batches, and a batch costs no more than its own changes.
    Change rows with an unknown operation go to ``out_dir/quarantine``.
    """
    norm = CH.normalise_changes(changes)

    def land(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.filter(~F.col("valid_op")).drop("valid_op"), f"{out_dir}/quarantine", batch_id)

    q1 = (norm.writeStream.foreachBatch(land)
              .option("checkpointLocation", f"{checkpoint}/quarantine"))
    q2 = (norm.filter("valid_op").writeStream
              .foreachBatch(lambda b, i: land_batch(_latest_winners(b), f"{out_dir}/winners", i, _latest_winners))
              .option("checkpointLocation", f"{checkpoint}/winners"))
    if trigger_once:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    return q1.start(), q2.start()


def merged_view(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Clean lines merged with every winner landed so far (merge on read)."""
    latest = landed(spark, f"{out_dir}/winners", _latest_winners)
    if latest is None:
        return clean.select(*C.BUSINESS_COLUMNS, "LineTotal", F.lit("base").alias("origin"))
    return CH.merge_changes(clean, latest)


# Monthly revenue -------------------------------------------------------------

def _revenue_rows(lines: DataFrame) -> DataFrame:
    """Typed lines reduced to what monthly revenue needs: key, order, month, completeness and cents."""
    typed = C.type_lines(C.project_columns(lines))
    return typed.select(
        C.SEQ, *C.LINE_KEY,
        F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"),
        (~C.incomplete()).alias("complete"),
        F.rint(X.line_total("Quantity", "UnitPrice", "TaxAmount") * 100).cast("long").alias("cents"))


def _previous_totals(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    done = committed_batches(spark, f"{out_dir}/totals", before=batch_id)
    return spark.read.parquet(done[-1]) if done else None


def start_monthly_revenue(lines: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True,
                          in_seq_order: bool = True):
    """Start the stream that keeps monthly revenue of first copies current.

    With ``in_seq_order`` (lines arrive in ascending ``_seq``, batches of any
    size) everything runs as built-in operators: a streaming aggregate keeps
    per line key the row with the lowest ``_seq`` (``min`` over a struct,
    partially aggregated before the shuffle), and each micro-batch adds the
    keys first seen in it to the previous per-month totals. Otherwise copies may
    arrive in any order, see :func:`start_monthly_revenue_any_order`.
    """
    if not in_seq_order:
        return start_monthly_revenue_any_order(lines, out_dir, checkpoint, trigger_once)
    rows = _revenue_rows(lines)
    first = (rows.groupBy(*C.LINE_KEY)
                 .agg(F.min(F.struct(C.SEQ, "complete", "year", "month", "cents")).alias("w"))
                 .select("w.*"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Update mode re-emits every key the batch touched, with its unchanged
        # first copy when the key was seen before. Lines arrive in _seq order,
        # so a key is new exactly when its first copy lies beyond last_seq, the
        # highest _seq counted so far.
        spark = batch.sparkSession
        prev = _previous_totals(spark, out_dir, batch_id)
        new = batch.filter("complete")
        if prev is not None:
            through = prev.agg(F.max("last_seq")).first()[0]
            if through is not None:
                new = new.filter(F.col(C.SEQ) > F.lit(through))
        delta = new.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("cents"), F.lit(0).cast("long")).alias("cents"),
            F.count("cents").alias("priced"), F.max(C.SEQ).cast("long").alias("last_seq"))
        if prev is not None:
            delta = delta.unionByName(prev)
        totals = delta.groupBy("year", "month").agg(
            *[F.sum(c).alias(c) for c in ("lines", "cents", "priced")], F.max("last_seq").alias("last_seq"))
        # Not coalesce(1): one task would then sum up all partitions of the batch.
        _write_batch(totals.repartition(1), f"{out_dir}/totals", batch_id)

    q = (first.writeStream.outputMode("update").foreachBatch(fold)
              .option("checkpointLocation", f"{checkpoint}/revenue"))
    if trigger_once:
        q = q.trigger(availableNow=True)
    return q.start()


def _lowest_copies(rows: DataFrame) -> DataFrame:
    """Per line key, the copy with the lowest ``_seq``."""
    return rows.groupBy(*C.LINE_KEY).agg(F.min("copy").alias("copy"))


def start_monthly_revenue_any_order(lines: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True):
    """Start the stream that keeps the first copy of every line when copies may arrive in any order.

    Each micro-batch lands its lowest copy per line key under
    ``out_dir/copies``. :func:`current_monthly_revenue` counts the lowest copy
    landed so far, so an amount is taken back as soon as a lower copy has
    arrived, whether that one counts in another month or nowhere. Nothing is
    held in memory between batches.
    """
    copy = F.struct(C.SEQ, "complete", "year", "month", "cents").alias("copy")
    rows = _revenue_rows(lines).select(*C.LINE_KEY, copy)
    q = (rows.writeStream.outputMode("append")
             .foreachBatch(lambda b, i: land_batch(_lowest_copies(b), f"{out_dir}/copies", i, _lowest_copies))
             .option("checkpointLocation", f"{checkpoint}/revenue"))
    if trigger_once:
        q = q.trigger(availableNow=True)
    return q.start()


def current_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly revenue of all batches landed so far as (year, month, revenue), oldest first."""
    batches = committed_batches(spark, f"{out_dir}/totals")
    copies = landed(spark, f"{out_dir}/copies", _lowest_copies)
    if batches:
        t = spark.read.parquet(batches[-1])
    elif copies is not None:
        t = (copies.select("copy.*").where("complete").groupBy("year", "month")
             .agg(F.sum(F.col("cents").cast("decimal(38,0)")).alias("cents"), F.count("cents").alias("priced")))
    else:
        return spark.createDataFrame([], "year int, month int, revenue double")
    revenue = F.when(F.col("priced") > 0, (F.col("cents").cast("decimal(38,0)") / 100).cast("double"))
    return t.select("year", "month", revenue.alias("revenue")).orderBy("year", "month")
