"""Extract-run history: which data each run loads, what it delivered, late lines, gate replay.

Runs are ordered by (started_at, run_id). Everything that depends on "runs
before this one" is a running aggregate over that order or over the distinct
times of events (see ``keys``), so neither the runs nor the lines ever pass
through one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators import cleaning as C
from orderstar.operators import dimensions as D
from orderstar.operators.keys import assign_keys, running_aggregate
from orderstar.session import stored

RUN_ORDER = ("started_at", "run_id")


def run_positions(runs: DataFrame) -> DataFrame:
    """Runs with ``run_pos`` 1..R in (started_at, run_id) order."""
    return assign_keys(runs, list(RUN_ORDER), "run_pos")


def snapshot_fallback(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per run: the run whose extract it loads (its own, or the latest earlier reachable one).

    The snapshot a run falls back to is the running maximum, over the run
    order, of the positions of reachable runs; ``mode`` is source, snapshot or
    none, and ``line_rows`` the size of the loaded extract.
    """
    pos = run_positions(runs)
    reach = pos.withColumn("_reach_pos", F.when(F.col("source_reachable"), F.col("run_pos")))
    last = running_aggregate(reach, "run_pos", ["_reach_pos"], "max")
    by_pos = pos.select(F.col("run_pos").alias("_reach_pos_running"), F.col("run_id").alias("used_run_id"))
    sizes = lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("line_rows"))
    return (last.join(by_pos, "_reach_pos_running", "left")
                .join(sizes.withColumnRenamed("run_id", "used_run_id"), "used_run_id", "left")
                .select("run_id", "used_run_id",
                        F.when(F.col("source_reachable"), F.lit("source"))
                         .when(F.col("used_run_id").isNotNull(), F.lit("snapshot"))
                         .otherwise(F.lit("none")).alias("mode"),
                        F.coalesce(F.col("line_rows"), F.lit(0)).cast("bigint").alias("line_rows")))


def run_load_summary(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per run: lines delivered, how many were first copies of their key, and repeats."""
    typed = C.apply_null_tokens(lines, ["SalesOrderNumber"])
    first = C.dedup_first(typed.select(C.SEQ, "run_id", *C.LINE_KEY))
    delivered = lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("lines"))
    firsts = first.groupBy("run_id").agg(F.count(F.lit(1)).alias("first_copies"))
    out = (runs.select("run_id", "status").join(delivered, "run_id", "left").join(firsts, "run_id", "left")
               .withColumns({"lines": F.coalesce("lines", F.lit(0)).cast("bigint"),
                             "first_copies": F.coalesce("first_copies", F.lit(0)).cast("bigint")}))
    return out.select("run_id", "status", "lines", "first_copies",
                      (F.col("lines") - F.col("first_copies")).alias("repeats"))


def count_before(points: DataFrame, at: str, events: DataFrame, event_at: str, out: str) -> DataFrame:
    """Append to ``points`` the number of ``events`` whose time is strictly before ``at``; null without a time.

    The count is made once for every distinct time and joined back, so many
    points at one time cost no more than one.
    """
    times = (events.groupBy(F.col(event_at).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
             .unionByName(points.select(F.col(at).alias("_t"), F.lit(0).cast("bigint").alias("_n")).distinct())
             .where("_t is not null").groupBy("_t").agg(F.sum("_n").alias("_n")))
    before = running_aggregate(times, "_t", ["_n"]).select("_t", (F.col("_n_running") - F.col("_n")).alias(out))
    return points.join(before, F.col(at) == F.col("_t"), "left").drop("_t")


def late_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean lines extracted after another run had already started after the order was placed.

    ``runs_missed`` counts the runs that started at or after the line's
    OrderDate and strictly before its own run started: runs before its own run
    minus runs before its order date.
    """
    clean = stored(C.clean_lines(lines, keep=("run_id",)).select(C.SEQ, "run_id", "OrderDate"))
    starts = runs.select("run_id", "started_at")
    own = count_before(starts, "started_at", starts, "started_at", "_runs_before_own")
    with_own = clean.join(own, "run_id", "inner")
    counted = count_before(with_own, "OrderDate", starts, "started_at", "_runs_before_order")
    missed = F.col("_runs_before_own") - F.col("_runs_before_order")
    return (counted.withColumn("runs_missed", missed)
                   .filter(F.col("runs_missed") > 0)
                   .select(C.SEQ, "run_id", "OrderDate", "runs_missed"))


def backfill_gate_history(runs: DataFrame, lines: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """The quality gate replayed for every run over all lines extracted up to it.

    For a prefix of runs, the clean table holds per key the lowest-``_seq`` row
    among the prefix's lines, if complete. As runs are added, a key's kept row
    changes only when a lower ``_seq`` arrives, so each such change is an event
    that adds the new row's contribution (fact row, nulls per fact column) and
    removes the old one. Events are summed per run and accumulated over the
    run order: one pass, instead of one star build per run. ``orphans`` counts
    the customers, products and dates of the fact rows that ``dims`` lacks: by
    surrogate key name, tables holding the natural keys; by default those of
    all complete lines, as a star built from the prefix would hold them.
    """
    pos = run_positions(runs)
    typed = stored(C.type_lines(C.project_columns(lines, (C.SEQ, "run_id") + C.BUSINESS_COLUMNS)))
    complete = ~C.incomplete()
    missing = F.lit(0)
    known = {k: (dims[k] if dims else typed.where(complete)).select(*on).distinct() for k, on in D.NATURAL_KEYS.items()}
    for key, on in D.NATURAL_KEYS.items():
        typed = D.lookup(typed, known[key].withColumn("_has_" + key, F.lit(True)), on, "_has_" + key)
        missing = missing + F.col("_has_" + key).isNull().cast("long")
    contrib = F.struct(
        F.col(C.SEQ).alias("seq"),
        complete.cast("long").alias("rows"),
        (complete & F.col("SalesOrderNumber").isNull()).cast("long").alias("n_son"),
        (complete & F.col("SalesOrderLineNumber").isNull()).cast("long").alias("n_soln"),
        (complete & F.col("TaxAmount").isNull()).cast("long").alias("n_tax"),
        F.when(complete, missing).otherwise(0).alias("n_orphans"),
    )
    # Only the earliest row of a key within one run can change what is kept.
    per_run = (typed.join(pos.select("run_id", "run_pos"), "run_id", "inner")
                    .groupBy(*C.LINE_KEY, "run_pos").agg(F.min(contrib).alias("c")))
    w_upto = Window.partitionBy(*C.LINE_KEY).orderBy("run_pos")
    kept = F.min("c").over(w_upto.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept_before = F.min("c").over(w_upto.rowsBetween(Window.unboundedPreceding, -1))
    events = (per_run.withColumns({"kept": kept, "prev": kept_before})
                     .filter(F.col("prev").isNull() | (F.col("kept.seq") != F.col("prev.seq"))))
    metrics = ("rows", "n_son", "n_soln", "n_tax", "n_orphans")
    delta = events.select("run_pos", *[(F.col("kept." + m) - F.coalesce(F.col("prev." + m), F.lit(0))).alias(m)
                                       for m in metrics])
    per_pos = delta.groupBy("run_pos").agg(*[F.sum(m).alias(m) for m in metrics])
    all_pos = (pos.select("run_id", "run_pos", "min_row_count", "max_null_fraction")
                  .join(per_pos, "run_pos", "left").fillna(0, list(metrics)))
    all_pos = stored(all_pos)  # one row per run; the replay behind it runs once
    acc = running_aggregate(all_pos, "run_pos", list(metrics), "sum")
    rows = F.col("rows_running")
    # Null shares of the nine fact columns: the order identifiers, TaxAmount and
    # LineTotal (null exactly when TaxAmount is, on complete rows) can be null.
    worst_nulls = F.greatest(F.col("n_son_running"), F.col("n_soln_running"), F.col("n_tax_running"))
    worst = F.when(rows > 0, worst_nulls.cast("double") / rows)
    passed = (rows >= F.col("min_row_count")) & F.coalesce(worst <= F.col("max_null_fraction"), F.lit(True)) \
        & (F.col("n_orphans_running") == 0)
    return acc.select("run_id", rows.cast("bigint").alias("fact_rows"), worst.alias("worst_null_fraction"),
                      F.col("n_orphans_running").cast("bigint").alias("orphans"), passed.alias("passed"))

