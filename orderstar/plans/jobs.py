"""Runnable jobs over a folder of source tables: each takes (spark, tables_dir).

``tables_dir`` holds ``order_lines.parquet`` and the other source tables. Jobs
that write (warehouse, CSV, streams) put their output under ``out_dir``; when it
is not given, a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) is used, never a machine-local path on a cluster.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions import expressions as X
from orderstar.operators import changes as CH
from orderstar.operators import cleaning as C
from orderstar.operators import dimensions as D
from orderstar.operators import history as H
from orderstar.operators import matching as M
from orderstar.operators import quality as Q
from orderstar.operators import reports as R
from orderstar.operators.keys import assign_keys
from orderstar.plans import merge_load as ML
from orderstar.plans import sales as S
from orderstar.session import cut, ensure_checkpoint_dir, stored, temporary_tables
from orderstar.sources import csv_text as T
from orderstar.sources import warehouse as W

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table of ``tables_dir`` (``<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order lines."""
    return read_table(spark, tables_dir, "order_lines")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one job's output under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/orderstar-out/{label}-{W.new_version_name()}"


def _set_aside(spark, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` written to a new quarantine folder beside the published versions, read back."""
    folder = W.quarantine_path(root, W.new_version_name())
    for name, df in tables.items():
        W.write_table(df, f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def _clean(spark, tables_dir) -> DataFrame:
    return C.clean_lines(order_lines(spark, tables_dir))


def _star(spark, tables_dir) -> S.Star:
    return S.build_star(order_lines(spark, tables_dir))


def _report(spark, tables_dir, report: Callable[..., DataFrame], keys: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """``report`` of the fact and the dimensions of ``keys``, computed now so that its stored lines can be removed.

    For reports that are much smaller than the fact.
    """
    with temporary_tables(spark):
        return cut(report(*S.build_facts(order_lines(spark, tables_dir), keys, values)))


# Column-level steps -------------------------------------------------------

def project_columns(spark, tables_dir):
    """The nine business columns after ``_seq``, in fixed order, values unchanged."""
    return C.project_columns(order_lines(spark, tables_dir))


def coerce_timestamp(spark, tables_dir):
    """Every raw line's OrderDate parsed into a naive timestamp (bad text is null)."""
    return order_lines(spark, tables_dir).select(C.SEQ, X.coerce_timestamp("OrderDate").alias("OrderDate"))


def coerce_number(spark, tables_dir):
    """Every raw line's Quantity, UnitPrice and TaxAmount parsed into doubles."""
    return order_lines(spark, tables_dir).select(C.SEQ, *[X.coerce_number(c).alias(c) for c in C.NUMBER_COLUMNS])


def dedup_first(spark, tables_dir):
    """The surviving first copy of every line key, before any null filter."""
    typed = C.apply_null_tokens(C.project_columns(order_lines(spark, tables_dir)))
    return C.dedup_first(typed).select(C.SEQ, *C.LINE_KEY)


def drop_incomplete(spark, tables_dir):
    """``_seq`` of the deduplicated lines that have every required value."""
    typed = C.type_lines(C.project_columns(order_lines(spark, tables_dir)))
    return C.drop_incomplete(C.dedup_first(typed)).select(C.SEQ)


def clean_lines(spark, tables_dir):
    """Validated, typed, deduplicated and filtered order lines with LineTotal."""
    return _clean(spark, tables_dir)


def line_total(spark, tables_dir):
    """LineTotal of every clean line."""
    return _clean(spark, tables_dir).select(C.SEQ, "LineTotal")


def split_last(spark, tables_dir):
    """Every distinct raw item text split at its last comma."""
    items = C.apply_null_tokens(order_lines(spark, tables_dir), ["Item"]).select("Item").where(F.col("Item").isNotNull()).distinct()
    return items.select("Item", X.split_last_head("Item").alias("head"), X.split_last_tail("Item").alias("tail"))


def strip_whitespace(spark, tables_dir):
    """Every distinct customer name with Unicode white space removed from both ends."""
    names = (C.apply_null_tokens(order_lines(spark, tables_dir), ["CustomerName"]).select("CustomerName")
             .where(F.col("CustomerName").isNotNull()).distinct())
    return names.select("CustomerName", X.strip_whitespace("CustomerName").alias("stripped"))


def _distinct_dates(spark, tables_dir) -> DataFrame:
    return (order_lines(spark, tables_dir).select(X.coerce_timestamp("OrderDate").alias("OrderDate"))
            .where(F.col("OrderDate").isNotNull()).distinct())


def date_parts(spark, tables_dir):
    """Year, quarter and month of every distinct parsed order timestamp."""
    return _distinct_dates(spark, tables_dir).select(
        "OrderDate", F.year("OrderDate").alias("year"), F.quarter("OrderDate").alias("quarter"),
        F.month("OrderDate").alias("month"))


def weekday_name(spark, tables_dir):
    """Full English weekday name of every distinct parsed order timestamp."""
    return _distinct_dates(spark, tables_dir).select("OrderDate", X.weekday_name("OrderDate").alias("day_of_week"))


def month_label(spark, tables_dir):
    """Year-month label of every month with a parsed order timestamp."""
    months = (order_lines(spark, tables_dir).select(X.coerce_timestamp("OrderDate").alias("d"))
              .where(F.col("d").isNotNull())
              .select(F.year("d").alias("year"), F.month("d").alias("month")).distinct())
    return months.select("year", "month", X.month_label("year", "month").alias("label"))


# Keys, members and lookups -----------------------------------------------

def keys_first_seen(spark, tables_dir):
    """Distinct items numbered 1..N by first appearance among clean lines."""
    return D.keys_first_seen(_clean(spark, tables_dir), ["Item"], "key").select("Item", "first_seq", "key")


def keys_sorted(spark, tables_dir):
    """Distinct order timestamps of clean lines numbered 1..N ascending."""
    return D.keys_sorted(_clean(spark, tables_dir), "OrderDate", "key")


def sort_rows(spark, tables_dir):
    """Clean lines by order time then ``_seq``, with their position 1..N."""
    clean = _clean(spark, tables_dir).select(C.SEQ, "OrderDate")
    return assign_keys(clean, ["OrderDate", C.SEQ], "pos").select("pos", C.SEQ, "OrderDate")


def distinct_members(spark, tables_dir):
    """Distinct (name, email) pairs of clean lines with their line counts."""
    return D.distinct_members(_clean(spark, tables_dir), D.CUSTOMER_COLUMNS, "lines").drop("first_seq")


def lookup_composite(spark, tables_dir):
    """customer_key of every clean line, null email matching null email."""
    clean = stored(_clean(spark, tables_dir).select(C.SEQ, *D.CUSTOMER_COLUMNS))
    return D.resolve_fact_keys(clean, {"customer_key": D.build_dim_customer(clean)}).select(C.SEQ, "customer_key")


def lookup_single(spark, tables_dir):
    """product_key and date_key of every clean line."""
    clean = stored(_clean(spark, tables_dir).select(C.SEQ, "Item", "OrderDate"))
    dims = {"product_key": D.build_dim_product(clean), "date_key": D.build_dim_date(clean)}
    return D.resolve_fact_keys(clean, dims).select(C.SEQ, "product_key", "date_key")


# Star tables -------------------------------------------------------------

def dim_customer(spark, tables_dir):
    """Customer dimension."""
    return D.build_dim_customer(_clean(spark, tables_dir))


def dim_product(spark, tables_dir):
    """Product dimension."""
    return D.build_dim_product(_clean(spark, tables_dir))


def dim_date(spark, tables_dir):
    """Date dimension."""
    return D.build_dim_date(_clean(spark, tables_dir))


def fact_sales(spark, tables_dir):
    """Sales fact; fails when a surrogate key does not resolve."""
    return Q.require_resolved(_star(spark, tables_dir).fact_sales)


def star_schema(spark, tables_dir):
    """Row counts of the four star tables built from one clean pass."""
    return S.star_counts(_star(spark, tables_dir))


# Quality -----------------------------------------------------------------

def quality_gate(spark, tables_dir, min_row_count: int = 1000, max_null_fraction: float = 0.0):
    """The six gate checks on the built star."""
    with temporary_tables(spark):
        star = _star(spark, tables_dir)
        return cut(Q.quality_gate(stored(star.fact_sales), star.dims(), min_row_count, max_null_fraction))


def check_keys_resolved(spark, tables_dir):
    return Q.check_keys_resolved(_star(spark, tables_dir).fact_sales)


def check_min_rows(spark, tables_dir, min_row_count: int = 1000):
    return Q.check_min_rows(_clean(spark, tables_dir), min_row_count)


def check_null_fraction(spark, tables_dir, max_null_fraction: float = 0.0):
    return Q.check_null_fraction(_star(spark, tables_dir).fact_sales, max_null_fraction)


def check_foreign_keys(spark, tables_dir):
    with temporary_tables(spark):
        star = _star(spark, tables_dir)
        return cut(Q.check_foreign_keys(stored(star.fact_sales.select(*Q.FACT_KEYS)), star.dims()))


def orphan_rows(spark, tables_dir):
    star = _star(spark, tables_dir)
    return Q.orphan_rows(star.fact_sales, star.dims())


def null_profile(spark, tables_dir):
    return Q.null_profile(_star(spark, tables_dir).fact_sales)


def cleaning_audit(spark, tables_dir):
    """Lines read, dropped as duplicates or incomplete, and kept."""
    row = C.cleaning_audit(order_lines(spark, tables_dir)).first()
    if row["dropped"] > 0:
        _log.warning("cleaning dropped %d of %d lines (%d duplicates, %d incomplete)",
                     row["dropped"], row["rows_read"], row["duplicates"], row["incomplete"])
    return spark.createDataFrame([tuple(row)], C.cleaning_audit_schema())


def rejected_lines(spark, tables_dir, out_dir: str | None = None):
    """Raw lines removed by cleaning, with the reason, written to the quarantine folder."""
    root = out_dir or scratch_dir(spark, "warehouse")
    return _set_aside(spark, root, {"rejected_lines": C.rejected_lines(order_lines(spark, tables_dir))})["rejected_lines"]


# Reports -----------------------------------------------------------------

def monthly_revenue(spark, tables_dir):
    return _report(spark, tables_dir, R.monthly_revenue, ["date_key"], ["LineTotal"])


def top_products(spark, tables_dir):
    return _report(spark, tables_dir, R.top_products, ["product_key"], ["Quantity", "LineTotal"])


def revenue_trend(spark, tables_dir):
    return R.revenue_trend(monthly_revenue(spark, tables_dir))


def star_join(spark, tables_dir):
    return R.star_join(*S.build_facts(order_lines(spark, tables_dir), ["date_key", "product_key"], [*C.LINE_KEY, "LineTotal"]))


def grouped_sum(spark, tables_dir):
    return _report(spark, tables_dir, R.grouped_sum, ["date_key", "product_key"], ["Quantity", "LineTotal"])


def top_k(spark, tables_dir, k: int = 10):
    return _report(spark, tables_dir, lambda fact, customers: R.top_customers(fact, customers, k), ["customer_key"], ["LineTotal"])


def revenue_by_quarter(spark, tables_dir):
    return _report(spark, tables_dir, R.revenue_by_quarter, ["date_key"], ["Quantity", "LineTotal"])


def revenue_by_weekday(spark, tables_dir):
    return _report(spark, tables_dir, R.revenue_by_weekday, ["date_key"], ["LineTotal"])


def units_by_size(spark, tables_dir):
    return _report(spark, tables_dir, R.units_by_size, ["product_key"], ["Quantity", "LineTotal"])


def customer_summary(spark, tables_dir):
    fact, dates, _ = S.build_facts(order_lines(spark, tables_dir), ["date_key", "customer_key"], ["SalesOrderNumber", "LineTotal"])
    return R.customer_summary(fact, dates)


def order_summary(spark, tables_dir):
    return R.order_summary(_clean(spark, tables_dir))


def revenue_rolling_3_months(spark, tables_dir):
    return R.revenue_rolling_3_months(monthly_revenue(spark, tables_dir))


def return_lines(spark, tables_dir):
    return R.return_lines(_clean(spark, tables_dir))


def monthly_active_customers(spark, tables_dir):
    return _report(spark, tables_dir, lambda fact, dates, _: R.monthly_active_customers(fact, dates), ["date_key", "customer_key"])


def customer_cohorts(spark, tables_dir):
    """Customer retention by month of the first order."""
    return _report(spark, tables_dir, lambda fact, dates, _: R.customer_cohorts(fact, dates), ["date_key", "customer_key"])


def customer_match_groups(spark, tables_dir):
    """Customer rows that may be one and the same customer."""
    return M.customer_match_groups(dim_customer(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    """Pairs of products in one order, for cross-selling."""
    return _report(spark, tables_dir, M.products_bought_together, ["product_key"], ["SalesOrderNumber", "Quantity"])


def customer_email_conflicts(spark, tables_dir):
    return R.customer_email_conflicts(_clean(spark, tables_dir))


def duplicate_line_versions(spark, tables_dir):
    typed = C.type_lines(order_lines(spark, tables_dir))
    return R.duplicate_line_versions(typed)


def round_sum(spark, tables_dir):
    return R.round_sum(_clean(spark, tables_dir))


def approx_distinct_customers(spark, tables_dir):
    return R.approx_distinct_customers(_clean(spark, tables_dir))


def approx_line_total_quantiles(spark, tables_dir):
    return R.approx_line_total_quantiles(_clean(spark, tables_dir))


def approx_top_items(spark, tables_dir):
    return R.approx_top_items(_clean(spark, tables_dir))


def table_counts(spark, tables_dir):
    """Row and column counts of the extract and every built and reported table."""
    raw = order_lines(spark, tables_dir)
    star = S.build_star(raw)
    fact = stored(star.fact_sales)
    monthly = R.monthly_revenue(fact, star.dim_date)
    top = R.top_products(fact, star.dim_product)
    tables = {"extract": raw, "clean_lines": star.clean, **star.dims(), "fact_sales": fact,
              "monthly_revenue": monthly, "top_products": top}
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(n).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Whole job and warehouse -------------------------------------------------

def full_run(spark, tables_dir, out_dir: str | None = None, min_row_count: int = 1000,
             max_null_fraction: float = 0.0):
    """The whole batch job; returns the gate rows.

    A failed check publishes nothing; its error is logged rather than raised so
    that the gate rows can be inspected.
    """
    root = out_dir or scratch_dir(spark, "warehouse")
    raw = order_lines(spark, tables_dir)
    result = S.run_job(spark, raw, root, min_row_count, max_null_fraction, raise_on_failure=False,
                       quarantine={"rejected_lines": C.rejected_lines(raw)})
    return result.gate_frame(spark)


def publish_complete_lines(spark, tables_dir, out_dir: str | None = None, min_row_count: int = 1000,
                           max_null_fraction: float = 0.0):
    """The whole batch job over the lines that have all a published fact needs; returns the published fact.

    Lines without order number, line number or tax are set aside. Replaced and
    stopped versions of this process are removed afterwards. If a check fails,
    nothing is published, the error is logged and there are no rows.
    """
    root = out_dir or scratch_dir(spark, "warehouse")
    result = S.run_job(spark, order_lines(spark, tables_dir), root, min_row_count, max_null_fraction,
                       raise_on_failure=False, set_incomplete_aside=True)
    W.remove_replaced(spark, root)
    if result.error:
        return spark.createDataFrame([], S.FACT_SCHEMA)
    return spark.read.parquet(f"{result.version}/fact_sales")


def restart_after_stop(spark, tables_dir, out_dir: str | None = None, min_row_count: int = 1000,
                       max_null_fraction: float = 0.0):
    """A job stopped after writing part of a version, then run again to completion.

    The stopped attempt leaves an uncommitted version folder; the rerun's
    version is the only one readers resolve, and its gate rows are returned.
    """
    root = out_dir or scratch_dir(spark, "warehouse")
    star = _star(spark, tables_dir)
    partial = W.begin_version(root)
    W.write_table(star.dim_customer, f"{partial}/dim_customer")  # stopped here: no commit
    return full_run(spark, tables_dir, root, min_row_count, max_null_fraction)


def warehouse_refresh(spark, tables_dir, out_dir: str | None = None):
    """Publish the four star tables together and read back the visible row counts."""
    root = out_dir or scratch_dir(spark, "warehouse")
    S.publish_star(spark, _star(spark, tables_dir), root)
    return S.star_counts_of(W.read_published(spark, root, S.STAR_TABLES))


def warehouse_layout(spark, tables_dir, out_dir: str | None = None):
    """The fact written clustered on its surrogate keys, read back."""
    path = out_dir or scratch_dir(spark, "fact_clustered")
    W.write_clustered(stored(_star(spark, tables_dir).fact_sales), path)
    return spark.read.parquet(path)


def warehouse_sql(spark, tables_dir, out_dir: str | None = None,
                  sql: str = ("SELECT d.year, count(*) AS lines, sum(f.Quantity) AS units "
                              "FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key "
                              "GROUP BY d.year ORDER BY d.year")):
    """An analyst's SQL over the published tables (by default: lines and units per year)."""
    root = out_dir or scratch_dir(spark, "warehouse")
    S.publish_star(spark, _star(spark, tables_dir), root)
    return W.warehouse_sql(spark, root, sql)


def csv_export(spark, tables_dir, out_dir: str | None = None):
    """monthly_revenue written as one CSV file, which takes the place of the last one for readers, parsed back."""
    root = out_dir or scratch_dir(spark, "monthly_revenue_csv")
    version = W.publish(spark, {}, root, {"monthly_revenue": lambda folder: W.export_csv(
        monthly_revenue(spark, tables_dir), f"{folder}/monthly_revenue.csv", ["year", "month"], money=["revenue"])})
    path = f"{version}/monthly_revenue.csv"
    return (spark.read.option("header", True).csv(path)
            .select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("revenue").cast("double")))


# Landed CSV files --------------------------------------------------------

def require_columns(spark, tables_dir):
    """Per landed CSV file: required columns missing from its header."""
    return T.require_columns(read_table(spark, tables_dir, "csv_lines"))


def csv_scan(spark, tables_dir, out_dir: str | None = None):
    """Landed CSV lines parsed into raw order-line records, published as ``order_lines``.

    Files that lack required columns, and over-long rows, go to the quarantine folder.
    """
    root, lines = out_dir or scratch_dir(spark, "extract"), read_table(spark, tables_dir, "csv_lines")
    _set_aside(spark, root, {"rejected_files": T.require_columns(lines).filter(~F.col("ok")), "rejected_rows": T.rejected_rows(lines)})
    W.publish(spark, {"order_lines": T.csv_scan(lines)}, root)
    return W.read_published(spark, root, ["order_lines"])["order_lines"]


def csv_full_run(spark, tables_dir, out_dir: str | None = None, min_row_count: int = 1000,
                 max_null_fraction: float = 0.0):
    """The whole job from landed CSV files; returns the gate rows.

    Files failing the header check and over-long rows are published with the
    run as ``rejected_files`` and ``rejected_rows``.
    """
    root = out_dir or scratch_dir(spark, "csv_warehouse")
    lines = read_table(spark, tables_dir, "csv_lines")
    raw = T.with_input_order(T.csv_scan(lines))
    result = S.run_job(spark, raw, root, min_row_count, max_null_fraction, raise_on_failure=False,
                       quarantine={"rejected_files": T.require_columns(lines).filter(~F.col("ok")),
                                   "rejected_rows": T.rejected_rows(lines)})
    return result.gate_frame(spark)


# Change feed -------------------------------------------------------------

def change_feed_latest(spark, tables_dir):
    """Winning change per line key in the change feed."""
    return CH.change_feed_latest(read_table(spark, tables_dir, "line_changes"))


def _merged_lines(spark, tables_dir) -> DataFrame:
    latest = CH.latest_changes(read_table(spark, tables_dir, "line_changes"))
    return CH.merge_changes(_clean(spark, tables_dir), latest)


def merge_line_changes(spark, tables_dir, out_dir: str | None = None):
    """Clean order lines with the change feed applied, published in place of the previous ``order_lines``.

    Changes with an unknown operation go to the quarantine folder.
    """
    root = out_dir or scratch_dir(spark, "merged_lines")
    _set_aside(spark, root, {"unknown_changes": CH.unknown_op_changes(read_table(spark, tables_dir, "line_changes"))})
    W.publish(spark, {"order_lines": _merged_lines(spark, tables_dir)}, root)
    return W.read_published(spark, root, ["order_lines"])["order_lines"]


def incremental_star_load(spark, tables_dir, out_dir: str | None = None, min_row_count: int = 1000,
                          max_null_fraction: float = 0.0):
    """The star published from the order lines, then the change feed merged into it; returns the merged fact.

    If the merged star fails a check, the first one stays published and the error is logged.
    """
    root = out_dir or scratch_dir(spark, "warehouse")
    S.publish_star(spark, _star(spark, tables_dir), root)
    return ML.merge_feed(spark, read_table(spark, tables_dir, "line_changes"), root, min_row_count, max_null_fraction).fact


def monthly_revenue_after_merge(spark, tables_dir):
    """Monthly revenue of the merged order lines."""
    return CH.monthly_revenue_of(_merged_lines(spark, tables_dir))


# Run history -------------------------------------------------------------

def snapshot_fallback(spark, tables_dir):
    """Per extract run: fresh extract, last good snapshot, or nothing."""
    return H.snapshot_fallback(read_table(spark, tables_dir, "extract_runs"), order_lines(spark, tables_dir))


def run_load_summary(spark, tables_dir):
    """Per extract run: lines delivered, first copies and repeats."""
    return H.run_load_summary(read_table(spark, tables_dir, "extract_runs"), order_lines(spark, tables_dir))


def late_lines(spark, tables_dir):
    """Clean lines that arrived after a later run had already started."""
    return H.late_lines(read_table(spark, tables_dir, "extract_runs"), order_lines(spark, tables_dir))


def backfill_gate_history(spark, tables_dir):
    """The quality gate replayed for every extract run over all lines up to it."""
    return H.backfill_gate_history(read_table(spark, tables_dir, "extract_runs"), order_lines(spark, tables_dir))
