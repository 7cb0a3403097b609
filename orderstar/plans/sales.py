"""The sales job: raw order lines to a checked, published star schema and two reports.

``build_star`` models one clean pass into four tables; ``run_job`` adds the
quality gate, the all-or-nothing publication and the reports read back from the
published tables. Every step is a Spark plan; the driver only sees the six gate
rows and per-table counts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions.expressions import amount_out_of_range
from orderstar.operators import amounts as A
from orderstar.operators import dimensions as D
from orderstar.operators import quality as Q
from orderstar.operators import reports as R
from orderstar.operators.cleaning import PUBLISHED_NOT_NULL, SEQ, add_line_total, clean_lines, incomplete, null_columns
from orderstar.session import stored, temporary_tables
from orderstar.sources import warehouse as W

STAR_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales")
_log = logging.getLogger(__name__)

FACT_SCHEMA = ("SalesOrderNumber string, SalesOrderLineNumber bigint, date_key bigint, customer_key bigint, product_key bigint, "
               "Quantity double, UnitPrice double, TaxAmount double, LineTotal double")
GATE_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
])


@dataclass
class Star:
    """Clean lines and the four star tables built from them."""

    clean: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in STAR_TABLES}

    def dims(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in STAR_TABLES[:3]}


def build_star(raw: DataFrame) -> Star:
    """Clean ``raw`` once and build the customer, product and date dimensions and the fact.

    The clean lines feed every dimension and the fact, so they are written once
    to shared storage and each of those reads only its own columns.
    """
    return star_of(stored(clean_lines(raw)))


def star_of(clean: DataFrame) -> Star:
    """The star tables of stored clean lines.

    The totals follow from the other amounts, so they are worked out after the
    lookups instead of being shuffled for each of them.
    """
    dims = {k: build(clean) for k, build in D.DIMENSION_BUILDERS.items()}
    fact = add_line_total(D.resolve_fact_keys(clean.drop("LineTotal"), dims)).select(*D.FACT_COLUMNS)
    return Star(clean, dims["customer_key"], dims["product_key"], dims["date_key"], fact)


def build_facts(raw: DataFrame, keys: Sequence[str], values: Sequence[str] = ()) -> tuple[DataFrame, ...]:
    """The fact with only the surrogate ``keys`` and the ``values`` that a report uses, then the keys' dimensions.

    Of the clean lines, only the columns that these need are stored.
    """
    natural = [c for k in keys for c in D.NATURAL_KEYS[k]]
    order = [SEQ] if set(keys) - {"date_key"} else []  # dates are numbered by value, all others as first seen
    clean = stored(clean_lines(raw).select(*dict.fromkeys([*order, *natural, *values])))
    dims = {k: D.DIMENSION_BUILDERS[k](clean) for k in keys}
    return D.resolve_fact_keys(clean, dims).select(*keys, *values), *dims.values()


def write_star(tables: dict[str, DataFrame], folder: str) -> None:
    """Write the four star tables under ``folder``, the fact laid out for access by each of its keys.

    The fact is read several times, so it should be stored.
    """
    for name in STAR_TABLES[:3]:
        W.write_table(tables[name], f"{folder}/{name}")
    W.write_clustered(tables["fact_sales"], f"{folder}/fact_sales")


def publish_star(spark: SparkSession, star: Star, root: str) -> str:
    """Publish the four star tables together, without checks; returns the version's folder."""
    return W.publish(spark, {}, root, {"star": lambda folder: write_star(star.tables() | {"fact_sales": stored(star.fact_sales)}, folder)})


def star_counts(star: Star) -> DataFrame:
    """One row per star table with its row count."""
    return star_counts_of(star.tables())


def write_reports(spark: SparkSession, version: str) -> dict[str, int]:
    """Compute both reports from the tables written in ``version`` and export them as CSV."""
    tables = {n: spark.read.parquet(f"{version}/{n}") for n in STAR_TABLES}
    monthly = R.monthly_revenue(tables["fact_sales"], tables["dim_date"])
    top = R.top_products(tables["fact_sales"], tables["dim_product"])
    W.export_csv(monthly, f"{version}/reports/monthly_revenue.csv", ["year", "month"], money=["revenue"])
    W.export_csv(top, f"{version}/reports/top_products.csv",
                 [F.desc_nulls_last("revenue"), F.asc_nulls_first("product_name")],
                 money=["revenue"], numbers={"units_sold": 6})
    return {"monthly_revenue": spark.read.option("header", True).csv(f"{version}/reports/monthly_revenue.csv").count(),
            "top_products": spark.read.option("header", True).csv(f"{version}/reports/top_products.csv").count()}


@dataclass
class JobResult:
    """Outcome of one run: the gate rows, the published version and the run metrics."""

    gate: list
    version: str | None
    error: Exception | None = None
    counts: dict[str, int] = field(default_factory=dict)

    def gate_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(r) for r in self.gate], GATE_SCHEMA)


def check_written(spark: SparkSession, version: str, min_row_count: int, max_null_fraction: float) -> tuple[list, Exception | None]:
    """Gate rows of the star tables written in ``version``, and the error of the first failed check.

    A version that fails is removed: no reader has seen it.
    """
    written = {n: spark.read.parquet(f"{version}/{n}") for n in STAR_TABLES}
    gate = Q.quality_gate(written.pop("fact_sales"), written, min_row_count, max_null_fraction).collect()
    try:
        Q.enforce(gate)
    except (Q.DataQualityError, Q.UnresolvedKeysError) as error:
        W.discard(spark, version)
        return gate, error
    return gate, None


def run_job(spark: SparkSession, raw: DataFrame, warehouse_root: str, min_row_count: int = 1000,
            max_null_fraction: float = 0.0, raise_on_failure: bool = True,
            quarantine: dict[str, DataFrame] | None = None, set_incomplete_aside: bool = False,
            date_format: str | None = None) -> JobResult:
    """Build, check, publish and report.

    The star tables are written once, into a new warehouse version that no
    reader resolves yet; the gate is evaluated on the written tables, so the
    fact is computed a single time. Only when every check passes are the
    reports and the run metrics added and the version committed. The
    ``quarantine`` tables are written first, to a folder of this run beside the
    versions, and stay there whatever the gate says. A failed check removes the
    uncommitted version this run wrote and leaves earlier versions untouched.
    With ``raise_on_failure`` the first failed check in gate order is raised,
    otherwise it is logged and returned in :attr:`JobResult.error`.

    With ``set_incomplete_aside``, clean lines without order number, line number
    or tax don't enter the star but the quarantine table ``incomplete_lines``,
    with the names of their null columns in ``missing``. ``date_format`` is that
    of the order dates, ISO by default.

    Lines whose total is out of range go to the quarantine table
    ``out_of_range_lines`` and fail the run after all other checks.

    Intermediate tables are removed at the end. Clean lines are counted while
    they are written, and the extract's rows from its files' metadata.
    """
    version = W.begin_version(warehouse_root)
    seen = Observation()
    quarantine = dict(quarantine or {})
    with temporary_tables(spark):
        clean = stored(clean_lines(raw, date_format=date_format).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count_if(amount_out_of_range("LineTotal")).alias("out_of_range")))
        if seen.get["out_of_range"]:
            quarantine["out_of_range_lines"] = clean.where(amount_out_of_range("LineTotal"))
        if set_incomplete_aside:
            lacking = incomplete(PUBLISHED_NOT_NULL)
            quarantine["incomplete_lines"] = clean.where(lacking).withColumn("missing", null_columns(PUBLISHED_NOT_NULL))
            clean = clean.where(~lacking)
        for name, df in quarantine.items():
            W.write_table(df, f"{W.quarantine_path(warehouse_root, version.rsplit('/', 1)[-1])}/{name}")
        star = star_of(clean)
        write_star(star.dims() | {"fact_sales": stored(star.fact_sales)}, version)
    gate, error = check_written(spark, version, min_row_count, max_null_fraction)
    if not error and seen.get["out_of_range"]:
        error = Q.DataQualityError("amount_range", "fact_sales", seen.get["out_of_range"], 0)
        W.discard(spark, version)
    if error:
        if raise_on_failure:
            raise error
        _log.error("nothing published: %s", error)
        return JobResult(gate, None, error)
    counts = {r["table_name"]: r["row_count"] for r in star_counts_of({n: spark.read.parquet(f"{version}/{n}") for n in STAR_TABLES}).collect()}
    counts |= {**write_reports(spark, version), "extract": raw.count(), "clean_lines": seen.get["rows"]}
    metrics = spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")
    W.write_table(metrics.coalesce(1), f"{version}/run_metrics")
    W.commit(spark, version)
    return JobResult(gate, version, None, counts)


def publish_plausible(spark: SparkSession, clean: DataFrame, warehouse_root: str) -> DataFrame:
    """Publish the star and both reports of all plausible clean lines; returns the others, stored apart.

    See :func:`orderstar.operators.amounts.judge_amounts` for what is implausible.
    """
    version = W.begin_version(warehouse_root)
    aside = f"{W.quarantine_path(warehouse_root, version.rsplit('/', 1)[-1])}/implausible_lines"
    with temporary_tables(spark):
        judged = stored(A.judge_amounts(stored(clean)))
        W.write_table(A.implausible_lines(judged), aside)
        star = star_of(judged.where("reason is null"))
        write_star(star.dims() | {"fact_sales": stored(star.fact_sales)}, version)
    write_reports(spark, version)
    W.commit(spark, version)
    return spark.read.parquet(aside)


def star_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
