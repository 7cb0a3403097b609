"""Quality checks on the star tables, as result tables plus an enforcing step.

Each check is an aggregate that returns a few rows. Enforcement collects those few rows and raises on the first
failure in a fixed order, so the load is blocked before anything is published.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.cleaning import LINE_KEY
from orderstar.operators.dimensions import FACT_COLUMNS, FACT_KEYS

DIMENSION_OF = {"customer_key": "dim_customer", "product_key": "dim_product", "date_key": "dim_date"}
GATE_COLUMNS = ("check_name", "subject", "observed", "threshold", "passed")


class DataQualityError(RuntimeError):
    """A quality check failed; the message names the first failed check."""

    def __init__(self, check_name: str, subject: str, observed, threshold):
        self.check_name, self.subject = check_name, subject
        self.observed, self.threshold = observed, threshold
        super().__init__(f"quality check failed: {check_name}/{subject} "
                         f"observed={observed} threshold={threshold}")


class UnresolvedKeysError(ValueError):
    """Fact rows whose surrogate keys did not resolve."""


def _any_null(columns: Sequence[str]):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def _metric_columns(columns: Sequence[str] = FACT_COLUMNS) -> list:
    return [
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(_any_null(FACT_KEYS)).cast("bigint").alias("unresolved"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias("nulls_" + c) for c in columns],
    ]


def fact_metrics(fact: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """One row with the fact row count, unresolved-key rows and null counts per column."""
    return fact.agg(*_metric_columns(columns))


def mark_dimension_keys(fact: DataFrame, dims: dict[str, DataFrame],
                        keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Fact rows with ``_in_<key>`` true when the key exists in its dimension, else null.

    Dimension keys are made distinct first, so the left joins never multiply
    fact rows, and a null key matches nothing, as in an anti join.
    """
    out = fact
    for k in keys:
        present = dims[DIMENSION_OF[k]].select(k).distinct().withColumn("_in_" + k, F.lit(True))
        out = out.join(present, k, "left")
    return out


def null_profile(fact: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """One row per fact column: null count and null fraction (null when the fact is empty)."""
    m = fact_metrics(fact, columns)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("nulls_" + c).alias("null_count"))
                     for c in columns])
    return (m.select("fact_rows", F.inline(rows))
             .select("column_name", "null_count",
                     F.try_divide(F.col("null_count").cast("double"), F.col("fact_rows")).alias("null_fraction")))


def check_keys_resolved(fact: DataFrame) -> DataFrame:
    """Rows with any null surrogate key (counted once); passes at zero."""
    return (fact.agg(F.count_if(_any_null(FACT_KEYS)).cast("bigint").alias("unresolved"))
                .withColumn("passed", F.col("unresolved") == 0))


def check_min_rows(fact: DataFrame, min_row_count: int = 1000) -> DataFrame:
    """Fact row count against the minimum; fails only when strictly below it."""
    return (fact.agg(F.count(F.lit(1)).alias("fact_rows"))
                .select("fact_rows", F.lit(int(min_row_count)).cast("bigint").alias("min_row_count"),
                        (F.col("fact_rows") >= F.lit(int(min_row_count))).alias("passed")))


def _worst(m: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Worst null fraction and its column from the metrics row (first column wins ties)."""
    fracs = F.array(*[F.struct(F.col("nulls_" + c).alias("n"), F.lit(-i).alias("o"), F.lit(c).alias("c"))
                      for i, c in enumerate(columns)])
    top = F.array_max(fracs)
    worst = F.try_divide(top["n"].cast("double"), F.col("fact_rows"))
    return m.select("*", top["c"].alias("worst_column"), worst.alias("worst"))


def check_null_fraction(fact: DataFrame, max_null_fraction: float = 0.0,
                        columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Largest null share over the fact columns; fails only when strictly above the limit.

    With no fact rows the share is undefined (null) and the check passes.
    """
    w = _worst(fact_metrics(fact, columns), columns)
    return w.select(F.when(F.col("fact_rows") > 0, F.col("worst_column")).alias("worst_column"), "worst",
                    F.lit(float(max_null_fraction)).alias("max_null_fraction"),
                    F.coalesce(F.col("worst") <= F.lit(float(max_null_fraction)), F.lit(True)).alias("passed"))


def orphan_rows(fact: DataFrame, dims: dict[str, DataFrame],
                keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Fact rows whose key, null included, has no row in its dimension, one row per key.

    All keys are looked up in one pass; a null fact key matches nothing, so it counts as missing.
    """
    missing = F.array_compact(F.array(*[F.when(F.col("_in_" + k).isNull(), F.lit(k)) for k in keys]))
    return mark_dimension_keys(fact, dims, keys).select(*LINE_KEY, F.explode(missing).alias("fk"))


def require_resolved(fact: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """``fact`` unchanged; running its plan fails at the first row with an unresolved key."""
    return fact.withColumns({k: F.coalesce(k, F.raise_error(F.lit(f"a fact row has no {k}")).cast("bigint")) for k in keys})


def _orphans(fact: DataFrame, dims: dict[str, DataFrame], key: str) -> DataFrame:
    """One row: how many fact rows have a ``key``, null included, that is not in its dimension.

    Rows are counted per key value first, so only distinct keys are shuffled, never whole fact rows.
    """
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(dims[DIMENSION_OF[key]].select(key), key, "left_anti")
                  .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans")))


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame],
                       keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Orphan fact rows per key, in key order; passes at zero.

    Reads one column of the fact per key, so the fact should be stored.
    """
    rows = [_orphans(fact, dims, k).select(F.lit(i).alias("_o"), F.lit(k).alias("fk"), F.lit(DIMENSION_OF[k]).alias("dimension"),
                                           "orphans", (F.col("orphans") == 0).alias("passed"))
            for i, k in enumerate(keys)]
    return reduce(DataFrame.unionByName, rows).orderBy("_o").drop("_o")


def quality_gate(fact: DataFrame, dims: dict[str, DataFrame], min_row_count: int = 1000,
                 max_null_fraction: float = 0.0) -> DataFrame:
    """Six check rows in enforcement order: keys, minimum rows, null share, three foreign keys.

    The first three come from one aggregate over the fact, and each foreign key
    from one of its columns, so the fact should be stored.
    """
    m = _worst(fact_metrics(fact), FACT_COLUMNS)

    def row(order, name, observed, threshold, passed, subject="fact_sales"):
        return F.struct(F.lit(order).alias("_o"), F.lit(name).alias("check_name"),
                        F.lit(subject).alias("subject"), observed.cast("double").alias("observed"),
                        F.lit(float(threshold)).alias("threshold"), passed.alias("passed"))
    rows = [
        row(0, "keys_resolved", F.col("unresolved"), 0.0, F.col("unresolved") == 0),
        row(1, "min_rows", F.col("fact_rows"), min_row_count, F.col("fact_rows") >= F.lit(int(min_row_count))),
        row(2, "null_fraction", F.col("worst"), max_null_fraction,
            F.coalesce(F.col("worst") <= F.lit(float(max_null_fraction)), F.lit(True))),
    ]
    parts = [m.select(F.inline(F.array(*rows)))]
    parts += [_orphans(fact, dims, k).select(F.inline(F.array(row(3 + i, "foreign_key", F.col("orphans"), 0.0, F.col("orphans") == 0, k))))
              for i, k in enumerate(FACT_KEYS)]
    return reduce(DataFrame.unionByName, parts).orderBy("_o").drop("_o")


def enforce(gate_rows: list) -> None:
    """Raise :class:`DataQualityError` for the first failed row of collected gate rows."""
    for r in gate_rows:
        if not r["passed"]:
            if r["check_name"] == "keys_resolved":
                raise UnresolvedKeysError(f"{int(r['observed'])} fact rows have unresolved surrogate keys")
            raise DataQualityError(r["check_name"], r["subject"], r["observed"], r["threshold"])
