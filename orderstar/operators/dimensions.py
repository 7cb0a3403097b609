"""Distinct members, surrogate keys, key lookups and the four star tables.

Dimension attributes (product name and size, calendar parts) are computed once
per distinct member, after the distinct, never once per fact row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions import expressions as X
from orderstar.operators.cleaning import SEQ
from orderstar.operators.keys import assign_keys

CUSTOMER_COLUMNS = ("CustomerName", "EmailAddress")
FACT_COLUMNS = ("SalesOrderNumber", "SalesOrderLineNumber", "date_key", "customer_key",
                "product_key", "Quantity", "UnitPrice", "TaxAmount", "LineTotal")
FACT_KEYS = ("customer_key", "product_key", "date_key")


def distinct_members(df: DataFrame, columns: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per distinct value combination, nulls equal, with its first ``_seq``.

    A partial aggregate runs before the shuffle, so a value that fills a third
    of the input still sends one row per map task.
    """
    aggs = [F.min(SEQ).alias("first_seq")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*columns).agg(*aggs)


def keys_first_seen(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Distinct members numbered 1..N in order of first appearance (lowest ``_seq``)."""
    return assign_keys(distinct_members(df, columns), "first_seq", key)


def keys_sorted(df: DataFrame, column: str, key: str) -> DataFrame:
    """Distinct values of ``column`` numbered 1..N in ascending order."""
    return assign_keys(df.select(column).distinct(), column, key)


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], key: str) -> DataFrame:
    """Left join that fetches ``key`` from ``dim``, two nulls in a join column matching.

    ``dim`` must be unique on ``on``. The null-safe equality still plans as an
    equi-join (hash or sort-merge), and adaptive execution broadcasts ``dim`` at
    run time only when it proves small.
    """
    right = dim.select(*[F.col(c).alias("_d_" + c) for c in on], key)
    cond = [df[c].eqNullSafe(right["_d_" + c]) for c in on]
    return df.join(right, cond, "left").drop(*["_d_" + c for c in on])


def calendar_columns(ts: str = "OrderDate") -> list:
    """Year, quarter, month and weekday name of a naive timestamp, with no zone shift."""
    return [
        F.year(ts).alias("year"),
        F.quarter(ts).alias("quarter"),
        F.month(ts).alias("month"),
        X.weekday_name(ts).alias("day_of_week"),
    ]


def describe_members(keyed: DataFrame, key: str) -> DataFrame:
    """Dimension rows of numbered members: the surrogate ``key``, the natural key and what follows from it."""
    more = []
    if key == "product_key":
        more = [X.strip_whitespace(X.split_last_head("Item")).alias("product_name"),
                X.strip_whitespace(X.split_last_tail("Item")).alias("size")]
    elif key == "date_key":
        more = calendar_columns("OrderDate")
    return keyed.select(key, *NATURAL_KEYS[key], *more)


def build_dim_customer(clean: DataFrame) -> DataFrame:
    """One row per distinct (CustomerName, EmailAddress), keyed in first-seen order."""
    return describe_members(keys_first_seen(clean, CUSTOMER_COLUMNS, "customer_key"), "customer_key")


def build_dim_product(clean: DataFrame) -> DataFrame:
    """One row per distinct raw Item, keyed in first-seen order, with name and size."""
    return describe_members(keys_first_seen(clean, ["Item"], "product_key"), "product_key")


def build_dim_date(clean: DataFrame) -> DataFrame:
    """One row per distinct OrderDate, keyed in ascending order, with calendar parts."""
    return describe_members(keys_sorted(clean, "OrderDate", "date_key"), "date_key")


def extend_dimension(dim: DataFrame, members: DataFrame, key: str, order: str) -> DataFrame:
    """``dim`` with the ``members`` it lacks, numbered on from its highest key by ascending ``order``.

    ``members`` has distinct natural keys, nulls equal. Rows of ``dim`` never
    change, so their keys last from load to load.
    """
    on = NATURAL_KEYS[key]
    known = dim.select(*[F.col(c).alias("_d_" + c) for c in on])
    new = members.join(known, [members[c].eqNullSafe(known["_d_" + c]) for c in on], "left_anti")
    highest = dim.agg(F.max(key)).first()[0] or 0
    numbered = assign_keys(new, order, key).withColumn(key, F.col(key) + F.lit(highest).cast("bigint"))
    return dim.unionByName(describe_members(numbered, key))


DIMENSION_BUILDERS = {"customer_key": build_dim_customer, "product_key": build_dim_product, "date_key": build_dim_date}
NATURAL_KEYS = {"customer_key": CUSTOMER_COLUMNS, "product_key": ("Item",), "date_key": ("OrderDate",)}


def resolve_fact_keys(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Clean lines with the surrogate keys of the given dimensions attached (``_seq`` kept)."""
    for key, dim in dims.items():
        clean = lookup(clean, dim, NATURAL_KEYS[key], key)
    return clean


def build_fact_sales(clean: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    """The sales fact: clean lines with natural keys swapped for surrogate keys."""
    dims = {"customer_key": dim_customer, "product_key": dim_product, "date_key": dim_date}
    return resolve_fact_keys(clean, dims).select(*FACT_COLUMNS)
