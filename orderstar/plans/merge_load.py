"""Incremental load: a change feed merged into the published star.

Customers, products and dates keep their surrogate keys from load to load, and
new ones are numbered on. Fact rows without a change are carried over as they
are, so only changed lines are looked up in the dimensions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import changes as CH
from orderstar.operators import cleaning as C
from orderstar.operators import dimensions as D
from orderstar.operators.quality import DIMENSION_OF
from orderstar.plans import sales as S
from orderstar.session import stored
from orderstar.sources import warehouse as W

_log = logging.getLogger(__name__)

# Per changed line key, the last change merged so far; published with the star.
APPLIED = "applied_changes"


@dataclass
class MergeResult:
    """The merged fact, its gate rows, and the published version; None and the error if a check failed."""

    fact: DataFrame
    gate: list
    version: str | None
    error: Exception | None = None


def _not_yet_applied(latest: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Winning changes that are later than the last one merged for their line."""
    if applied is None:
        return latest
    old = applied.select(*[F.col(k).alias("_a_" + k) for k in C.LINE_KEY], F.struct("changed_at", "change_id").alias("_last"))
    joined = latest.join(old, [latest[k].eqNullSafe(old["_a_" + k]) for k in C.LINE_KEY], "left")
    return joined.where(F.col("_last").isNull() | (F.struct("changed_at", "change_id") > F.col("_last"))).select(*latest.columns)


def merge_feed(spark: SparkSession, changes: DataFrame, warehouse_root: str, min_row_count: int = 1000,
               max_null_fraction: float = 0.0) -> MergeResult:
    """Merge ``changes`` into the star published under ``warehouse_root``.

    Per line key the latest change wins, over this and all earlier feeds, so
    merging a feed again, or an older one late, changes nothing it shouldn't.
    New customers and products are numbered by the lowest change that brings
    them, new dates in ascending order. Changes with an unknown operation are
    written to the run's quarantine folder. The merged tables and their reports
    are published together, and only if all gate checks pass; otherwise readers
    keep the tables they have, and the error is logged and returned.
    """
    current = W.current_version(spark, warehouse_root)
    if current is None:
        raise FileNotFoundError(f"no committed warehouse version under {warehouse_root}")
    base = W.version_path(warehouse_root, current)
    tables = {n: spark.read.parquet(f"{base}/{n}") for n in S.STAR_TABLES}
    applied = spark.read.parquet(f"{base}/{APPLIED}") if W.has_table(spark, base, APPLIED) else None

    version = W.begin_version(warehouse_root)
    W.write_table(CH.unknown_op_changes(changes), f"{W.quarantine_path(warehouse_root, version.rsplit('/', 1)[-1])}/unknown_changes")
    latest = stored(_not_yet_applied(CH.latest_changes(changes), applied))
    upserts = stored(CH.winning_upserts(latest, keep=("change_id",)))

    dims = {}
    for key, on in D.NATURAL_KEYS.items():
        members = upserts.groupBy(*on).agg(F.min("change_id").alias("first_change"))
        dims[key] = stored(D.extend_dimension(tables[DIMENSION_OF[key]], members, key, "OrderDate" if key == "date_key" else "first_change"))
    changed = D.resolve_fact_keys(upserts, dims).select(*D.FACT_COLUMNS)
    fact = stored(CH.without_changed(tables["fact_sales"], latest).unionByName(changed))

    S.write_star({DIMENSION_OF[key]: dim for key, dim in dims.items()} | {"fact_sales": fact}, version)
    gate, error = S.check_written(spark, version, min_row_count, max_null_fraction)
    if error:
        _log.error("changes not published: %s", error)
        return MergeResult(fact, gate, None, error)
    now = latest.select(*C.LINE_KEY, "changed_at", "change_id")
    W.write_table(now if applied is None else CH.without_changed(applied, latest).unionByName(now), f"{version}/{APPLIED}")
    S.write_reports(spark, version)
    W.commit(spark, version)
    return MergeResult(fact, gate, version)
