"""Warehouse publication: all-or-nothing refresh, clustered fact layout, SQL and CSV.

A Parquet overwrite is not atomic across tables, so every publication writes a
complete new version into its own folder and only then writes a commit marker.
Readers resolve the newest committed version; a stopped or failed publication
leaves an uncommitted folder that no reader ever sees, and the previous version
stays in place until the new one is complete.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"
VERSIONS = "versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_name() -> str:
    """Sortable, unique name of a warehouse version: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{version}"


# Version folders that this process began; it removes no others.
_begun: set[str] = set()


def begin_version(root: str) -> str:
    """Folder for a new version under ``root``, which readers do not see before :func:`commit`."""
    version = version_path(root, new_version_name())
    _begun.add(version)
    return version


def remove_replaced(spark: SparkSession, root: str) -> list[str]:
    """Remove the versions under ``root`` that are not current, if this process wrote them.

    Call it when no reader uses them any more. Returns the names of replaced or
    stopped versions of other processes, which stay: only their owner can tell
    whether they are still being written or read.
    """
    fs, base = _fs(spark, f"{root.rstrip('/')}/{VERSIONS}")
    current, left = current_version(spark, root), []
    for status in fs.listStatus(base) if fs.exists(base) else []:
        name = status.getPath().getName()
        if name == current:
            continue
        if version_path(root, name) in _begun:
            fs.delete(status.getPath(), True)
            _begun.discard(version_path(root, name))
        else:
            left.append(name)
    return sorted(left)


def quarantine_path(root: str, run: str) -> str:
    """Folder of the rows and files that a run set apart, kept even if the run publishes nothing."""
    return f"{root.rstrip('/')}/quarantine/{run}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of committed versions under ``root``, in the order in which their runs finished."""
    fs, base = _fs(spark, f"{root.rstrip('/')}/{VERSIONS}")
    if not fs.exists(base):
        return []
    names = []
    for st in fs.listStatus(base):
        if st.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                finished = fs.getFileStatus(marker).getModificationTime()
                names.append((finished, st.getPath().getName()))
    return [name for _, name in sorted(names)]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version, or None when nothing was ever published."""
    names = committed_versions(spark, root)
    return names[-1] if names else None


def commit(spark: SparkSession, path: str) -> None:
    """Make a fully written version visible by writing its marker last."""
    fs, p = _fs(spark, f"{path}/{COMMIT_MARKER}")
    fs.create(p, True).close()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` was written to its end."""
    fs, p = _fs(spark, f"{path}/{COMMIT_MARKER}")
    return fs.exists(p)


def discard(spark: SparkSession, path: str) -> None:
    """Remove an uncommitted version folder that the current run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, COMMIT_MARKER)):
        fs.delete(p, True)


def has_table(spark: SparkSession, version: str, name: str) -> bool:
    """Whether a version folder holds a table of this name."""
    fs, p = _fs(spark, f"{version}/{name}")
    return fs.exists(p)


def write_table(df: DataFrame, path: str) -> None:
    """Write one table as Parquet into the new folder ``path``."""
    df.write.parquet(path)


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
            extra: Mapping[str, callable] | None = None) -> str:
    """Write every table into a new version folder, then commit it; returns the folder.

    ``extra`` maps names to callables ``(version_folder) -> None`` that run after
    the tables are written and before the commit, such as reports computed from
    the freshly written tables. Nothing becomes visible unless all steps finish.
    """
    version = begin_version(root)
    for name, df in tables.items():
        write_table(df, f"{version}/{name}")
    for step in (extra or {}).values():
        step(version)
    commit(spark, version)
    return version


def read_published(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The tables of the newest committed version; an error when none exists."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed warehouse version under {root}")
    base = version_path(root, version)
    return {n: spark.read.parquet(f"{base}/{n}") for n in names}


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Expose tables to SQL under their names (session-scoped temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def warehouse_sql(spark: SparkSession, root: str, sql: str,
                  names: Sequence[str] = ("dim_customer", "dim_product", "dim_date", "fact_sales")) -> DataFrame:
    """Run an analyst's SQL over the published tables, referenced by their names."""
    register_views(spark, read_published(spark, root, names))
    return spark.sql(sql)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str] = ("date_key", "customer_key", "product_key"),
                    rows_per_file: int = 5_000_000, rows_per_group: int = 100_000) -> None:
    """Write ``df`` into the new folder ``path`` so that a filter on any one key skips unrelated row groups.

    Rows are sorted along a Z-order curve: the bits of the keys' positions in
    their own ranges take turns, so a stretch of the curve is narrow in every
    key, and Parquet's smallest and largest values per row group tell which
    groups to read. Keys are numbered from 1 without gaps, so a position is the
    key's share of the largest one. The number of files follows the rows.
    """
    top = df.agg(F.count(F.lit(1)).alias("rows"), *[F.max(k).alias(k) for k in keys]).first()
    bits = 60 // len(keys)
    curve = F.lit(0).cast("bigint")
    for i, k in enumerate(keys):
        place = F.floor((F.coalesce(k, F.lit(1)) - 1) * float((1 << bits) - 1) / max(1, top[k] or 1)).cast("bigint")
        for b in range(bits):
            curve = curve.bitwiseOR(F.shiftleft(F.shiftright(place, b).bitwiseAND(F.lit(1)), b * len(keys) + i))
    files = -(-top["rows"] // rows_per_file) or 1
    (df.withColumn("_curve", curve).repartitionByRange(files, "_curve").sortWithinPartitions("_curve").drop("_curve")
       .write.option("parquet.block.row.count.limit", rows_per_group).parquet(path))


def plain_number(c, scale: int = 2):
    """Decimal text without exponent or trailing fractional zeros (3.0 -> 3, 1.50 -> 1.5)."""
    text = F.col(c).cast(f"decimal(38,{scale})").cast("string") if isinstance(c, str) else \
        c.cast(f"decimal(38,{scale})").cast("string")
    if scale == 0:
        return text
    text = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(text, r"\.$", "")


def export_csv(df: DataFrame, path: str, order: Sequence, money: Sequence[str] = (),
               numbers: Mapping[str, int] | None = None) -> None:
    """Write a small report as one CSV file with a header, in ``order``, into the new folder ``path``.

    Money and other doubles are written as plain decimals (never exponent form);
    fields with commas or quotes are quoted with doubled quotes and nulls are
    empty fields. Only report-sized results belong here: the file is one task.
    """
    formats = {c: plain_number(c, 2) for c in money}
    formats.update({c: plain_number(c, s) for c, s in (numbers or {}).items()})
    out = df.coalesce(1).sortWithinPartitions(*order)
    out = out.withColumns(formats) if formats else out
    (out.write
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
