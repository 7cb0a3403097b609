"""Samples for fitting classifiers on labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold 0..folds-1 of a document, from the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def bounded(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the rows at most, chosen by a hash of ``key``, the same in every run."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(_place(key) < int(share * (1 << 20)))


def bounded_each(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """Like :func:`bounded` for the rows of every ``label``, whose number is added as ``of_label``."""
    sizes = rows.groupBy(label).agg(F.count("*").alias("of_label"))
    return rows.join(F.broadcast(sizes), label).where(_place(key) * F.col("of_label") < most * (1 << 20))


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20))
