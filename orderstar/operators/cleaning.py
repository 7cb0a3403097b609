"""Schema contract, typing, ordered deduplication and the null filter.

The cleaning order matters and is kept on purpose: types first, then the first
copy of every line key survives, and only then are incomplete rows dropped. A
broken first copy therefore removes a later valid copy of the same line too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import expressions as X

SEQ = "_seq"

# The nine business columns of an order-line extract, in publication order.
BUSINESS_COLUMNS = (
    "SalesOrderNumber", "SalesOrderLineNumber", "OrderDate", "CustomerName",
    "EmailAddress", "Item", "Quantity", "UnitPrice", "TaxAmount",
)
LINE_KEY = ("SalesOrderNumber", "SalesOrderLineNumber")
TEXT_COLUMNS = ("SalesOrderNumber", "OrderDate", "CustomerName", "EmailAddress", "Item",
                "Quantity", "UnitPrice", "TaxAmount")
NUMBER_COLUMNS = ("Quantity", "UnitPrice", "TaxAmount")
REQUIRED_NOT_NULL = ("OrderDate", "Quantity", "UnitPrice", "CustomerName", "Item")
# Columns that cleaning lets be null but a published fact row should have.
PUBLISHED_NOT_NULL = ("SalesOrderNumber", "SalesOrderLineNumber", "TaxAmount")
CLEAN_COLUMNS = (SEQ,) + BUSINESS_COLUMNS + ("LineTotal",)


class SchemaError(ValueError):
    """The input lacks required columns; raised before any row is read."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def missing_columns(columns: Sequence[str], required: Sequence[str] = BUSINESS_COLUMNS) -> list[str]:
    """Required names absent from ``columns``, compared case-sensitively, in required order."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`SchemaError` naming every missing column.

    Only the analysed schema is inspected, so no Spark job runs. Extra columns
    and column types are not checked.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise SchemaError(missing)
    return df


def project_columns(df: DataFrame, columns: Sequence[str] = (SEQ,) + BUSINESS_COLUMNS) -> DataFrame:
    """Keep ``columns`` in the given order; extra source columns are dropped."""
    return df.select(*columns)


def apply_null_tokens(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Turn missing-value tokens into SQL nulls in the given text columns."""
    text = [c for c in columns if c in df.columns and dict(df.dtypes)[c] == "string"]
    return df.withColumns({c: X.null_if_token(c) for c in text})


def type_lines(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Apply null tokens and give OrderDate, Quantity, UnitPrice and TaxAmount their types.

    Strings are neither trimmed nor case-folded. Other columns are unchanged.
    Dates are ISO text unless ``date_format`` states another format.
    """
    df = apply_null_tokens(df)
    # Parse first, check finiteness in a second projection: the optimizer keeps
    # the steps apart instead of inlining the parse into every reference.
    df = df.withColumns({c: X.parse_decimal(c) for c in NUMBER_COLUMNS})
    casts: dict[str, Column] = {"OrderDate": X.coerce_timestamp("OrderDate", date_format)}
    casts.update({c: X.finite_or_null(c) for c in NUMBER_COLUMNS})
    if dict(df.dtypes).get("SalesOrderLineNumber") == "string":
        casts["SalesOrderLineNumber"] = F.when(
            F.col("SalesOrderLineNumber").rlike(r"^\s*[+-]?[0-9]+\s*$"),
            F.trim(F.col("SalesOrderLineNumber")).try_cast("bigint"))
    return df.withColumns(casts)


def first_copy_rank(keys: Sequence[str] = LINE_KEY, order: str = SEQ) -> Column:
    """Rank of a row among rows sharing ``keys``, earliest ``order`` first; nulls in keys are equal."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order))


def dedup_first(df: DataFrame, keys: Sequence[str] = LINE_KEY, order: str = SEQ) -> DataFrame:
    """Keep the row with the lowest ``order`` value per key.

    Planned as a rank-one filter over a window partitioned by the key. Spark
    inserts a partial group limit before the shuffle, so each map task sends at
    most one row per key: a hot key costs no more than one row per task.
    """
    return (df.withColumn("_rank", first_copy_rank(keys, order))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def incomplete(columns: Sequence[str] = REQUIRED_NOT_NULL) -> Column:
    """True for rows that lack any of the required values."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] = REQUIRED_NOT_NULL) -> DataFrame:
    """Drop rows with a null in any of ``columns``; zeros and negatives pass."""
    return df.dropna(how="any", subset=list(columns))


def null_columns(columns: Sequence[str]) -> Column:
    """Names of those ``columns`` that are null in a row, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def add_line_total(df: DataFrame) -> DataFrame:
    """Append LineTotal = quantity * price + tax in cents, null when tax is null."""
    return df.withColumn("LineTotal", X.line_total("Quantity", "UnitPrice", "TaxAmount"))


def clean_lines(raw: DataFrame, keep: Sequence[str] = (), date_format: str | None = None) -> DataFrame:
    """Validate, type, deduplicate, filter and derive LineTotal from raw order lines.

    ``raw`` must carry the nine business columns and a unique ``_seq`` that gives
    input order. The result has the columns of :data:`CLEAN_COLUMNS`, plus any
    source columns named in ``keep`` (such as the delivering run). Dates are ISO
    text unless ``date_format`` states another format, such as ``dd/MM/yyyy``.
    """
    require_columns(raw, (SEQ,) + BUSINESS_COLUMNS)
    # Deduplication only needs the key with null tokens applied, so it runs
    # first and the parsing of numbers and dates happens after the shuffle,
    # spread over all shuffle partitions and only for first copies.
    return (project_columns(raw, (SEQ,) + BUSINESS_COLUMNS + tuple(keep))
            .transform(apply_null_tokens)
            .transform(dedup_first)
            .transform(type_lines, date_format)
            .transform(drop_incomplete)
            .transform(add_line_total))


def classify_lines(raw: DataFrame) -> DataFrame:
    """``_seq`` of every raw line with its fate: ``kept``, ``duplicate`` or ``incomplete``.

    ``missing`` names the required values that a line lacks. The first copy of
    each key comes from a partially aggregated ``min(_seq)``, and lines find it by
    ``_seq``, which is unique. So no text is shuffled but the keys, and a key
    repeated very often never lands whole on one task.
    """
    require_columns(raw, (SEQ,) + BUSINESS_COLUMNS)
    typed = project_columns(raw).transform(type_lines)
    first = typed.groupBy(*LINE_KEY).agg(F.min(SEQ).alias("kept_seq")).select("kept_seq")
    lines = typed.select(SEQ, null_columns(REQUIRED_NOT_NULL).alias("missing"))
    return (lines.join(first, lines[SEQ] == first["kept_seq"], "left")
                 .withColumn("fate", F.when(F.col("kept_seq").isNull(), F.lit("duplicate"))
                                      .when(F.size("missing") > 0, F.lit("incomplete"))
                                      .otherwise(F.lit("kept")))
                 .drop("kept_seq"))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning removed, with the reason.

    ``reason`` is ``duplicate`` for a later copy of a line key, else
    ``incomplete``; ``missing`` lists the required fields that are null after
    typing, in check order, and is empty for duplicates.
    """
    fate = classify_lines(raw)
    return (fate.filter(F.col("fate") != "kept")
                .select(SEQ, F.col("fate").alias("reason"),
                        F.when(F.col("fate") == "incomplete", F.col("missing"))
                         .otherwise(F.array().cast("array<string>")).alias("missing")))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: lines read, duplicates and incomplete lines dropped, their sum, lines kept."""
    fate = classify_lines(raw)
    return fate.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("fate") == "duplicate").cast("bigint").alias("duplicates"),
        F.count_if(F.col("fate") == "incomplete").cast("bigint").alias("incomplete"),
        F.count_if(F.col("fate") == "kept").cast("bigint").alias("rows_kept"),
    ).select("rows_read", "duplicates", "incomplete",
             (F.col("duplicates") + F.col("incomplete")).alias("dropped"), "rows_kept")


def cleaning_audit_schema() -> str:
    return "rows_read bigint, duplicates bigint, incomplete bigint, dropped bigint, rows_kept bigint"
