"""Landed CSV files held line by line: header check and field parsing.

Each row of the input is one physical line (file_path, line_no, text). The
header is each file's first line. Fields are split with one regular expression
(quoted fields may hold commas and doubled quotes) and bound to the header by
name, so column order may differ between files. All work is per line plus one
join with the small per-file header table; no file is read by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions import expressions as X
from orderstar.operators.cleaning import BUSINESS_COLUMNS
from orderstar.operators.keys import assign_keys

# One field with the comma before it: either double-quoted (a doubled quote
# stands for one quote) or a run of characters without comma. The possessive
# quantifiers keep the matcher from recursing over long fields.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def split_fields(text: Column) -> Column:
    """Array of the line's fields, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: the header line's fields and its line number."""
    return (lines.groupBy("file_path")
                 .agg(F.min_by("text", "line_no").alias("header_text"), F.min("line_no").alias("header_line"))
                 .withColumn("header", split_fields(F.col("header_text")))
                 .drop("header_text"))


def missing_required(header: Column, required: Sequence[str] = BUSINESS_COLUMNS) -> Column:
    """Required names absent from the header array, in required order (exact comparison)."""
    return F.filter(F.array(*[F.when(~F.array_contains(header, c), F.lit(c)) for c in required]),
                    lambda x: x.isNotNull())


def require_columns(lines: DataFrame, required: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Per file: which required columns its header lacks, and whether none is missing."""
    headers = file_headers(lines)
    return headers.select("file_path", missing_required(F.col("header"), required).alias("missing"),
                          (F.size(missing_required(F.col("header"), required)) == 0).alias("ok"))


def parse_lines(lines: DataFrame, required: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Every data line of every file bound to its header, with its fate.

    Columns: file_path, line_no, ``n_fields``, ``n_header``, ``ok`` (the file's
    header has every required column), ``too_long`` and the required columns as
    text with null tokens turned into nulls; blank lines are left out.
    """
    headers = file_headers(lines)
    data = (lines.join(headers, "file_path", "inner")
                 .filter((F.col("line_no") != F.col("header_line")) & (F.col("text") != ""))
                 .withColumn("fields", split_fields(F.col("text"))))
    bound = {c: X.null_if_token(F.try_element_at(F.col("fields"), F.nullif(F.array_position(F.col("header"), c), F.lit(0)).cast("int")))
             for c in required}
    return data.select(
        "file_path", "line_no",
        F.size("fields").alias("n_fields"), F.size("header").alias("n_header"),
        (F.size(missing_required(F.col("header"), required)) == 0).alias("ok"),
        (F.size("fields") > F.size("header")).alias("too_long"),
        *[v.alias(c) for c, v in bound.items()],
    )


def csv_scan(lines: DataFrame, required: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Accepted data lines as raw order-line records (text), in (file_path, line_no) order."""
    parsed = parse_lines(lines, required)
    return (parsed.filter(F.col("ok") & ~F.col("too_long"))
                  .select("file_path", "line_no", *required))


def rejected_rows(lines: DataFrame, required: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Over-long data lines of files that pass the header check, with file and line."""
    parsed = parse_lines(lines, required)
    return (parsed.filter(F.col("ok") & F.col("too_long"))
                  .select("file_path", "line_no", "n_fields", "n_header"))


def with_input_order(records: DataFrame) -> DataFrame:
    """Add ``_seq``, increasing in (file_path, line_no) order, and type the line number, for first-copy deduplication.

    Line numbers written differently, such as 1, 01 and 1.0, are one; text that
    is no whole number is null.

    Only the distinct file paths are numbered (a small table); ``_seq`` is the
    file's number in the high bits and the line number in the low 32 bits, so
    no pass sorts the lines themselves.
    """
    files = assign_keys(records.select("file_path").distinct(), "file_path", "_file_no")
    return (records.join(files, "file_path", "inner")
                   .withColumn("_seq", F.shiftleft(F.col("_file_no"), 32) + F.col("line_no"))
                   .withColumn("SalesOrderLineNumber", X.whole_number("SalesOrderLineNumber"))
                   .drop("_file_no"))
