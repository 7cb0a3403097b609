"""Column expressions used by the cleaning and modelling steps.

Every helper takes and returns a :class:`pyspark.sql.Column`, so it runs inside
whole-stage code generation on the executors; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader of the original job treats as a missing value, in every
# column: the empty string and the usual spreadsheet and NumPy spellings of
# "not available" and "not a number".
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# White space as Python's str.strip() sees it, listed explicitly (a fixed class
# is much faster than Java's Unicode-aware \s): ASCII tab to carriage return,
# space, the separators U+001C..U+001F, next line, no-break space and the
# Unicode space separators, line and paragraph separators.
_WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_LEADING_WS = "^" + _WS + "+"
_TRAILING_WS = _WS + r"+\z"

# Plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. Rejects hex, Java type suffixes such as
# 1d, words such as inf, thousands separators and currency signs.
_DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PADDED_NUMBER = "^" + _WS + "*(" + _DECIMAL_NUMBER + ")" + _WS + r"*\z"

# ISO date, optionally followed by a space or T and a time of day.
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the text equals one of the missing-value tokens, else unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode white space of every kind from both ends of a string."""
    c = _col(c)
    return F.regexp_replace(F.regexp_replace(c, _LEADING_WS, ""), _TRAILING_WS, "")


def parse_decimal(text: Column | str) -> Column:
    """Double value of text that is a plain decimal number between optional white space, else null.

    One anchored regular expression both validates and strips the number; no
    match extracts an empty string, whose cast is null.
    """
    return F.regexp_extract(_col(text), _PADDED_NUMBER, 1).try_cast("double")


def finite_or_null(c: Column | str) -> Column:
    """The value when finite; NaN and infinities become null."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def coerce_number(c: Column | str) -> Column:
    """Parse decimal text into a double; anything else, and non-finite values, is null.

    Outer white space is allowed; thousands separators, currency signs, words,
    hexadecimal and type suffixes are not.
    """
    return finite_or_null(parse_decimal(null_if_token(c)))


def whole_number(c: Column | str) -> Column:
    """The bigint that number text stands for, however it is written; null when it is none."""
    value = coerce_number(c)
    return F.coalesce(F.when(value.isNotNull(), _col(c).try_cast("bigint")),
                      F.when(value == F.floor(value), value.try_cast("bigint")))


def coerce_timestamp(c: Column | str, date_format: str | None = None) -> Column:
    """Parse ISO date or date-time text into a naive timestamp; bad text is null.

    With ``date_format``, such as ``dd/MM/yyyy``, only text wholly in that format
    is a date: it must come out the same when written again. The session's time
    zone must be UTC, as the job settings have it.

    The layout is checked first, then the calendar: an impossible date such as
    30 February or month 13 fails the cast and becomes null, and year 0000 does
    not exist in the proleptic Gregorian calendar used by the source system.
    """
    text = null_if_token(c)
    if date_format:
        value = F.try_to_timestamp(text, F.lit(date_format))
        return F.when(F.date_format(value, date_format) == text, value.cast("timestamp_ntz"))
    ok = text.rlike(_ISO_DATE_TIME) & (F.substring(text, 1, 4) != "0000")
    return F.when(ok, text.try_cast("timestamp_ntz"))


def line_total(quantity: Column | str, unit_price: Column | str, tax: Column | str) -> Column:
    """Quantity * price + tax, in cents rounded half to even; null when any part is null."""
    amount = _col(quantity) * _col(unit_price) + _col(tax)
    return F.rint(amount * 100) / 100


def split_last_head(c: Column | str) -> Column:
    """Text before the last comma; the whole text when there is no comma."""
    return F.regexp_replace(_col(c), r",[^,]*\z", "")


def split_last_tail(c: Column | str) -> Column:
    """Text after the last comma; null when there is no comma, empty after a trailing one."""
    c = _col(c)
    return F.when(c.contains(","), F.substring_index(c, ",", -1))


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, such as Monday."""
    return F.date_format(_col(c), "EEEE")


def month_label(year: Column | str, month: Column | str) -> Column:
    """Four-digit year, a hyphen and the two-digit month, such as 2019-07."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


# From here on, a double no longer holds every cent, and no sales line is worth that much.
AMOUNT_LIMIT = 1e13


def amount_out_of_range(c: Column | str) -> Column:
    """Whether an amount is infinite or too large to be one; false for null."""
    return F.coalesce(F.isnan(_col(c)) | (F.abs(_col(c)) >= AMOUNT_LIMIT), F.lit(False))


def cents_sum(c: Column | str) -> Column:
    """Exact sum of amounts already rounded to cents, independent of partitioning.

    Summing doubles gives a result that depends on the order in which partial
    sums meet; summing them as decimal(38,2) is exact and associative. Amounts
    out of range are left out, so that one such line never stops a report; the
    sales job names them and fails.
    """
    return F.sum(F.when(~amount_out_of_range(c), _col(c)).cast("decimal(38,2)")).cast("double")
