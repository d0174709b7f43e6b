"""Parsing and formatting expressions for invoice text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that CSV exports use for a missing value (the pandas default
# missing-value tokens), compared exactly.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

INVOICE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
_INVOICE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def null_if_missing_token(col: Column) -> Column:
    """Null for a missing-value token, the text unchanged otherwise."""
    return F.when(col.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def parse_invoice_date(col: Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to timestamp_ntz; anything else fails the job.

    Null stays null. The check does not depend on the session's ANSI setting.
    """
    strict = F.when(col.rlike(_INVOICE_DATE_PATTERN), col.try_cast("timestamp_ntz"))
    # Named once: matching the pattern takes longer than the cast.
    return F.coalesce(strict, F.when(col.isNotNull(), F.raise_error(
        F.concat(F.lit(f"invoice_date does not parse as {INVOICE_DATE_FORMAT}: "), col))))


def parse_customer_id(col: Column) -> Column:
    """Buyer number text (``20143.0``, ``20143``) to a long, truncated toward zero.

    Null, empty, junk or out-of-range text gives null. Going through a decimal
    keeps ids above 2^53 exact, which a double would not.
    """
    as_decimal = col.try_cast("decimal(38,9)")
    return as_decimal.try_cast("bigint")


def format_pounds(col: Column) -> Column:
    """Whole pounds with thousands separators, e.g. £1,234 (half to even)."""
    return F.concat(F.lit("£"), F.format_number(col, 0))


def format_percent_1dp(fraction: Column) -> Column:
    """A fraction as a percentage with one decimal, e.g. 0.85 -> 85.0%."""
    return F.concat(F.format_number(fraction * F.lit(100.0), 1), F.lit("%"))
