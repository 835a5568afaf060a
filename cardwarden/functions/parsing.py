"""Strict parsing of raw text fields. Invalid values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.schemas import AMOUNT_TYPE

# Input formats: timestamps as yyyy-MM-dd HH:mm:ss, amounts with a decimal comma or point.
# Year 0000 is invalid.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_AMOUNT_PATTERN = r"\A[+-]?[0-9]+(?:[,.][0-9]+)?\z"

# Leading zeros and digits past the third decimal don't affect an amount rounded to two places.
_SIGNIFICANT_DIGITS_PATTERN = (
    r"\A([+-]?)(?>0*(?=[0-9]))([0-9]++(?:\.[0-9]{1,3})?)[0-9]*\z"
)
_MAX_DECIMAL_PRECISION = 38


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(column), F.lit(""))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_amount(text: Column) -> Column:
    """Check whether text is an optionally signed integer or decimal (comma or point separator)."""
    return text.rlike(_AMOUNT_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding to two decimals with HALF_UP; null if malformed or too large."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    castable = F.when(
        F.octet_length(text) <= _MAX_DECIMAL_PRECISION, normalized
    ).otherwise(F.regexp_replace(normalized, _SIGNIFICANT_DIGITS_PATTERN, "$1$2"))
    return F.when(is_amount(text), castable.try_cast(AMOUNT_TYPE))
