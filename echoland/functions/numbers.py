"""Strict parsing of numeric strings.

Spark's casts are more lenient than the tile and log formats allow: they accept '1d', '0x1p3' and
tab-padded text. Strings are therefore validated with a regex first. The patterns never backtrack,
so matching takes linear time even on long malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_TEXT = rf"\A *+(?:{_DECIMAL}|(?i:nan|[+-]?+inf(?:inity)?+)) *+\z"
_INTEGER_TEXT = r"\A *+[+-]?+[0-9]++ *+\z"
_PLAIN_TEXT = r"\A[ -9]*+\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def has_only_numeric_chars(text: Column) -> Column:
    """Check whether the text contains only characters in the ASCII range from space to '9'.

    Spark's casts are strict for such text, and this check is cheaper than full format validation.
    """
    return text.rlike(_PLAIN_TEXT)


def parse_double(text: Column, known_plain: Column | None = None) -> Column:
    """Parse a decimal number, NaN or infinity to the nearest double, or null if invalid.

    Surrounding spaces are allowed. ``known_plain`` lets one row-level ``has_only_numeric_chars``
    check cover all fields. Empty strings still skip the cast, because failed casts are slow.
    """
    should_cast = text.rlike(_NUMBER_TEXT)
    if known_plain is not None:
        should_cast = (known_plain & (text != "")) | should_cast
    return F.when(should_cast, text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``data_type``, or null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(data_type))
