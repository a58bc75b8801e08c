"""Expressions for word tokenization and line counting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of two or more ASCII letters in the lower-cased text.
WORD_PATTERN = r"[a-z][a-z]+"


def words(text: Column) -> Column:
    """Extract the lower-cased words in order, or return null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def line_count(text: Column) -> Column:
    """Count lines terminated by LF, CR or CRLF, plus any unterminated final line."""
    has_unterminated_line = (text != "") & ~text.endswith("\n") & ~text.endswith("\r")
    num_line_breaks = (
        _count_occurrences(text, "\n")
        + _count_occurrences(text, "\r")
        - _count_occurrences(text, "\r\n")
    )
    return num_line_breaks + has_unterminated_line.cast("int")


def _count_occurrences(text: Column, substring: str) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring)).cast("bigint")
