"""Text and URL column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from echoland.llm.rows import null_to_empty

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased text between the first ``://`` and the path; empty if there is none."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Return the URL path, without query or fragment; empty if there is no host."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)
