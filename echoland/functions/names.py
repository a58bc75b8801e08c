"""Expressions for file names and paths in manifests, listings and scans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A manifest token is a tile name if it contains this pattern; the dot matches any character.
TILE_NAME_PATTERN = r"(?s)[A-Z0-9_-].parquet"

_LAST_TOKEN = r"(?<!\S)(\S++)\s*+\z"
_TRAIN_WORD = r"(?:\A|[^\p{L}\p{N}_])(?i:TRAIN)(?![\p{L}\p{N}_])"


def last_token(line: Column) -> Column:
    """Return the last token delimited by ASCII whitespace, or an empty string for a blank line."""
    return F.regexp_extract(line, _LAST_TOKEN, 1)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Return the path before its last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def strip_suffix(path: Column, suffix: str) -> Column:
    """Remove a suffix from a path. Assumes that the path ends with it."""
    return F.left(path, F.length(path) - len(suffix))


def tile_path() -> Column:
    """Build a typed tile's path within the store from its split and file_name."""
    return F.concat("split", F.lit("/"), "file_name")


def is_train_name(name: Column) -> Column:
    """Check whether a file name contains TRAIN as a whole word (case-insensitive)."""
    return name.rlike(_TRAIN_WORD)


def decoded_path(uri: Column) -> Column:
    """Decode a percent-encoded path from a scan's file metadata, where plus signs are literal."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
