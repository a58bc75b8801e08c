"""Row keys, sampling and replication for tables whose ids may be duplicated or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 40


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str = "text") -> Column:
    """Return the MD5 digest of a text, treating null as empty."""
    return F.md5(null_to_empty(text))


def row_key(*columns: Column | str) -> Column:
    """Hash several columns into a key that distinguishes null from every other value."""
    return F.md5(
        F.to_json(F.array(*(F.coalesce(column).cast("string") for column in columns)))
    )


def with_node_id(df: DataFrame) -> DataFrame:
    """Add a unique id column, ``node``. Ids are stable only once the DataFrame is materialised."""
    return df.withColumn("node", F.monotonically_increasing_id())


def integer_range(end: Column | str, start: Column | int = 0) -> Column:
    """Return an array of the integers in ``[start, end)``, or null if the range is empty."""
    first, last = F.lit(start), F.coalesce(end) - 1
    return F.when(first <= last, F.sequence(first, last))


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hashes, regardless of order and partitioning.

    Rows with hashes well above the cutoff are filtered out in the scan, so few reach the sort.
    """
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_RANGE))
    return (
        df.filter(row_hash < fraction * _HASH_RANGE).orderBy(row_hash).limit(max_rows)
    )


def repeat_rows(df: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """For each (key, copies) row of ``copy_counts``, repeat one matching row ``copies`` times.

    Rows are deduplicated by key independently of input order. All columns are preserved.
    """
    deduplicated = (
        df.select(key.alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    repeated = deduplicated.join(copy_counts, "key").select(
        "row", F.explode(integer_range("copies"))
    )
    return repeated.select("row.*")
