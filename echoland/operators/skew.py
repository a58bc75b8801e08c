"""Skew-resistant joins and running totals.

A window sends a whole group to one task, as does joining rows back to their own aggregate.
These helpers first split each group into salt or range buckets. Windows then run over one row per
bucket, or within a single bucket, and the bucket becomes part of the join key.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from echoland.functions.conditions import null_safe_join_condition
from echoland.storage.scratch import materialize

SALT_BUCKETS = 4096
BROADCAST_LIMIT_BYTES = 64 << 20
ROWS_PER_TASK = 250_000

_RANGE_BUCKET_BITS = 12
_STREAM_SALT_BUCKETS = 32
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_BITS_PER_KEY = 4
_BYTES_PER_FIELD = 16


def range_bucket(value: Column | str) -> Column:
    """Map an integer to an order-preserving bucket of 4,096 consecutive values."""
    return F.shiftright(value, _RANGE_BUCKET_BITS)


def salt_from_id(id_col: str) -> Column:
    """Derive a salt from an ID assigned in arrival order.

    Rows of a typical group arrive together, so they share a salt and pre-aggregate to one row.
    A hot key spans many ID ranges, and therefore many salt buckets.
    """
    return salt_from_hash(range_bucket(id_col))


def salt_from_hash(value: Column | str, num_buckets: int = SALT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(num_buckets))


def compute_num_partitions(df: DataFrame) -> int:
    """Return enough partitions to use all cores and stay within ROWS_PER_TASK. Triggers a count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(df.count() / ROWS_PER_TASK))


def deduplicate_with_counts(
    df: DataFrame, id_col: str, together: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except ``id_col`` and count each row's occurrences.

    When most rows are distinct, a plain aggregation buffers a task's entire input on both sides of
    the shuffle, so the partition count here scales with the row count. Duplicates are first counted
    per ``id_col`` range, which spreads heavily repeated rows across tasks. The output is
    partitioned by the ``together`` columns, so grouping by them needs no further shuffle.
    """
    num_partitions = compute_num_partitions(df)
    columns = [name for name in df.columns if name != id_col]
    return (
        df.select(*columns, range_bucket(id_col).alias("_run"))
        .repartition(num_partitions, "_run")
        .groupBy("_run", *columns)
        .agg(F.count("*").alias("copies"))
        .repartition(num_partitions, *(together or columns))
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Mapping[str, Column],
    lane: Column,
    partials: Sequence[Column],
    merge: Callable[[DataFrame], DataFrame],
    values: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to every row, using null-safe key matching.

    ``lane`` is the salt, and ``partials`` aggregate each (keys, salt) bucket on the map side.
    ``merge`` receives these partial aggregates, with a column for each named key, and adds the
    ``values`` columns using windows that see at most one row per salt. The input is shuffled at
    most once, by salted key.
    """
    salted_keys = {**keys, "_lane": lane}
    partials_df = df.groupBy(
        *(key.alias(name) for name, key in salted_keys.items())
    ).agg(*partials)
    key_aliases = {name: f"_piece_{name}" for name in salted_keys}
    merged_df = (
        merge(partials_df).select(*salted_keys, *values).withColumnsRenamed(key_aliases)
    )
    join_condition = null_safe_join_condition(
        list(salted_keys.values()), list(map(F.col, key_aliases.values()))
    )
    return df.join(merged_df, join_condition, "left").drop(*key_aliases.values())


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    bucket: Column | None = None,
) -> DataFrame:
    """Add running_total and group_total, the cumulative and total ``weight`` within each group.

    This is a two-level prefix sum. ``bucket`` splits each group and must be non-decreasing in
    ``order_by``. It defaults to the range bucket of the first sort column, which must then be an
    integer. Rows that tie on ``order_by`` get the same total.
    """
    bucketed_df = df.withColumns(
        {
            "_chunk": range_bucket(order_by[0]) if bucket is None else bucket,
            "_weight": weight,
        }
    )
    # A single struct key lets the window and the join share a shuffle, and makes the join null-safe.
    bucket_key = F.struct(*keys, "_chunk")
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        bucketed_df.groupBy(*keys, "_chunk")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            bucket_key.alias("_piece"),
            (
                F.sum("_weight").over(group_window.orderBy("_chunk")) - F.col("_weight")
            ).alias("_before"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    bucket_running_total = F.sum("_weight").over(
        Window.partitionBy("_piece").orderBy(*order_by)
    )
    return (
        bucketed_df.withColumn("_piece", bucket_key)
        .withColumn("_within", bucket_running_total)
        .join(offsets_df, "_piece", "left")
        .withColumn("running_total", F.col("_before") + F.col("_within"))
        .drop("_piece", "_chunk", "_weight", "_before", "_within")
    )


def median_from_counts(value_col: str, count_col: str) -> Column:
    """Build an exact median aggregate over distinct values with counts and running totals."""

    def value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("running_total") - F.col(count_col) + 1, F.col("running_total")
        )
        return F.max(F.when(contains_rank, F.col(value_col).cast("double")))

    total = F.col("group_total")
    return (
        value_at_rank(F.shiftright(total + 1, 1))
        + value_at_rank(F.shiftright(total, 1) + 1)
    ) / 2


def salted_join(
    df: DataFrame,
    values: DataFrame,
    keys: str | Sequence[str],
    salt: Column | str,
    how: Literal["left", "semi", "anti"] = "left",
) -> DataFrame:
    """Join a skewed DataFrame to ``values``, a lookup table with one row per key.

    Rows are hashed into buckets by ``salt``, and each lookup row is replicated only to the buckets
    containing its key. A hot key is thus split thousands of ways, while a rare key is not
    replicated. Streaming keys are not known in advance, so for streams every lookup row is
    replicated to a small, fixed number of buckets.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    salted_df = df.withColumn(
        "_lane",
        salt_from_hash(salt, _STREAM_SALT_BUCKETS if df.isStreaming else SALT_BUCKETS),
    )
    if df.isStreaming:
        replicated_df = values.withColumn(
            "_lane", F.explode(F.lit(list(range(_STREAM_SALT_BUCKETS))))
        )
    else:
        replicated_df = salted_df.select(*keys, "_lane").distinct().join(values, keys)
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def broadcast_or_salted_join(
    df: DataFrame,
    values: DataFrame,
    keys: str | Sequence[str],
    salt: Column | str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join a flat lookup table by broadcast if it fits the limit, else by ``salted_join``."""
    values = materialize(values, "values")
    if estimate_size_bytes(values) <= broadcast_limit:
        return df.join(
            F.broadcast(values), keys if isinstance(keys, str) else list(keys), "left"
        )
    return salted_join(df, values, keys, salt)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    id_col: str,
    how: Literal["semi", "anti"] = "semi",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Filter rows with a semi or anti join on all columns of ``keys_df``.

    ``keys_df`` is broadcast if its estimated size fits the limit. Otherwise the join is salted by
    ``id_col``, and for 'semi' the rows are pre-filtered with a Bloom filter during the scan.
    """
    keys = keys_df.columns
    if estimate_size_bytes(keys_df) <= broadcast_limit:
        return df.join(F.broadcast(keys_df), keys, how).select(df.columns)
    if how == "semi" and not df.isStreaming:
        df = materialize(apply_bloom_filter(df, keys_df), "sieved")
    return salted_join(df, keys_df, keys, id_col, how).select(df.columns)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows matching ``keys_df``, plus some false positives, without shuffling ``df``.

    Each key sets a few bits in one of a fixed number of words, which bounds the broadcast size.
    With ten million keys, the false positive rate is about 1%.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63)
        for n in range(_BLOOM_FILTER_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "semi")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on a flat DataFrame's size in a join, in bytes. Scans the data."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("bigint"),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def share_of_total(df: DataFrame, value_col: str) -> Column:
    """Return each value as a fraction of the column total, or null if the total is 0."""
    return F.try_divide(
        F.col(value_col), df.agg(F.sum(F.col(value_col).cast("double"))).scalar()
    )
