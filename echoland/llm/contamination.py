"""Benchmark decontamination by a prefix-filtered set join, using only DataFrame operations.

A window of a benchmark item is a set of shingles, each with its offset in the window. A document
span that contains ``needed`` of a window's ``n`` shingles must contain at least one of any
``n - needed + 1`` of them (Chaudhuri, Ganti and Kaushik, 2006). So only that many, the rarest in
the corpus, are joined with the document shingles. Each match determines a candidate position for
the window, which is verified by comparing words if it lies within the document's bounds.

The corpus is scanned twice, for shingle frequencies and for the join. Neither scan shuffles texts
or shingles, because the windows are broadcast, in several blocks if their estimated size is large.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.llm.rows import integer_range, null_to_empty, text_digest
from echoland.llm.strings import lower_ascii
from echoland.operators.skew import filter_by_keys, salt_from_hash, range_bucket
from echoland.storage.scratch import materialize

# Digits, lowercase letters and all non-ASCII characters.
_WORD = r"[a-z0-9\x80-\x{10FFFF}]+"

_BYTES_PER_ROW, _BYTES_PER_WORD = 96, 16


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching benchmark windows against documents.

    ``containment`` is the fraction of a window's shingles that must match at the same offsets in a
    span of equal length. A value of 1 requires an exact match; lower values allow substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    block_bytes: int = 256 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the overlap of each document (doc_id, text) with the benchmark items (item_id, text).

    The columns are doc_id, digest (of the text), n_words, hit_words (zero-based positions of the
    words in matched windows) and item_ids (of those windows). Both arrays are sorted and distinct.

    A null or empty text has no words and no hits. An item shorter than a window yields one window,
    and an item without words yields none. An item with a null id contributes to hit_words but not
    to item_ids. Duplicate rows and documents with null ids are preserved. Other columns are
    ignored.
    """
    windows = materialize(_build_benchmark_windows(benchmark, config), "windows")
    row_bytes = (
        _BYTES_PER_ROW
        + _BYTES_PER_WORD * F.size("window")
        + F.octet_length(F.concat_ws("", "window", F.col("item_id").cast("string")))
    )
    num_bytes, widths = windows.agg(
        F.sum(row_bytes * F.col("prefix")), F.collect_set("width")
    ).first()
    num_blocks = max(1, math.ceil((num_bytes or 0) / config.block_bytes))

    shingles = _document_shingles(documents, sorted(widths) or [config.shingle_words])
    block_matches = (
        _find_window_matches(
            shingles, windows.filter(salt_from_hash("run", num_blocks) == block), config
        ).withColumn("is_document", F.col("hit").isNull() & F.lit(block == 0))
        for block in range(num_blocks)
    )
    hit_positions = F.transform(
        "hits", lambda hit: F.sequence(hit["start"], hit["end"] - 1)
    )
    return (
        reduce(DataFrame.unionByName, block_matches)
        .groupBy("doc_id", "digest", "n_words")
        .agg(
            F.count_if("is_document").alias("rows"), F.collect_set("hit").alias("hits")
        )
        .withColumn("row", F.explode(integer_range("rows")))
        .select(
            "doc_id",
            "digest",
            "n_words",
            F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit_words"),
            F.sort_array(F.array_distinct(F.array_compact("hits.item_id"))).alias(
                "item_ids"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents whose text matches any benchmark window, preserving all columns."""
    matches = find_contamination(documents, benchmark, config)
    contaminated = materialize(
        matches.filter(F.size("hit_words") > 0).select("digest").distinct(), "leaks"
    )
    keyed = documents.select(
        "doc_id", text_digest().alias("digest"), F.struct("*").alias("row")
    )
    return filter_by_keys(keyed, contaminated, "doc_id", "anti").select("row.*")


def _words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(null_to_empty("text")), F.lit(_WORD), 0
    ).alias("words")


def _slice_words(words_col: str, start: Column, length: Column) -> Column:
    return F.slice(words_col, start + 1, length)


def _build_benchmark_windows(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return every sliding window with its shingle width, shingle count and prefix length."""
    length = F.least(F.size("words"), F.lit(config.window_words))
    width = F.least(length, F.lit(config.shingle_words))
    num_shingles = length - width + 1
    min_overlap = F.greatest(
        F.ceil(F.round(num_shingles * config.containment, 9)), F.lit(1)
    )
    return (
        benchmark.select("item_id", _words())
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - length)))
        .select(
            "item_id",
            F.xxhash64("item_id", range_bucket("start")).alias("run"),
            _slice_words("words", F.col("start"), length).alias("window"),
            width.alias("width"),
            num_shingles.alias("shingles"),
            min_overlap.alias("needed"),
            (num_shingles - min_overlap + 1).cast("int").alias("prefix"),
        )
    )


def _document_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return a row per shingle position and width, plus a sentinel row (place -1) per document."""
    pos = F.col("place")
    width = F.col("shingle_width")
    return (
        documents.select("doc_id", text_digest().alias("digest"), _words())
        .withColumn("place", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)))
        .withColumn("shingle_width", F.explode(F.lit(widths)))
        .filter((pos >= 0) | (width == widths[0]))
        .withColumn(
            "shingle", F.when(pos >= 0, F.xxhash64(_slice_words("words", pos, width)))
        )
    )


def _prefixes(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window's prefix: its rarest shingles in the corpus, with their offsets."""
    window_shingles = (
        windows.drop("run")
        .distinct()
        .withColumn("offset", F.explode(integer_range("shingles")))
    )
    window_shingles = window_shingles.withColumn(
        "shingle", F.xxhash64(_slice_words("window", F.col("offset"), F.col("width")))
    )
    frequencies = (
        shingles.join(
            F.broadcast(window_shingles.select("shingle").distinct()), "shingle", "semi"
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "offset"))
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("item_id", "window", "width", "shingles", "needed", "prefix")
        .agg(F.slice(sorted_by_frequency, 1, "prefix").alias("rarest"))
        .select("*", F.inline("rarest"))
        .drop("rarest", "prefix", "frequency")
    )


def _find_window_matches(
    shingles: DataFrame, windows: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return a row per window match, plus a sentinel row with a null hit per document."""
    prefixes = materialize(_prefixes(shingles, windows), "prefixes")
    start = F.col("place") - F.col("offset")
    width = F.col("width")
    end = start + F.size("window")

    def matches_at(offset: int) -> Column:
        is_equal = _slice_words("words", start + offset, width) == _slice_words(
            "window", F.lit(offset), width
        )
        return ((F.col("shingles") > offset) & is_equal).cast("int")

    # Unroll the sum instead of aggregating over an array. This keeps the scan, join and filter in
    # one whole-stage codegen loop, which never copies a document's words.
    overlap = sum(
        map(matches_at, range(max(config.window_words - config.shingle_words, 0) + 1))
    )
    is_match = F.when(
        (start >= 0) & (end <= F.size("words")), overlap >= F.col("needed")
    )
    hit = F.struct("item_id", start.alias("start"), end.alias("end"))
    return (
        shingles.join(F.broadcast(prefixes), "shingle", "left")
        .filter((F.col("place") < 0) | is_match)
        .select(
            "doc_id",
            "digest",
            F.size("words").cast("bigint").alias("n_words"),
            F.when(F.col("place") >= 0, hit).alias("hit"),
        )
    )
