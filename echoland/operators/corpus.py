"""Corpus word counts with stop word removal.

``documents`` has a text column. ``stop_words`` has one line_text row per line of the stop list.
Lines are matched exactly, without normalisation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.functions.aggregates import sum_or_zero
from echoland.functions.sketches import distinct_estimate, distinct_sketch
from echoland.functions.words import line_count, words
from echoland.operators.skew import filter_by_keys


def remove_stop_words(
    df: DataFrame, stop_words: DataFrame, identity: str = "doc_id"
) -> DataFrame:
    """Drop stop word rows. The ``identity`` column distinguishes rows with the same word."""
    stop_list = stop_words.select(F.col("line_text").alias("word"))
    return filter_by_keys(df, stop_list, identity, "anti")


def count_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the occurrences of each word, excluding stop words.

    Aggregating before the join avoids skew, since even a very frequent word becomes a single row.
    """
    counts = (
        documents.select(F.explode(words(F.col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    return remove_stop_words(counts, stop_words, identity="word")


def count_words_per_document(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the occurrences of each word per doc_id, excluding stop words.

    Each document's words are sorted and run-length encoded within its row, which avoids a shuffle.
    """

    def is_run_end(position: Column) -> Column:
        return ~F.get("words", position - 1).eqNullSafe(F.get("words", position))

    def encode_run(end: Column, run_index: Column) -> Column:
        length = end - F.coalesce(F.get("ends", run_index - 1), F.lit(0))
        return F.struct(F.get("words", end - 1), length.cast("bigint"))

    counts = (
        documents.select("doc_id", F.sort_array(words(F.col("text"))).alias("words"))
        .withColumn(
            "ends", F.filter(F.sequence(F.lit(1), F.array_size("words")), is_run_end)
        )
        .select(
            "doc_id",
            F.inline(F.transform("ends", encode_run)).alias("word", "occurrences"),
        )
    )
    return remove_stop_words(counts, stop_words)


def get_top_words(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent words with their rank, breaking ties alphabetically."""
    top_words = counts.orderBy(F.desc("occurrences"), "word").limit(limit)
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("occurrences")).alias("rank"), "word"))
    )
    return (
        top_words.agg(ranked.alias("leaders"))
        .select(F.posexplode("leaders").alias("index", "leader"))
        .select(
            (F.col("index") + 1).alias("place"),
            "leader.word",
            (-F.col("leader.rank")).alias("occurrences"),
        )
    )


def count_corpus(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row with counts of lines, words, non-stop words and distinct non-stop words."""
    return summarise_corpus_counts(count_words_and_lines(documents), stop_words)


def count_words_and_lines(documents: DataFrame) -> DataFrame:
    """Count word occurrences and corpus lines in a single pass.

    A document's line count is attributed to its first word, or to a null word if it has none.
    """
    text = F.col("text")
    return (
        documents.select(line_count(text).alias("lines"), text)
        .select("lines", F.posexplode_outer(words(text)).alias("place", "word"))
        .groupBy("word")
        .agg(
            F.count("word").alias("occurrences"),
            F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("lines"))).alias(
                "lines"
            ),
        )
    )


def summarise_corpus_counts(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    is_content_word = F.isnotnull("word") & F.isnull("line_text")
    stop_list = stop_words.select("line_text").distinct()
    return counts.join(stop_list, F.col("word") == F.col("line_text"), "left").agg(
        sum_or_zero("lines").alias("line_count"),
        sum_or_zero("occurrences").alias("total_words"),
        sum_or_zero(F.when(is_content_word, F.col("occurrences"))).alias("kept_words"),
        F.count_if(is_content_word).alias("distinct_words"),
    )


def estimate_vocabulary(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each source's exact word count and approximate distinct count, excluding stop words.

    Only one sketch per source and task is shuffled, rather than the full vocabulary.
    """
    # Append a null to every document so that sources with only stop words stay in the result.
    padded = F.array_append(words(F.col("text")), F.lit(None).cast("string"))
    occurrences = documents.select(
        "doc_id", "source", F.explode_outer(padded).alias("word")
    )
    return (
        remove_stop_words(occurrences, stop_words)
        .groupBy("source")
        .agg(
            F.count("word").alias("kept_words"),
            distinct_sketch(F.col("word")).alias("sketch"),
        )
        .groupBy("source", "kept_words")
        .agg(distinct_estimate("sketch").alias("distinct_estimate"))
    )
