"""Word count and document length queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.jobs.corpus import save_word_counts
from echoland.operators import corpus
from echoland.sources.tables import read_table
from echoland.storage.scratch import new_scratch_path


def word_count(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count word occurrences, excluding stop words, and save the counts as text."""
    return save_word_counts(
        *_read_corpus_tables(spark, tables),
        output or new_scratch_path(spark, "word-count")
    )


def top_words(spark: SparkSession, tables: str, top_n: int = 10) -> DataFrame:
    """Return the most frequent words, excluding stop words."""
    return corpus.get_top_words(
        corpus.count_words(*_read_corpus_tables(spark, tables)), top_n
    )


def corpus_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines and words, plus total and distinct words after stop word removal."""
    return corpus.count_corpus(*_read_corpus_tables(spark, tables))


def stopword_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Count word occurrences per document, excluding stop words."""
    return corpus.count_words_per_document(*_read_corpus_tables(spark, tables))


def approx_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct words per source, excluding stop words."""
    return corpus.estimate_vocabulary(*_read_corpus_tables(spark, tables))


def text_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's length in Unicode code points."""
    documents = read_table(spark, tables, "documents")
    return documents.select("doc_id", F.length("text").alias("text_length"))


def _read_corpus_tables(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "documents"), read_table(
        spark, tables, "stop_words"
    )
