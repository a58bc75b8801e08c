"""Count the words in a corpus and save the counts as text."""

import logging

from pyspark.sql import DataFrame, SparkSession

from echoland.operators.corpus import (
    count_words_and_lines,
    summarise_corpus_counts,
    remove_stop_words,
)
from echoland.reports import log_rows
from echoland.sources.texts import read_corpus, read_stop_list
from echoland.storage.exports import export_word_counts
from echoland.storage.scratch import materialize

log = logging.getLogger(__name__)


def save_word_counts(
    documents: DataFrame, stop_words: DataFrame, output_dir: str
) -> DataFrame:
    """Export and return word counts excluding stop words, and log the corpus totals."""
    raw_counts = materialize(count_words_and_lines(documents), "tally")
    word_counts = remove_stop_words(
        raw_counts.select("word", "occurrences").dropna(), stop_words, "word"
    )
    log.info("Word counts written to %s", export_word_counts(word_counts, output_dir))
    log_rows(log, "Corpus totals", summarise_corpus_counts(raw_counts, stop_words))
    return word_counts


def count_text_files(
    spark: SparkSession, corpus_path: str, stop_words_path: str, output_dir: str
) -> DataFrame:
    """Run ``save_word_counts`` on a text file, directory or glob, using a stop word file."""
    return save_word_counts(
        read_corpus(spark, corpus_path),
        read_stop_list(spark, stop_words_path),
        output_dir,
    )
