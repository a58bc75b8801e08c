"""Labelled training examples for the text classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.llm.rows import bounded_sample, null_to_empty


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% evaluation holdout. False for null ids."""
    return (F.crc32(F.col(id_col).cast("string")) % 4).eqNullSafe(2)


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return doc_id, text and label for a sample of at most ``max_ids`` labelled document ids.

    Labels other than 0 or 1 are ignored, and ids with conflicting labels are dropped. The sampled
    ids are broadcast to avoid shuffling the texts.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    return texts.join(F.broadcast(bounded_sample(valid_labels, max_ids)), "doc_id")
