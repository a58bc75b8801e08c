"""Convert raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a session, the output of the previous stage, and the directory of the landed
tables. Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession

from echoland.llm.contamination import drop_contaminated
from echoland.llm.mixing import cyclic_weights, mix_documents
from echoland.llm.near_duplicates import drop_near_duplicates
from echoland.llm.quality import QualityClassifier
from echoland.llm.queries import training_labels
from echoland.llm.token_shards import write_token_shards
from echoland.sources.tables import read_table
from echoland.storage.scratch import materialize, new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled table and drop the documents it rejects."""
    training_docs = read_table(spark, sf_dir, "documents")
    return QualityClassifier.train(
        training_docs, training_labels(spark, sf_dir)
    ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 1, 2 and 3."""
    return mix_documents(docs, cyclic_weights(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards in training order, and return one row per sequence."""
    return write_token_shards(docs, output or new_scratch_path(spark, "shards"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result.

    Shards are written to ``output``, which defaults to a new directory in shared scratch space.
    """
    *transform_stages, (_, write_shards) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return write_shards(spark, docs, sf_dir, output)
