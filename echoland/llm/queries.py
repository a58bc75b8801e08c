"""Queries that apply the operators to full landed tables. Each is a function of (spark, tables)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.llm.contamination import find_contamination
from echoland.llm.embedding_duplicates import find_embedding_duplicates
from echoland.llm.examples import is_held_out
from echoland.llm.main_text import extract_main_text
from echoland.llm.mixing import cyclic_weights, plan_mix
from echoland.llm.near_duplicates import find_near_duplicates
from echoland.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from echoland.llm.secret_scan import BASE_RULES, SecretLedger
from echoland.llm.token_shards import write_token_shards
from echoland.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier
from echoland.llm.url_filter import UrlRule, classify_urls
from echoland.sources.tables import read_table
from echoland.storage.scratch import new_scratch_path

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    documents, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels not held out."""
    documents = read_table(spark, tables, "documents")
    classifier = QualityClassifier.train(documents, training_labels(spark, tables))
    return _select_predictions(
        documents.select("doc_id", classifier.score().alias("score")), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, with its nearest labelled examples as evidence."""
    documents = read_table(spark, tables, "documents")
    classifier = ToxicityClassifier.train(documents, training_labels(spark, tables))
    scored = documents.select("doc_id", classifier.judge().alias("verdict"))
    return _select_predictions(scored.select("doc_id", "verdict.*"), TOXICITY_THRESHOLD)


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, and its connected component."""
    components = find_embedding_duplicates(read_table(spark, tables, "embeddings"))
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def token_shards(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token id shards in training order, and return the sequence index."""
    documents = read_table(spark, tables, "documents")
    return write_token_shards(documents, output or new_scratch_path(spark, "shards"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether deduplication keeps the document."""
    return find_near_duplicates(read_table(spark, tables, "documents")).drop("digest")


def secret_spans(
    spark: SparkSession, tables: str, ledger: str | None = None
) -> DataFrame:
    """Return the spans of secrets in each document. An existing ledger makes the scan incremental."""
    scanner = SecretLedger(spark, ledger or new_scratch_path(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(formatted, ",")

    return scanner.scan(read_table(spark, tables, "documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's links."""
    return classify_urls(read_table(spark, tables, "pages"), URL_RULES)


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    return extract_main_text(read_table(spark, tables, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "repeated_blocks",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2 and 3."""
    documents = read_table(spark, tables, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(documents, cyclic_weights(documents))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the labels, excluding the held-out set."""
    return read_table(spark, tables, "labels").filter(~is_held_out())


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("bigint")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )
