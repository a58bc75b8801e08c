"""Near-duplicate detection by weighted Jaccard similarity, using BagMinHash and exact verification.

Exact duplicates are merged first. Texts whose signatures match in a band share an LSH bucket, and
buckets with the same lowest node id (the leader) form a candidate group. Every candidate pair is
therefore in some group, and each text is in only a few. Pairs are never materialised: a task takes
one block of a group, computes the exact overlaps as a matrix product and returns the clusters.

A group that is too large for one block is split, which is enough to merge a large set of near
duplicates at linear cost. A second pass then compares the texts outside their group's largest
cluster with the whole group, so that no candidate is left unverified.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.llm.components import merge_overlapping_groups, with_group_id
from echoland.llm.kernels.bags import cluster_similar_texts, compute_minhash_bands
from echoland.llm.rows import (
    with_node_id,
    integer_range,
    repeat_rows,
    row_key,
    text_digest,
)
from echoland.operators.skew import (
    filter_by_keys,
    salted_join,
    broadcast_or_salted_join,
)
from echoland.storage.scratch import materialize


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, LSH and blocking settings for near-duplicate detection.

    Words are lowercased runs of letters and digits, and shingles are weighted by frequency.
    A pair of similarity s is a candidate with probability ``1 - (1 - s**rows)**bands``: by default
    0.99995 at the threshold. Blocks are limited to about ``block_texts`` texts or
    ``block_shingles`` shingles, which bounds memory and does not change the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    block_texts: int = 800
    block_shingles: int = 800_000


def find_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return doc_id, digest, class_id and kept for each row of ``documents`` (doc_id, text).

    A cluster is a connected component of equal or similar texts, and class_id is its lowest doc_id.
    Exactly one row per cluster is kept, the one with that id, even with duplicate or null rows or
    ids. Null text is treated as empty, and a text without words matches only its exact duplicates.
    Texts are never truncated. Other columns are ignored.
    """
    texts = documents.select("doc_id", text_digest().alias("digest"), "text")
    signatures = texts.withColumn("signed", _minhash_signature(config)).select(
        "doc_id", "digest", "signed.*"
    )
    nodes = materialize(with_node_id(signatures), "signatures")
    first_row = F.min_by(F.struct("node", "doc_id", "shingles", "bands"), "node").alias(
        "first"
    )
    distinct_texts = materialize(
        nodes.groupBy("digest").agg(first_row).select("digest", "first.*"), "texts"
    )

    candidate_groups = _build_candidate_groups(distinct_texts, config)
    candidate_keys = distinct_texts.join(candidate_groups, "node", "semi").select(
        "node", _source_row_key()
    )
    candidate_texts = _lookup_texts(texts, materialize(candidate_keys, "candidates"))

    is_leader = F.col("node") == F.col("leader")
    num_blocks = F.col("blocks")
    block_ids = F.when(is_leader, integer_range(num_blocks)).otherwise(
        F.array(_assign_block(num_blocks))
    )
    clusters = merge_overlapping_groups(
        _verify_candidates(candidate_groups, block_ids, candidate_texts, config)
    )
    unresolved = _reblock_unresolved_groups(
        candidate_groups.filter(num_blocks > 1), clusters, config
    )
    if not unresolved.isEmpty():
        second_pass = _verify_candidates(
            unresolved, _block_pair_ids(), candidate_texts, config
        )
        clusters = merge_overlapping_groups(clusters.unionByName(second_pass))

    roots = distinct_texts.join(clusters, "node", "left")
    roots = roots.select("digest", F.coalesce("root", "node").alias("root"))
    clustered = materialize(
        salted_join(nodes.select("node", "doc_id", "digest"), roots, "digest", "node"),
        "rooted",
    )
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "node")
    return with_group_id(clustered.withColumn("rank", rank), "rank", "first").select(
        "doc_id",
        "digest",
        F.col("first.doc_id").alias("class_id"),
        (F.col("first.node") == F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per near-duplicate cluster, preserving all columns."""
    representatives = find_near_duplicates(documents, config).filter("kept")
    copy_counts = representatives.select(_source_row_key(), F.lit(1).alias("copies"))
    return repeat_rows(documents, row_key("doc_id", text_digest()), copy_counts)


def _minhash_signature(config: NearDuplicateConfig) -> Column:
    minhash_params = config.shingle_words, config.bands, config.rows

    @F.arrow_udf("shingles bigint, bands array<bigint>")
    def bag_min_hash(texts: pa.Array) -> pa.Array:
        return compute_minhash_bands(texts, *minhash_params)

    return bag_min_hash("text")


def _source_row_key() -> Column:
    return row_key("doc_id", "digest").alias("key")


def _lookup_texts(texts: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Look up the text for each (node, key) row of ``candidate_keys``."""
    matched = filter_by_keys(
        texts.select(_source_row_key(), "text"), candidate_keys.select("key"), "key"
    )
    return materialize(
        matched.dropDuplicates(["key"]).join(candidate_keys, "key").drop("key"),
        "bodies",
    )


def _build_candidate_groups(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return one row per member of each candidate group, with the group's block count."""
    # Both join inputs are plain tables, so Spark can split a skewed bucket across tasks.
    bucket_entries = texts.select(
        "node", "shingles", F.explode("bands").alias("bucket")
    )
    leaders = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1),
        "buckets",
    )
    members = (
        bucket_entries.join(leaders, "bucket")
        .select("leader", "node", "shingles")
        .distinct()
    )
    members = materialize(members, "members")
    num_blocks = _required_block_count(F.count("*"), F.sum("shingles"), config)
    large_groups = (
        members.groupBy("leader")
        .agg(num_blocks.alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    return broadcast_or_salted_join(members, large_groups, "leader", "node").fillna(
        {"blocks": 1}
    )


def _required_block_count(
    num_texts: Column, num_shingles: Column, config: NearDuplicateConfig
) -> Column:
    load_factor = F.greatest(
        num_texts / config.block_texts, num_shingles / config.block_shingles
    )
    return F.least(F.ceil(load_factor), num_texts)


def _assign_block(num_blocks: Column) -> Column:
    """Hash each member to a block. Groups are split differently, so that their blocks overlap."""
    return F.pmod(F.xxhash64("leader", "node"), num_blocks)


def _reblock_unresolved_groups(
    candidate_groups: DataFrame, clusters: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Assign new blocks to the members of candidate groups that span multiple clusters.

    Texts outside the largest cluster go in the first ``outer`` blocks.
    """
    if candidate_groups.isEmpty():
        return candidate_groups
    members = candidate_groups.drop("blocks").join(clusters, "node", "left")
    members = materialize(
        members.withColumn("root", F.coalesce("root", "node")), "large-stars"
    )
    largest = F.max(F.struct("texts", "shingles", "root"))
    remaining_counts = (F.sum(name) - largest[name] for name in ("texts", "shingles"))
    layouts = (
        members.groupBy("leader", "root")
        .agg(F.count("*").alias("texts"), F.sum("shingles").alias("shingles"))
        .groupBy("leader")
        .agg(
            largest["root"].alias("main"),
            _required_block_count(largest["texts"], largest["shingles"], config).alias(
                "inner"
            ),
            _required_block_count(*remaining_counts, config).alias("outer"),
        )
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block_id = F.when(
        F.col("root") == F.col("main"), num_outer + _assign_block(num_inner)
    ).otherwise(_assign_block(num_outer))
    members_with_layout = broadcast_or_salted_join(members, layouts, "leader", "node")
    return members_with_layout.filter(num_outer > 0).withColumn("block", block_id)


def _block_pair_ids() -> Column:
    """Return an id for each pairing of a text's block with another, where at least one is outer."""
    block_id = F.col("block")
    num_outer = F.col("outer")
    num_blocks = F.col("outer") + F.col("inner")
    other_ids = F.array_remove(
        integer_range(F.when(block_id < num_outer, num_blocks).otherwise(num_outer)),
        block_id,
    )
    return F.transform(
        other_ids,
        lambda other_id: F.least(block_id, other_id) * num_blocks
        + F.greatest(block_id, other_id),
    )


def _verify_candidates(
    members: DataFrame,
    comparison_ids: Column,
    texts: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Cluster the texts that share a candidate group and comparison id into (node, root) rows."""
    shingle_words = config.shingle_words
    threshold = config.threshold
    return (
        members.join(texts, "node")
        .select("leader", F.explode(comparison_ids).alias("trial"), "node", "text")
        .groupBy("leader", "trial")
        .applyInArrow(
            lambda block: cluster_similar_texts(block, shingle_words, threshold),
            "node bigint, root bigint",
        )
    )
