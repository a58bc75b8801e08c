"""Near-duplicate embedding detection using product quantisation and an exact cosine check.

Every vector is assigned to one inverted list, which stores its residual as a short code. It also
probes the lists whose boundaries are nearby. Lookup tables estimate its distance to each member,
and candidates that could meet the threshold are verified in double precision.

Large lists are split into tiles of bounded size. A tile returns counts and groups, never pairs. The
vectors closest to a list's centroid (its core) are linked by the triangle inequality without any
comparison, so a large cluster of duplicates takes linear time.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.llm.components import merge_overlapping_groups, with_group_id
from echoland.llm.kernels.quantiser import CODEWORDS, Quantiser, as_matrix, l2_normalise
from echoland.llm.rows import bounded_sample, with_node_id, integer_range
from echoland.storage.scratch import materialize

_SAMPLE_PER_CENTRE = 32
_INDEX_ENTRY_SCHEMA = (
    "home bigint, code binary, error float, core boolean, probes array<bigint>"
)


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and index settings for the near-duplicate search.

    ``recall`` is the target recall of the probes for pairs exactly at the threshold; closer pairs
    have higher recall. The number of lists is about the square root of the number of vectors. They
    are fitted on a sample of at most ``most_sampled_values`` scalar values in total.
    """

    threshold: float = 0.95
    recall: float = 0.995
    most_sampled_values: int = 1 << 24
    tile_vectors: int = 1024
    seed: int = 0


def find_embedding_duplicates(
    embeddings: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return vec_id, n_links and component_id for each row of ``embeddings`` (vec_id, embedding).

    n_links counts the other rows found with a cosine similarity of at least the threshold, and
    component_id is the lowest vec_id in the connected component. A vector that is null, empty or
    zero, or has a null or non-finite value, has no links. Vectors of different dimensions are never
    linked. Every row is treated as a separate vector, even if it duplicates another or has a null
    id. Other columns are ignored.
    """
    vectors = materialize(
        with_node_id(
            embeddings.select(
                "vec_id", "embedding", _valid_embedding_dimension().alias("dimensions")
            )
        ),
        "vectors",
    )
    dimension_counts = vectors.groupBy("dimensions").count().dropna().collect()
    links_by_dimension = (
        _links(
            vectors.filter(F.col("dimensions") == dimensions), dimensions, count, config
        )
        for dimensions, count in dimension_counts
    )
    empty_df = vectors.select(
        "node", F.lit(0).alias("links"), F.col("node").alias("root")
    ).limit(0)
    links = materialize(
        reduce(DataFrame.unionByName, links_by_dimension, empty_df), "links"
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    with_roots = materialize(
        vectors.select("node", "vec_id")
        .join(link_counts, "node", "left")
        .join(merge_overlapping_groups(links), "node", "left")
        .withColumn("root", F.coalesce("root", "node")),
        "rooted",
    )
    labelled = with_group_id(with_roots, "vec_id", "component_id").fillna(
        {"n_links": 0}
    )
    return labelled.select("vec_id", "n_links", "component_id")


def _valid_embedding_dimension() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    return F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.size("embedding")
    )


def _fit_quantiser(
    vectors: DataFrame, dimensions: int, count: int, config: VectorSearchConfig
) -> Quantiser:
    max_samples = max(config.most_sampled_values // dimensions, 1)
    num_lists = max(min(math.isqrt(count), max_samples // _SAMPLE_PER_CENTRE), 1)
    size = min(_SAMPLE_PER_CENTRE * max(num_lists, CODEWORDS), max_samples)
    sample = bounded_sample(
        vectors.select("vec_id", "embedding"), size, config.seed
    ).toArrow()
    unit_vectors = l2_normalise(
        as_matrix(sample["embedding"].combine_chunks(), dimensions)
    )
    return Quantiser.fit(
        unit_vectors, num_lists, config.threshold, config.recall, config.seed
    )


def _links(
    vectors: DataFrame, dimensions: int, count: int, config: VectorSearchConfig
) -> DataFrame:
    """Return (node, links, root) rows.

    A node can have several rows: its link counts are additive, and all its roots are connected.
    """
    quantiser = _fit_quantiser(vectors, dimensions, count, config)

    @F.arrow_udf(_INDEX_ENTRY_SCHEMA)
    def quantise(embeddings: pa.Array) -> pa.Array:
        return quantiser.index(embeddings)

    entries = vectors.select("node", "embedding", quantise("embedding").alias("entry"))
    index = materialize(entries.select("node", "embedding", "entry.*"), "index")
    links = (
        _build_comparison_blocks(index, config.tile_vectors)
        .groupBy("list", "member_slice", "visitor_slice")
        .applyInArrow(
            lambda tile: quantiser.link(tile), "node bigint, links bigint, root bigint"
        )
    )

    # Safe to broadcast: these tables have one row per list, and the sample size caps the lists.
    core = index.filter("core")
    core_stats = core.groupBy("home").agg(
        (F.count("*") - 1).alias("links"), F.min("node").alias("root")
    )
    return links.unionByName(
        core.join(F.broadcast(core_stats), "home").select(links.columns)
    )


def _build_comparison_blocks(index: DataFrame, slice_size: int) -> DataFrame:
    """Hash each list's members and probing vectors (visitors) into slices.

    Rows are replicated so that each (member slice, visitor slice) pair forms exactly one block.
    """
    members = index.drop("probes").withColumn("list", F.col("home"))
    probes = index.select(
        "node", "embedding", "home", F.explode("probes").alias("list")
    )
    df = members.unionByName(probes, allowMissingColumns=True)
    is_member = F.col("code").isNotNull()
    roles = {"member": is_member, "visitor": ~is_member}
    slice_counts = df.groupBy("list").agg(
        *(
            F.ceil(F.count_if(has_role) / slice_size).alias(role)
            for role, has_role in roles.items()
        )
    )
    df = df.join(F.broadcast(slice_counts), "list")
    for role, has_role in roles.items():
        assigned_slice = F.array(F.pmod(F.xxhash64("node"), role))
        target_slices = F.when(has_role, assigned_slice).otherwise(integer_range(role))
        df = df.withColumn(f"{role}_slice", F.explode(target_slices)).drop(role)
    return df
