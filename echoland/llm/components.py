"""Build duplicate groups from the links found independently by separate tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoland.operators.components import find_component_roots
from echoland.operators.skew import salted_join, broadcast_or_salted_join
from echoland.storage.scratch import materialize


def merge_overlapping_groups(memberships: DataFrame) -> DataFrame:
    """Merge groups that share a node, and map every node to the ``root`` of its merged group.

    Each task emits its groups as (node, root) rows, including the root's own row, never as
    pairwise links. Connected components then only needs the edges between different roots of the
    same node, and even a large cluster of duplicates has few of those.
    """
    roots = materialize(
        memberships.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        ),
        "roots",
    ).withColumn("first", F.col("roots")[0])
    root_edges = materialize(
        roots.select(F.col("first").alias("node"), F.explode("roots").alias("other"))
        .filter(F.col("node") != F.col("other"))
        .distinct(),
        "bridges",
    )
    merged = find_component_roots(root_edges, root_edges.count()).withColumnRenamed(
        "node", "first"
    )
    joined = broadcast_or_salted_join(
        roots.select("node", "first"), merged, "first", "node"
    )
    return joined.select("node", F.coalesce("root", "first").alias("root"))


def with_group_id(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Add the minimum ``id_col`` per ``root`` as ``output_col``. Requires a ``node`` column."""
    group_ids = df.groupBy("root").agg(F.min(id_col).alias(output_col))
    return salted_join(df, group_ids, "root", "node")
