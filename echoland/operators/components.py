"""Connected components of a raster, with no limit on component size or shape.

Each block labels its local components (pieces) in one pass. Pieces that touch across block borders
form a graph much smaller than the raster, which is contracted until it fits in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.kernels.graphs import find_roots
from echoland.kernels.rasters import LinkRule, label_pieces
from echoland.operators.blocks import BLOCK_SIDE, map_blocks
from echoland.storage.scratch import materialize

LINKS_PER_TASK = 1_000_000

_CELL_KEY_COLUMNS = ["cx", "cy"]


def aggregate_components(
    cells: DataFrame,
    rule: LinkRule,
    measures: Mapping[str, Callable[[str], Column]],
    highest: Sequence[str] = (),
    side: int = BLOCK_SIDE,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return one row per connected component, with connectivity defined by ``rule``.

    Each row has the representative cell's cx and cy, the cell count, and the ``measures``, which
    map columns to a sum, min or max aggregate. The representative cell has the largest values in
    the ``highest`` columns, which must be aggregated with max. Ties go to the smallest cx, then cy.
    """
    measures = {"cells": F.sum, **measures}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    fields = ", ".join(map(" ".join, cells.dtypes))
    labelled = map_blocks(
        cells,
        partial(label_pieces, rule=rule, highest=tuple(highest)),
        f"{fields}, own boolean, piece_x bigint, piece_y bigint",
        halo=1,
        side=side,
    )

    # Pre-aggregate each piece's interior cells, since only border cells can link it to another.
    x_border, y_border = (
        F.pmod(index, F.lit(side)).isin(0, side - 1) for index in _CELL_KEY_COLUMNS
    )
    border_keys = (
        F.when(x_border | y_border, F.col(index)).alias(index)
        for index in _CELL_KEY_COLUMNS
    )
    pieces = materialize(
        labelled.withColumn("cells", F.lit(1))
        .groupBy("piece_x", "piece_y", "own", *border_keys)
        .agg(*agg_exprs),
        "pieces",
    ).withColumn("node", F.concat_ws(",", "piece_x", "piece_y"))
    owned_rows = pieces.filter("own")
    halo_rows = pieces.filter(~F.col("own"))
    links = halo_rows.select(*_CELL_KEY_COLUMNS, F.col("node").alias("other")).join(
        owned_rows, _CELL_KEY_COLUMNS
    )
    roots = find_component_roots(
        links.select("node", "other"), halo_rows.count(), links_per_task
    )

    representative = F.min(
        F.struct(*(-F.col(name) for name in highest), "piece_x", "piece_y")
    )
    return (
        owned_rows.join(roots, "node", "left")
        .groupBy(F.coalesce("root", "node").alias("component"))
        .agg(
            representative["piece_x"].alias("cx"),
            representative["piece_y"].alias("cy"),
            *agg_exprs,
        )
        .drop("component")
    )


def find_component_roots(
    links: DataFrame,
    most_links: int,
    links_per_task: int = LINKS_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Map each node to its component's root, given at most ``most_links`` (node, other) links.

    While the graph is too large for one task, each node is merged into the node with the lowest
    hash among itself and its neighbours. This removes a constant fraction of the nodes in
    expectation (Boegeholz, Brand and Todor, 2020), so the number of iterations is logarithmic in
    the graph's size rather than proportional to its diameter.
    """
    if most_links <= links_per_task:
        node_type = dict(links.dtypes)["node"]
        return links.groupBy().applyInArrow(
            find_roots, f"node {node_type}, root {node_type}"
        )

    links = materialize(links, "links")
    endpoints = F.array("node", "other")
    leaders = materialize(
        links.select(F.explode(endpoints).alias("member"), endpoints.alias("ends"))
        .select(F.col("member").alias("node"), F.explode("ends").alias("candidate"))
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64("candidate", F.lit(seed))).alias("leader")
        ),
        "leaders",
    )
    contracted = materialize(
        links.join(leaders, "node")
        .select(F.col("other").alias("node"), F.col("leader").alias("first"))
        .join(leaders, "node")
        .filter(F.col("first") != F.col("leader"))
        .select(
            F.least("first", "leader").alias("node"),
            F.greatest("first", "leader").alias("other"),
        )
        .distinct(),
        "contracted",
    )
    roots = find_component_roots(
        contracted, contracted.count(), links_per_task, seed + 1
    )
    return leaders.join(
        materialize(roots, "roots").withColumnRenamed("node", "leader"),
        "leader",
        "left",
    ).select("node", F.coalesce("root", "leader").alias("root"))
