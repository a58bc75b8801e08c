"""Neighbourhood operations on one block of a raster.

A block has one row per occupied cell, with cx and cy. Its ``own`` column is false for halo cells,
which belong to other blocks and are included only as context.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from echoland.kernels.graphs import label_connected_components

Offsets = tuple[tuple[int, int], ...]
LinkRule = Callable[[pa.Table], np.ndarray]

ABSENT = -1
OFFSETS_3X3: Offsets = tuple((dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))
NEIGHBOURS_8: Offsets = tuple(offset for offset in OFFSETS_3X3 if offset != (0, 0))
NEIGHBOURS_4: Offsets = tuple(offset for offset in NEIGHBOURS_8 if 0 in offset)


def neighbours(block: pa.Table, offsets: Offsets) -> np.ndarray:
    """Return the row index of each cell's neighbour at each offset, or ABSENT if there is none."""
    x = _compress_axis(block["cx"].to_numpy())
    y = _compress_axis(block["cy"].to_numpy())
    stride = y.max() + 2
    keys = x * stride + y
    order = np.argsort(keys)
    lookup_keys = keys[:, None] + np.array([dx * stride + dy for dx, dy in offsets])
    indices = order[
        np.minimum(np.searchsorted(keys[order], lookup_keys), len(keys) - 1)
    ]
    return np.where(keys[indices] == lookup_keys, indices, ABSENT)


def link_touching(block: pa.Table) -> np.ndarray:
    """Link cells that share an edge or a corner (8-connectivity)."""
    return neighbours(block, NEIGHBOURS_8)


def link_equal_classes(block: pa.Table) -> np.ndarray:
    """Link cells that share an edge (4-connectivity) and have the same classification."""
    adjacent = neighbours(block, NEIGHBOURS_4)
    classes = block["classification"].to_numpy()
    return np.where(classes[adjacent] == classes[:, None], adjacent, ABSENT)


def link_uphill(block: pa.Table) -> np.ndarray:
    """Link each cell to the highest top_z in its 3x3 window; break ties by lowest cx, then cy."""
    window = neighbours(block, OFFSETS_3X3)
    heights = np.where(window == ABSENT, -np.inf, block["top_z"].to_numpy()[window])
    return np.take_along_axis(window, heights.argmax(axis=1, keepdims=True), axis=1)


def label_pieces(
    block: pa.Table, rule: LinkRule, highest: tuple[str, ...] = ()
) -> pa.Table:
    """Label each cell with the coordinates of the first cell in its connected component.

    Cells are sorted by the ``highest`` columns descending, then by cx and cy.

    Links originate only from the block's own cells, since halo cells lack some of their neighbours.
    Linked halo cells are also returned, so that components can be merged across adjacent blocks.
    """
    sort_keys = [(name, "descending") for name in highest]
    block = block.sort_by([*sort_keys, ("cx", "ascending"), ("cy", "ascending")])
    keep_mask = block["own"].to_numpy().copy()
    targets = rule(block)
    src, slots = np.nonzero((targets != ABSENT) & keep_mask[:, None])
    dst = targets[src, slots]
    roots = label_connected_components(len(block), src, dst)
    keep_mask[dst] = True
    return (
        block.append_column("piece_x", block["cx"].take(roots))
        .append_column("piece_y", block["cy"].take(roots))
        .filter(keep_mask)
    )


def vote(block: pa.Table, passes: int) -> pa.Table:
    """Apply a 3x3 majority filter to the cell classes ``passes`` times.

    In a tie, a cell keeps its class if it is one of the tied classes, or else takes the lowest.
    """
    window = neighbours(block, OFFSETS_3X3)
    occupied = window != ABSENT
    classes = block["first_class"].to_numpy()
    for _ in range(passes):
        labels = classes[window]
        counts = (
            (labels[:, :, None] == labels[:, None, :]) & occupied[:, None, :]
        ).sum(axis=2)
        is_mode = occupied & (counts == counts.max(axis=1, keepdims=True))
        lowest_mode = np.where(is_mode, labels, np.iinfo(labels.dtype).max).min(axis=1)
        classes = np.where(is_mode[:, OFFSETS_3X3.index((0, 0))], classes, lowest_mode)
    smoothed = block.append_column("final_class", pa.array(classes))
    return smoothed.filter(block["own"]).drop_columns("own")


def spread_ground(block: pa.Table, steps_done: int, steps: int) -> pa.Table:
    """Fill missing ground_z values outward from known cells, one ring of cells per step.

    A cell gets the mean of its neighbours that had a value before the step.
    """
    adjacent = neighbours(block, NEIGHBOURS_8)
    fill_round = block["fill_round"].fill_null(ABSENT).to_numpy().copy()
    ground_z = block["ground_z"].fill_null(0.0).to_numpy().copy()
    frontier = np.flatnonzero(fill_round != ABSENT)
    for step in range(steps_done + 1, steps_done + steps + 1):
        candidates = np.unique(adjacent[frontier])
        frontier = candidates[
            (candidates != ABSENT) & (fill_round[candidates] == ABSENT)
        ]
        if not len(frontier):
            break
        sources = adjacent[frontier]
        has_value = (sources != ABSENT) & (fill_round[sources] != ABSENT)
        ground_z[frontier] = np.mean(ground_z[sources], axis=1, where=has_value)
        fill_round[frontier] = step
    is_unfilled = fill_round == ABSENT
    return pa.table(
        {
            "cx": block["cx"],
            "cy": block["cy"],
            "ground_z": pa.array(ground_z, mask=is_unfilled),
            "fill_round": pa.array(fill_round, mask=is_unfilled),
        }
    ).filter(block["own"])


def _compress_axis(coords: np.ndarray) -> np.ndarray:
    """Renumber an axis from 1 so that neighbours stay 1 apart and wider gaps shrink to 2."""
    distinct, inverse = np.unique(coords, return_inverse=True)
    strides = np.where(distinct[1:] - 1 == distinct[:-1], 1, 2)
    return np.cumsum(np.concatenate([[1], strides]))[inverse]
