"""Exact nearest-neighbour search among the sites of one block, in integer centimetres."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SITES_PER_LEAF = 8
_POINTS_PER_BATCH = 8192


def match_nearest(block: pa.Table, reach: int) -> pa.Table:
    """Return the squared distance and z of the nearest site for each query point in a block.

    Rows have east, north and z. Sites (reference points) are the rows with a null point_id. Ties
    are broken by lowest z. Both values are null if no site is within the radius ``reach``.
    """
    is_site = pc.is_null(block["point_id"])
    sites = block.filter(is_site)
    points = block.filter(pc.invert(is_site))
    sq_dists = np.full(len(points), reach**2 + 1)
    site_z = np.full(len(points), np.inf)
    if len(sites) and len(points):
        tree = _KdTree(*(sites[name].to_numpy() for name in ("east", "north", "z")))
        east = points["east"].to_numpy()
        north = points["north"].to_numpy()
        for start in range(0, len(points), _POINTS_PER_BATCH):
            batch = slice(start, start + _POINTS_PER_BATCH)
            sq_dists[batch], site_z[batch] = tree.nearest(
                east[batch], north[batch], sq_dists[batch]
            )
    out_of_range = sq_dists > reach**2
    return pa.table(
        {
            "point_id": points["point_id"],
            "z": points["z"],
            "squared_cm": pa.array(sq_dists, mask=out_of_range),
            "site_z": pa.array(site_z, mask=out_of_range),
        }
    )


class _KdTree:
    """A 2D k-d tree with equal-sized leaves, split at the median of east and north alternately.

    Traversal is vectorised over all query points. A node is pruned once its bounding box is
    farther away than the best match so far, so the cost per point barely grows with site density.
    """

    def __init__(self, east: np.ndarray, north: np.ndarray, z: np.ndarray):
        depth = max(0, math.ceil(math.log2(len(z) / _SITES_PER_LEAF)))
        padded_size = math.ceil(len(z) / 2**depth) * 2**depth
        # Duplicate some sites to pad all leaves to the same size.
        order = np.arange(padded_size) * len(z) // padded_size
        self.cuts = []
        for level in range(depth):
            order, coords = order.reshape(2**level, -1), (east, north)[level % 2]
            mid = order.shape[1] // 2
            order = np.take_along_axis(
                order, np.argpartition(coords[order], mid), axis=1
            )
            self.cuts.append(coords[order[:, mid]])
        leaves = order.reshape(2**depth, -1)
        self.east = east[leaves]
        self.north = north[leaves]
        self.z = z[leaves]
        self.boxes = [
            [
                reducer(coords.reshape(2 ** (level + 1), -1), axis=1)
                for coords in (self.east, self.north)
                for reducer in (np.min, np.max)
            ]
            for level in range(depth)
        ]

    def nearest(
        self, east: np.ndarray, north: np.ndarray, max_sq_dist: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's minimum squared distance and the lowest z at that distance.

        Squared distances are capped at ``max_sq_dist``.
        """
        point, query_leaf = np.arange(len(east)), np.zeros(len(east), dtype=np.intp)

        def get_sq_dists(
            point: np.ndarray, leaf: np.ndarray, max_sites: int | None = None
        ) -> np.ndarray:
            dx = self.east[leaf, :max_sites] - east[point, None]
            return dx**2 + (self.north[leaf, :max_sites] - north[point, None]) ** 2

        for level, splits in enumerate(self.cuts):
            query_leaf = 2 * query_leaf + (
                (east, north)[level % 2] >= splits[query_leaf]
            )
        best = np.minimum(max_sq_dist, get_sq_dists(point, query_leaf).min(axis=1))

        node = np.zeros_like(query_leaf)
        for min_x, max_x, min_y, max_y in self.boxes:
            point, node = np.tile(point, 2), np.concatenate([2 * node, 2 * node + 1])
            x, y = east[point], north[point]
            gap_x = np.clip(x, min_x[node], max_x[node]) - x
            gap_y = np.clip(y, min_y[node], max_y[node]) - y
            in_range = np.flatnonzero(gap_x**2 + gap_y**2 <= best[point])
            point, node = point[in_range], node[in_range]
            if len(point) > 4 * len(east):
                first_leaf = node * (len(self.z) // len(min_x))
                np.minimum.at(
                    best, point, get_sq_dists(point, first_leaf, max_sites=1)[:, 0]
                )

        sq_dists = get_sq_dists(point, node)
        min_z = np.full(len(east), np.inf)
        np.minimum.at(best, point, sq_dists.min(axis=1))
        pair, slot = np.nonzero(sq_dists == best[point, None])
        np.minimum.at(min_z, point[pair], self.z[node[pair], slot])
        return best, min_z
