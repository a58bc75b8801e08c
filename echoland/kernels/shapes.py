"""Exact 3D k-nearest-neighbour search in integer centimetres, and neighbourhood shape features.

Each neighbour is packed into one integer: its squared distance, followed by ten bits each for its
x, y and z offsets. Sorting these keys orders neighbours by distance and breaks ties by position.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

AXES = ("east", "north", "up")
MEASURES = ("linearity", "planarity", "scattering", "verticality")
MAX_OFFSET = 511
DISTANCE_SHIFT = 30

_SHIFTS = np.array([20, 10, 0])
_POINTS_PER_BATCH = 1024


def find_neighbours(points: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    """Add a ``nearest`` column listing up to ``k`` nearest sites within each point's ``reach``."""
    lengths = [np.zeros(len(points) * (not len(sites)), np.int64)]
    keys = [np.zeros(0, np.int64)]
    if len(sites) and len(points):
        tree = _KdTree(_to_coordinate_array(sites), k)
        coords = _to_coordinate_array(points)
        sq_radii = points["reach"].to_numpy().astype(np.int64) ** 2
        for start in range(0, len(points), _POINTS_PER_BATCH):
            batch = slice(start, start + _POINTS_PER_BATCH)
            for acc, chunk in zip(
                (lengths, keys), tree.nearest(coords[:, batch], sq_radii[batch])
            ):
                acc.append(chunk)
    list_offsets = np.cumsum(np.concatenate([[0], *lengths])).astype(np.int32)
    nearest = pa.ListArray.from_arrays(list_offsets, np.concatenate(keys))
    return points.drop_columns("reach").append_column("nearest", nearest)


def describe_shapes(nearest: pa.Array) -> pa.Array:
    """Compute the MEASURES of each neighbour list from the eigendecomposition of its covariance."""
    sizes = nearest.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    offsets = (nearest.flatten().to_numpy()[:, None] >> _SHIFTS) & 1023
    sums = np.add.reduceat(offsets, starts)
    products = np.add.reduceat(offsets[:, :, None] * offsets[:, None, :], starts)
    scatter = sizes[:, None, None] * products - sums[:, :, None] * sums[:, None, :]

    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    smallest, middle, largest = np.maximum(eigenvalues, 0).T
    ratios = np.array([largest - middle, middle - smallest, smallest]) / np.maximum(
        largest, 1
    )
    measures = np.abs(np.round([*ratios, 1 - np.abs(eigenvectors[:, 2, 0])], 6))
    too_few = sizes < 3
    masks = too_few, too_few, too_few, too_few | (measures[1] == 0)
    columns = [pa.array(measure, mask=mask) for measure, mask in zip(measures, masks)]
    return pa.StructArray.from_arrays(columns, MEASURES)


def _to_coordinate_array(table: pa.Table) -> np.ndarray:
    return np.array([table[axis].to_numpy() for axis in AXES])


class _KdTree:
    """A 3D k-d tree split at the median of the widest axis, with at least ``k`` sites per leaf."""

    def __init__(self, sites: np.ndarray, k: int):
        size = sites.shape[1]
        self.count = k
        self.cuts = []
        self.boxes = []
        depth = max(size // (k + k // 4), 1).bit_length() - 1
        levels = [np.arange(2**level + 1) * size >> level for level in range(depth + 1)]
        low = sites.min(axis=1, keepdims=True)
        high = sites.max(axis=1, keepdims=True)
        for bounds, child_bounds in pairwise(levels):
            axis = (high - low).argmax(axis=0)
            node = np.repeat(range(low.shape[1]), np.diff(bounds))
            sites = sites[:, np.lexsort((sites[axis[node], np.arange(size)], node))]
            low, high = (
                op.reduceat(sites, child_bounds[:-1], 1)
                for op in (np.minimum, np.maximum)
            )
            self.cuts.append((axis, sites[axis, child_bounds[1::2]]))
            self.boxes.append((low, high))
        site_indices = levels[-1][:-1, None] + np.arange(np.diff(levels[-1]).max())
        self.is_spare = site_indices >= levels[-1][1:, None]
        self.leaves = sites[:, np.minimum(site_indices, size - 1)]

    def nearest(
        self, coords: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-point counts and flattened keys of the k nearest sites within ``sq_radii``."""
        point = np.arange(len(sq_radii))
        query_leaf = np.zeros(len(sq_radii), np.intp)
        for axis, splits in self.cuts:
            query_leaf = 2 * query_leaf + (
                coords[axis[query_leaf], point] >= splits[query_leaf]
            )
        if self.leaves.shape[2] >= self.count:
            leaf_sq_dists = self._distances(coords, query_leaf)
            sq_radii = np.minimum(sq_radii, np.sort(leaf_sq_dists)[:, self.count - 1])

        node = np.zeros_like(query_leaf)
        for low, high in self.boxes:
            point = np.tile(point, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
            query = coords[:, point]
            in_range = (
                _clipped_squared_distances(
                    np.clip(query, low[:, node], high[:, node]) - query
                )
                <= sq_radii[point]
            )
            point, node = point[in_range], node[in_range]

        sq_dists = self._distances(coords[:, point], node)
        pair, slot = np.nonzero(sq_dists <= sq_radii[point, None])
        offsets = self.leaves[:, node[pair], slot] - coords[:, point[pair]] + MAX_OFFSET
        keys = sq_dists[pair, slot] << DISTANCE_SHIFT | (
            offsets << _SHIFTS[:, None]
        ).sum(axis=0)
        point_ids, keys = np.divmod(np.sort(point[pair] << 50 | keys), 1 << 50)
        is_top_k = (
            np.arange(len(keys)) - np.searchsorted(point_ids, point_ids) < self.count
        )
        return np.bincount(point_ids[is_top_k], minlength=len(sq_radii)), keys[is_top_k]

    def _distances(self, coords: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        sq_dists = _clipped_squared_distances(self.leaves[:, leaf] - coords[:, :, None])
        return np.where(self.is_spare[leaf], np.iinfo(np.int64).max, sq_dists)


def _clipped_squared_distances(offsets: np.ndarray) -> np.ndarray:
    """Return squared distances, clipping offsets far beyond any search radius to avoid overflow."""
    np.clip(offsets, -(1 << 20), 1 << 20, out=offsets)
    return np.square(offsets, out=offsets).sum(axis=0)
