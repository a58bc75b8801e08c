"""Inverted file index with product-quantised residuals (IVF-PQ; Jegou, Douze and Schmid, 2011)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from echoland.kernels.graphs import label_connected_components
from echoland.llm.kernels.arrays import to_list_array
from echoland.llm.kernels.words import to_utf8_buffer

CODEWORDS = 256

_SUBSPACE_DIM = 8
_LLOYD_STEPS = 6
_POINTS_PER_CODEBOOK = 16 * CODEWORDS
_CELLS_PER_BATCH = 1 << 21

# Allows for float32 rounding error wherever a bound is used for pruning.
_TOLERANCE = 1e-3


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1e-30)).astype(np.float32)


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ model: list centroids, a codebook per subspace, and a probe margin (``reach``)."""

    threshold: float
    centroids: np.ndarray
    codebooks: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_lists: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "Quantiser":
        """Fit the quantiser on a shuffled sample of unit vectors.

        Near-duplicates seed only one centroid, so a dense cluster stays in a single list. The
        probe margin is calibrated empirically: each vector is rotated toward another until its
        cosine similarity to the original equals the threshold, and the margin must cover the lists
        of a fraction ``recall`` of these worst-case neighbours.
        """
        centroids = _k_means(
            sample, _drop_near_duplicates(sample[:num_lists], threshold)
        )
        labels = _assign_to_centroids(sample, centroids)
        residuals = _subvectors((sample - centroids[labels])[:_POINTS_PER_CODEBOOK])
        codebooks = np.stack(
            [_k_means(subspace, subspace[:CODEWORDS]) for subspace in residuals]
        )

        noise = np.random.default_rng(seed).standard_normal(sample.shape, np.float32)
        tangents = np.roll(sample, 1, axis=0) + _TOLERANCE * noise
        tangents = l2_normalise(
            tangents - sample * np.sum(tangents * sample, axis=1, keepdims=True)
        )
        neighbours = threshold * sample + (1 - threshold**2) ** 0.5 * tangents
        centres = centroids[labels]
        neighbour_centres = centroids[_assign_to_centroids(neighbours, centroids)]
        margins = np.sum(
            (sample - (centres + neighbour_centres) / 2)
            * l2_normalise(centres - neighbour_centres),
            axis=1,
        )
        # A small sample may have no neighbours across a list boundary, so use the typical
        # per-dimension displacement as a lower bound.
        min_margin = (2 * (1 - threshold) / sample.shape[1]) ** 0.5
        probe_margin = max(float(np.quantile(margins, recall)), min_margin) + _TOLERANCE
        return cls(threshold, centroids, codebooks, probe_margin)

    def index(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's list, PQ code, quantisation error, core flag and lists to probe."""
        points = l2_normalise(as_matrix(vectors, self.centroids.shape[1]))
        return pa.concat_arrays(map(self._index, _chunks(points, len(self.centroids))))

    def link(self, tile: pa.Table) -> pa.Table:
        """Match a tile's query vectors against its list members.

        Return each matched node with its degree (``links``) and connected component (``root``).
        """
        is_query = tile["code"].is_null()
        queries = tile.filter(is_query)
        members = tile.filter(tile["code"].is_valid())
        edges = (
            self._links(queries, members) if len(queries) and len(members) else [[], []]
        )
        nodes, node_idx = np.unique(np.array(edges, np.int64), return_inverse=True)
        roots = label_connected_components(len(nodes), *node_idx.reshape(2, -1))
        degrees = np.bincount(node_idx.ravel(), minlength=len(nodes))
        return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]})

    def _index(self, points: np.ndarray) -> pa.StructArray:
        distances = _squared_distances(points, self.centroids)
        labels = distances.argmin(axis=1)
        list_ids = np.arange(len(self.centroids))
        centres = self.centroids[labels]
        residuals = _subvectors(points - centres)
        codes = np.stack(list(map(_assign_to_centroids, residuals, self.codebooks)))
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        errors = np.sqrt(np.square(residuals - decoded).sum(axis=(0, 2)))

        # Vectors within half the threshold angle of the same direction all match each other.
        core_radius = 2 * np.sin(np.arccos(self.threshold) / 4) - _TOLERANCE
        is_core = np.linalg.norm(points - l2_normalise(centres), axis=1) <= core_radius
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(centres, self.centroids), 0)
        )
        probe_mask = (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * self.reach * centroid_distances + _TOLERANCE
        )
        # Probe in only one direction between any two lists, so that each pair is counted once.
        probe_mask &= (list_ids < labels[:, None]) ^ (
            (list_ids + labels[:, None]) % 2 == 1
        )
        probe_mask[np.arange(len(points)), labels] = ~is_core

        packed_codes = pa.array(list(map(bytes, codes.T.astype(np.uint8))), pa.binary())
        probes = to_list_array(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))
        names = ["home", "code", "error", "core", "probes"]
        return pa.StructArray.from_arrays(
            [labels, packed_codes, errors, is_core, probes], names
        )

    def _links(self, queries: pa.Table, members: pa.Table) -> list[np.ndarray]:
        dimensions = self.centroids.shape[1]
        centroid = self.centroids[members["list"][0].as_py()]
        query_vectors, member_vectors = (
            as_matrix(table["embedding"].combine_chunks(), dimensions)
            for table in (queries, members)
        )
        codes = to_utf8_buffer(members["code"].combine_chunks())[0].reshape(
            len(members), -1
        )

        approx_distances = np.zeros((len(members), len(queries)), np.float32)
        residuals = _subvectors(l2_normalise(query_vectors) - centroid)
        for codebook, code, residual in zip(self.codebooks, codes.T, residuals):
            approx_distances += _squared_distances(codebook, residual)[code]
        # A PQ distance is off by at most the member's quantisation error, so no match is pruned.
        max_distances = (2 - 2 * self.threshold) ** 0.5 + members["error"].to_numpy()
        candidates = approx_distances <= max_distances[:, None] ** 2 + _TOLERANCE

        member_nodes = members["node"].to_numpy()
        query_nodes = queries["node"].to_numpy()
        in_own_list = queries["home"].to_numpy() == queries["list"].to_numpy()
        is_symmetric = ~members["core"].to_numpy()[:, None] & in_own_list
        candidates &= ~is_symmetric | (member_nodes[:, None] > query_nodes)

        rows, columns = (np.flatnonzero(candidates.any(axis)) for axis in (1, 0))
        member_vectors = member_vectors[rows]
        query_vectors = query_vectors[columns]
        norms = np.outer(
            np.square(member_vectors).sum(axis=1), np.square(query_vectors).sum(axis=1)
        )
        is_similar = member_vectors @ query_vectors.T / np.sqrt(norms) >= self.threshold
        member_idx, query_idx = np.nonzero(
            is_similar & candidates[np.ix_(rows, columns)]
        )
        return [member_nodes[rows[member_idx]], query_nodes[columns[query_idx]]]


def _chunks(points: np.ndarray, num_targets: int) -> Iterator[np.ndarray]:
    batch_size = max(_CELLS_PER_BATCH // num_targets, 1)
    return (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    )


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * targets.T)
    distances += np.square(targets).sum(axis=1)
    distances += np.square(points).sum(axis=1, keepdims=True)
    return distances


def _assign_to_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = _chunks(points, len(centres))
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    for _ in range(_LLOYD_STEPS):
        labels = _assign_to_centroids(points, centres)
        counts = np.bincount(labels, minlength=len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centres)) for coords in points.T]
        )
        centres = np.where(counts, sums / np.maximum(counts, 1), centres).astype(
            np.float32
        )
    return centres


def _drop_near_duplicates(points: np.ndarray, threshold: float) -> np.ndarray:
    batches = _chunks(points, len(points))
    first_match = [
        (batch @ points.T >= threshold - _TOLERANCE).argmax(axis=1) for batch in batches
    ]
    return points[np.concatenate(first_match) == np.arange(len(points))]


def _subvectors(points: np.ndarray) -> np.ndarray:
    """Split each point into one subvector per subspace, zero-padding the last subspace."""
    padded = np.pad(points, ((0, 0), (0, -points.shape[1] % _SUBSPACE_DIM)))
    return np.ascontiguousarray(
        padded.reshape(len(points), -1, _SUBSPACE_DIM).swapaxes(0, 1)
    )
