"""Exact k-nearest-neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from echoland.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

# Round similarities so that floating-point error does not break ties.
_DECIMAL_PLACES = 12


class Vectors(NamedTuple):
    """Sparse vectors stored contiguously. Each has at least one term, and weights are positive."""

    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "Vectors":
        positions = concat_ranges(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return Vectors(
            self.lengths[indices], self.terms[positions], self.weights[positions]
        )


class Neighbours(NamedTuple):
    """Results sorted by query, nearest first. ``seats`` counts the top-k slots an entry fills."""

    queries: np.ndarray
    entries: np.ndarray
    similarities: np.ndarray
    seats: np.ndarray


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists partitioned into blocks of entries, with each term's maximum weight per block.

    A cell is a (term, block) pair. Only non-empty cells are stored, sorted by term, so the index
    size scales with the number of postings rather than terms times blocks.
    """

    block_size: int
    blocks: int
    copies: np.ndarray
    cells: np.ndarray
    term_bounds: np.ndarray
    maxima: np.ndarray
    bounds: np.ndarray
    posted_entries: np.ndarray
    posted_weights: np.ndarray

    @classmethod
    def of(
        cls, vectors: Vectors, copies: np.ndarray, dimensions: int, block_size: int = 64
    ) -> "BlockMaxIndex":
        """Build the index. An entry representing several ``copies`` fills that many top-k slots."""
        entries = lengths_to_segment_ids(vectors.lengths)
        num_blocks = -(-len(copies) // block_size)
        cells = vectors.terms * num_blocks + entries // block_size
        order = np.argsort(cells, kind="stable")
        cells, posting_counts = np.unique(cells, return_counts=True)
        entries = entries[order]
        weights = vectors.weights[order]
        offsets = lengths_to_offsets(posting_counts)
        maxima = np.maximum.reduceat(weights, offsets[:-1])
        term_offsets = np.searchsorted(cells, np.arange(dimensions + 1) * num_blocks)
        return cls(
            block_size,
            num_blocks,
            copies,
            cells,
            term_offsets,
            maxima,
            offsets,
            entries,
            weights,
        )

    def nearest(self, queries: Vectors, k: int) -> Neighbours:
        """Return each query's top k entries by positive dot product, breaking ties by lowest index.

        Each query scans blocks in descending order of upper bound, doubling the number at each
        step, until no remaining bound reaches its k-th best score.
        """
        upper_bounds = self._ceilings(queries) + 10.0**-_DECIMAL_PLACES
        order = np.argsort(-upper_bounds, axis=1)
        upper_bounds = np.take_along_axis(upper_bounds, order, axis=1)

        empty = np.zeros(0, np.int64)
        top_k = Neighbours(empty, empty, np.zeros(0), empty)
        num_scanned = 0
        thresholds = np.full(len(queries.lengths), np.finfo(float).tiny)
        while (
            is_candidate := upper_bounds[:, num_scanned : 2 * num_scanned + 1]
            >= thresholds[:, None]
        ).any():
            query_ids, rank = np.nonzero(is_candidate)
            block_ids = order[query_ids, num_scanned + rank]
            scores = self._score(queries.take(query_ids), block_ids)
            row, col = np.nonzero(scores >= thresholds[query_ids, None])
            hits = (
                query_ids[row],
                block_ids[row] * self.block_size + col,
                scores[row, col],
            )
            top_k = self._seat(*map(np.concatenate, zip(top_k, hits)), k)
            is_last = np.roll(run_start_mask(top_k.queries), -1)
            is_full = np.bincount(top_k.queries, top_k.seats)[top_k.queries] == k
            thresholds[top_k.queries[is_last & is_full]] = top_k.similarities[
                is_last & is_full
            ]
            num_scanned = 2 * num_scanned + 1
        return top_k

    def _ceilings(self, queries: Vectors) -> np.ndarray:
        """Compute an upper bound on the dot product for each (query, block) pair."""
        starts = self.term_bounds[queries.terms]
        num_queries = len(queries.lengths)
        lengths = self.term_bounds[queries.terms + 1] - starts
        cell_idx = concat_ranges(starts, lengths)
        term_to_query_shift = (
            lengths_to_segment_ids(queries.lengths) - queries.terms
        ) * self.blocks
        sums = np.bincount(
            self.cells[cell_idx] + np.repeat(term_to_query_shift, lengths),
            self.maxima[cell_idx] * np.repeat(queries.weights, lengths),
            num_queries * self.blocks,
        )
        return sums.reshape(num_queries, self.blocks)

    def _score(self, queries: Vectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every entry in its corresponding block."""
        rows = lengths_to_segment_ids(queries.lengths)
        cells = queries.terms * self.blocks + block_ids[rows]
        cell_idx = np.minimum(np.searchsorted(self.cells, cells), len(self.cells) - 1)
        lengths = (self.bounds[cell_idx + 1] - self.bounds[cell_idx]) * (
            self.cells[cell_idx] == cells
        )
        postings = concat_ranges(self.bounds[cell_idx], lengths)
        columns = self.posted_entries[postings] % self.block_size
        sums = np.bincount(
            np.repeat(rows * self.block_size, lengths) + columns,
            np.repeat(queries.weights, lengths) * self.posted_weights[postings],
            len(block_ids) * self.block_size,
        )
        return sums.round(_DECIMAL_PLACES).reshape(len(block_ids), self.block_size)

    def _seat(
        self,
        query_ids: np.ndarray,
        entries: np.ndarray,
        similarities: np.ndarray,
        k: int,
    ) -> Neighbours:
        order = np.lexsort((entries, -similarities, query_ids))
        copies = self.copies[entries[order]]
        ranks = np.cumsum(copies) - copies
        ranks -= np.maximum.accumulate(ranks * run_start_mask(query_ids[order]))
        slots = np.minimum(k - ranks, copies)
        selected = order[slots > 0]
        return Neighbours(
            query_ids[selected],
            entries[selected],
            similarities[selected],
            slots[slots > 0],
        )
