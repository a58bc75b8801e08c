"""TF-IDF vectors and k-nearest-neighbour text classification, calibrated with Platt scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from echoland.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    logistic,
    mix64,
    lengths_to_segment_ids,
)
from echoland.llm.kernels.neighbours import BlockMaxIndex, Neighbours, Vectors
from echoland.llm.kernels.stems import HeadedWords

# Added to every cosine distance so that an exact match has a finite weight.
_MIN_DISTANCE = 0.05


def count_terms(words: HeadedWords, vocabulary: np.ndarray) -> Vectors:
    """Count the occurrences of each vocabulary term in each text of a batch.

    An extra final term counts the out-of-vocabulary words, plus one for the end of the text.
    """
    terms = words.terms_in(vocabulary)
    oov_index = len(vocabulary)
    text_ids = lengths_to_segment_ids(words.per_text)[terms >= 0]
    terms = terms[terms >= 0]
    oov_counts = (
        words.per_text - np.bincount(text_ids, minlength=len(words.per_text)) + 1
    )
    keys, counts = np.unique(text_ids * (oov_index + 1) + terms, return_counts=True)
    text_ids, terms = np.divmod(keys, oov_index + 1)
    lengths = np.bincount(text_ids, minlength=len(oov_counts))
    ends = np.cumsum(lengths)
    return Vectors(
        lengths + 1,
        np.insert(terms, ends, oov_index),
        np.insert(counts, ends, oov_counts),
    )


def tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    """Return unit TF-IDF vectors. With sqrt(TF), angles reflect term density at any text length."""
    weights = np.sqrt(counts.weights) * idf[counts.terms]
    text_ids = lengths_to_segment_ids(counts.lengths)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
    )


@dataclass(frozen=True)
class Jury:
    """k-NN classifier. Examples with identical vectors share one entry with their mean label."""

    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    size: int

    @classmethod
    def of(
        cls,
        vectors: Vectors,
        doc_ids: np.ndarray,
        labels: np.ndarray,
        dimensions: int,
        k: int,
    ) -> "Jury":
        starts = lengths_to_offsets(vectors.lengths)[:-1]
        hashes = mix64(
            vectors.weights.view(np.uint64)
            + vectors.terms.astype(np.uint64) * GOLDEN_GAMMA
        )
        _, first_indices, entry_ids, counts = np.unique(
            np.add.reduceat(hashes, starts),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        # Cluster entries by their highest-weighted term to keep the block-max bounds tight.
        weight_order = np.lexsort(
            (-vectors.weights, lengths_to_segment_ids(vectors.lengths))
        )
        top_indices = weight_order[starts[first_indices]]
        order = np.lexsort(
            (first_indices, vectors.weights[top_indices], vectors.terms[top_indices])
        )
        index = BlockMaxIndex.of(
            vectors.take(first_indices[order]), counts[order], dimensions
        )
        return cls(
            index,
            doc_ids[first_indices[order]],
            (np.bincount(entry_ids, labels) / counts)[order],
            k,
        )

    def vote(self, queries: Vectors) -> tuple[np.ndarray, Neighbours]:
        """Return each query's inverse-distance-weighted vote share for label 1, and its neighbours."""
        neighbours = self.index.nearest(queries, self.size)
        num_queries = len(queries.lengths)
        weights = neighbours.seats / (1 - neighbours.similarities + _MIN_DISTANCE)
        positive_votes = np.bincount(
            neighbours.queries, weights * self.labels[neighbours.entries], num_queries
        )
        total_votes = np.bincount(neighbours.queries, weights, num_queries)
        return (
            np.divide(
                positive_votes,
                total_votes,
                out=np.zeros(num_queries),
                where=total_votes > 0,
            ),
            neighbours,
        )

    def evidence(self, neighbours: Neighbours, num_queries: int) -> pa.ListArray:
        fields = (
            self.doc_ids[neighbours.entries],
            neighbours.similarities,
            self.labels[neighbours.entries],
        )
        structs = pa.StructArray.from_arrays(fields, ["doc_id", "similarity", "toxic"])
        return to_list_array(
            structs, np.bincount(neighbours.queries, minlength=num_queries)
        )


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray | None:
    """Fit a logistic curve that maps vote shares to probabilities (Platt, 1999).

    Return the intercept and slope, or None unless both classes are present.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not (num_positive and num_negative):
        return None
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.column_stack([np.ones(len(scores)), scores])
    coefficients = np.zeros(2)
    for _ in range(200):
        fitted = logistic(features @ coefficients)
        hessian = features.T * (fitted * (1 - fitted)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - fitted))
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def apply_platt_scaling(
    scores: np.ndarray, coefficients: np.ndarray | None
) -> np.ndarray:
    return (
        scores
        if coefficients is None
        else logistic(coefficients[0] + coefficients[1] * scores)
    )
