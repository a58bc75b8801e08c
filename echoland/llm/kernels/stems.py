"""Prefix stemming: a word's candidate terms are its prefixes of several lengths and the full word.

Prefixes act as language-independent stems, so inflections of a word are counted together.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echoland.llm.kernels.words import (
    ALNUM_BYTE_MASK,
    find_word_spans,
    pack_span_prefixes,
    hash_spans,
)

# Bit masks that extract stems of four to eight bytes from a word's packed prefix.
STEM_MASKS = np.array([(1 << 8 * size) - 1 for size in range(4, 9)], np.uint64).view(
    np.int64
)

# Spaces that pad a packed prefix to eight bytes, indexed by word length.
_SPACE_PADDING = np.frombuffer(
    b"".join(bytes(size).ljust(8) for size in range(9)), "<u8"
)


class HeadedWords(NamedTuple):
    """Word hashes and packed prefixes. ``heads`` holds each word's first eight bytes, space-padded."""

    hashes: np.ndarray
    heads: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HeadedWords":
        """Split a batch of texts into lowercase words, dropping punctuation."""
        data, starts, lengths, word_counts = find_word_spans(
            pc.utf8_lower(texts), ALNUM_BYTE_MASK
        )
        prefixes = (
            pack_span_prefixes(data, starts, lengths)
            | _SPACE_PADDING[np.minimum(lengths, 8)]
        )
        return cls(
            hash_spans(data, starts, lengths).view(np.int64),
            prefixes.view(np.int64),
            word_counts,
        )

    def terms_in(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return each word's index in a vocabulary of disjoint terms, or -1 if no term matches."""
        candidates = np.vstack([self.heads & STEM_MASKS[:, None], self.hashes])
        indices = pc.index_in(candidates.ravel(), pa.array(vocabulary)).fill_null(-1)
        return indices.to_numpy().reshape(candidates.shape).max(axis=0)


def disjoint_terms(prefix_chains: Iterable[Sequence[int]]) -> np.ndarray:
    """Greedily select terms that match disjoint sets of words. Each chain is ``(*stems, term)``."""
    selected, excluded = {}, set()
    for *stems, term in prefix_chains:
        if term not in excluded and selected.keys().isdisjoint(stems):
            selected[term] = None
            excluded.update(stems)
    return np.fromiter(selected, np.int64)
