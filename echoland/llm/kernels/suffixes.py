"""Suffix arrays over token streams, used to find substrings shared by many pages."""

import numpy as np

from echoland.llm.kernels.arrays import run_start_mask


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    Each pass sorts only the suffixes that are still tied, by the rank of what follows their prefix.
    """
    size, order = len(tokens), np.argsort(tokens)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys, prefix_length = tokens[order], 1
    while len(tied):
        is_run_start = run_start_mask(keys)
        ranks[order[tied]] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        suffixes = order[tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


def count_pages(
    prefixes: np.ndarray, page_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix and distinct page count for each run of equal prefixes."""
    is_run_start = run_start_mask(prefixes)
    pairs = np.sort((np.cumsum(is_run_start) - 1) << 32 | page_ids)
    return prefixes[is_run_start], np.bincount(pairs[run_start_mask(pairs)] >> 32)
