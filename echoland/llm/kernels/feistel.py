"""Keyed permutation of any integer range without a lookup table (Black and Rogaway, 2002)."""

import hashlib

import numpy as np

from echoland.llm.kernels.arrays import mix64


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` defined by ``key``.

    An eight-round Feistel network permutes a domain rounded up to the next power of four. Cycle
    walking brings out-of-range results back into range, in fewer than four steps on average.
    """
    half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    permuted = np.array(indices, np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.view(np.int64)
