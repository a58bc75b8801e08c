"""BagMinHash signatures (Ertl, 2018) and exact similarity for bags of word shingles."""

import numpy as np
import pyarrow as pa

from echoland.kernels.graphs import label_connected_components
from echoland.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from echoland.llm.kernels.words import (
    SparseCounts,
    split_normalised_words,
    hash_ngrams,
    iter_text_batches,
    tally,
)

_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_MAX_POINTS_PER_STEP = 256
_CELLS_PER_BATCH = 1 << 20


def shingle_bags(texts: pa.Array, shingle_size: int) -> SparseCounts:
    """Count the shingles of each text in a batch. Short non-empty texts are padded to one shingle."""
    hashes, word_counts = split_normalised_words(texts)
    padding = np.maximum(shingle_size - word_counts, 0) * (word_counts > 0)
    if padding.any():
        hashes = np.insert(hashes, np.repeat(np.cumsum(word_counts), padding), 0)
        word_counts = word_counts + padding
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 0)
    return tally(
        hash_ngrams(hashes, shingle_size)[
            concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
        ],
        shingle_counts,
    )


def signatures(bags: SparseCounts, num_texts: int, num_hashes: int) -> np.ndarray:
    """Compute one BagMinHash signature per text.

    Two signatures match in a slot with probability equal to the bags' weighted Jaccard similarity.

    Each unit of an item's weight has a rate-1 Poisson process whose points are assigned to random
    signature slots, and each slot keeps its minimum. Units are not sampled individually: level t
    merges those in (2**(t-1), 2**t] into one process, whose points are assigned to a random unit
    and accepted if the bag contains it. A weight w therefore needs O(log w) processes. A process
    stops as soon as it passes the maximum value in its text's signature.
    """
    level_counts = np.frexp(bags.counts - 1)[1].astype(np.int64) + 1
    item_idx = lengths_to_segment_ids(level_counts)
    levels = concat_ranges(0, level_counts)
    lower_bounds = (1 << levels) >> 1
    rates = np.maximum(lower_bounds, 1)
    cutoffs = ((bags.counts[item_idx] - lower_bounds) / rates * 2.0**32).astype(
        np.uint64
    )
    seeds = mix64((bags.items[item_idx] << 6 | levels).view(np.uint64))
    text_ids, times = bags.owners[item_idx], np.zeros(len(item_idx))

    minima = np.full(num_texts * num_hashes, np.inf)
    num_drawn = 0
    while len(text_ids):
        step = min(num_drawn + 1, _MAX_POINTS_PER_STEP)
        draws = mix64(
            seeds
            + np.arange(num_drawn, num_drawn + step, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        points = np.log(((draws >> _HALF) + 0.5) * 2.0**-32) / -rates
        for row in points:
            row += times
            times = row
        scaled = (draws & _LOW_HALF) * np.uint64(num_hashes)
        accepted = (scaled & _LOW_HALF) < cutoffs
        slots = text_ids * num_hashes + (scaled >> _HALF).view(np.int64)
        np.minimum.at(minima, slots.ravel(), np.where(accepted, points, np.inf).ravel())
        active = np.flatnonzero(
            times < minima.reshape(num_texts, num_hashes).max(axis=1)[text_ids]
        )
        text_ids, times, seeds, rates, cutoffs = (
            v[active] for v in (text_ids, times, seeds, rates, cutoffs)
        )
        num_drawn += step
    # Cast to float32 to mask last-bit differences in log() across platforms.
    return minima.astype(np.float32).reshape(num_texts, num_hashes)


def compute_minhash_bands(
    texts: pa.Array, shingle_size: int, num_bands: int, band_size: int
) -> pa.StructArray:
    """Return each text's shingle count and LSH band hashes (empty if it has no shingles)."""

    def hash_batch(batch: pa.Array) -> pa.StructArray:
        bags = shingle_bags(batch, shingle_size)
        num_texts = len(batch)
        bag_sizes = np.bincount(bags.owners, bags.counts, num_texts).astype(np.int64)
        minhashes = signatures(bags, num_texts, num_bands * band_size)[
            bag_sizes > 0
        ].view(np.uint32)
        slot_hashes = mix64(
            minhashes + np.arange(num_bands * band_size, dtype=np.uint64) * GOLDEN_GAMMA
        )
        band_hashes = slot_hashes.reshape(-1, band_size).sum(axis=1).view(np.int64)
        bands = to_list_array(band_hashes, num_bands * (bag_sizes > 0))
        return pa.StructArray.from_arrays([bag_sizes, bands], ["shingles", "bands"])

    return pa.concat_arrays(map(hash_batch, iter_text_batches(texts, 1 << 17)))


def weighted_jaccard(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity matrix.

    The number of texts must be bounded, and each text must contain at least one word.
    """
    text_ids, elements, num_texts = [], [], 0
    for batch in iter_text_batches(texts):
        bags = shingle_bags(batch, shingle_size)
        # Numbering each occurrence of a shingle reduces multiset intersection to set intersection.
        occurrence = concat_ranges(0, bags.counts).view(np.uint64) * GOLDEN_GAMMA
        elements.append(np.repeat(bags.items, bags.counts).view(np.uint64) + occurrence)
        text_ids.append(np.repeat(bags.owners + num_texts, bags.counts))
        num_texts += len(batch)
    order = np.argsort(elements := np.concatenate(elements))
    elements = elements[order]
    text_ids = np.concatenate(text_ids)[order]
    bag_sizes = np.bincount(text_ids, minlength=num_texts)

    is_repeat = np.concatenate([[False], elements[1:] == elements[:-1], [False]])
    is_shared = is_repeat[1:] | is_repeat[:-1]
    text_ids = text_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlaps = np.zeros((num_texts, num_texts))
    batch_width = max(_CELLS_PER_BATCH // num_texts, 1)
    for first_col in range(0, columns[-1] + 1 if len(columns) else 0, batch_width):
        start, end = np.searchsorted(columns, [first_col, first_col + batch_width])
        incidence = np.zeros((num_texts, columns[end - 1] - first_col + 1), np.float32)
        incidence[text_ids[start:end], columns[start:end] - first_col] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, bag_sizes)
    for size, row in zip(bag_sizes, overlaps):
        row /= size + bag_sizes - row
    return overlaps


def cluster_similar_texts(
    block: pa.Table, shingle_size: int, threshold: float
) -> pa.Table:
    """Cluster a block's texts by similarity and return (node, root) rows, excluding singletons."""
    block = block.sort_by("node")
    is_similar = (
        weighted_jaccard(block["text"].combine_chunks(), shingle_size) >= threshold
    )
    # Merge each text into its first match, which eliminates most edges in a dense cluster.
    first_match = is_similar.argmax(axis=1)
    src, dst = np.nonzero(is_similar & (first_match[:, None] < first_match))
    roots = label_connected_components(len(block), first_match[src], first_match[dst])[
        first_match
    ]
    nodes = block["node"].to_numpy()
    has_match = is_similar.sum(axis=1) > 1
    return pa.table({"node": nodes[has_match], "root": nodes[roots[has_match]]})
