"""Vectorised word splitting and 64-bit hashing, operating directly on Arrow buffers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echoland.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

_BYTES = np.arange(256)

# Word byte masks: alphanumeric and non-ASCII bytes, or all but spaces and control characters.
ALNUM_BYTE_MASK = np.array([chr(byte).isalnum() for byte in _BYTES]) | (_BYTES > 127)
VISIBLE_BYTE_MASK = _BYTES > 32

_TEXT_INDEX_BITS = 11
_TEXTS_PER_BATCH = 1 << _TEXT_INDEX_BITS
_BYTES_PER_BATCH = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    hashes: np.ndarray
    per_text: np.ndarray


class SparseCounts(NamedTuple):
    """Counts of the distinct items in each text, sorted by text index (``owners``), then item."""

    owners: np.ndarray
    items: np.ndarray
    counts: np.ndarray


def iter_text_batches(
    texts: pa.Array, max_bytes: int = _BYTES_PER_BATCH
) -> Iterator[pa.Array]:
    """Yield cache-sized batches of whole texts, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    offsets, start = to_utf8_buffer(texts)[1], 0
    while start < len(texts):
        num_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        batch_size = min(max(num_within_limit, 1), _TEXTS_PER_BATCH)
        yield texts.slice(start, batch_size)
        start += batch_size


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into hashed lowercase words, dropping punctuation."""
    return split_words(pc.utf8_lower(texts), ALNUM_BYTE_MASK)


def split_words(texts: pa.Array, byte_mask: np.ndarray) -> Words:
    """Split texts into hashed words, where a word is a maximal run of bytes in ``byte_mask``."""
    *spans, word_counts = find_word_spans(texts, byte_mask)
    return Words(hash_spans(*spans), word_counts)


def find_word_spans(texts: pa.Array, byte_mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the byte buffer, each word's start offset and length, and each text's word count."""
    data, offsets = to_utf8_buffer(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = byte_mask.take(data)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))


def tally(hashes: np.ndarray, lengths: np.ndarray) -> SparseCounts:
    """Count hash occurrences per text in one batch. Items are the upper 53 bits of each hash."""
    item_bits = np.uint64(64 - _TEXT_INDEX_BITS)
    keys = lengths_to_segment_ids(lengths).view(
        np.uint64
    ) << item_bits | hashes >> np.uint64(_TEXT_INDEX_BITS)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    text_ids = keys[run_starts] >> item_bits
    items = keys[run_starts] & ((np.uint64(1) << item_bits) - 1)
    return SparseCounts(
        text_ids.view(np.int64),
        items.view(np.int64),
        np.diff(run_starts, append=len(keys)),
    )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every full sliding window of ``n`` consecutive values."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each span into a uint64, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span in eight-byte chunks. Most words fit in a single chunk."""
    hashes = pack_span_prefixes(data, starts, lengths)
    if len(long_spans := np.flatnonzero(lengths > 8)):
        tail_chunk_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_chunk_counts)
        offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_chunks = pack_span_prefixes(
            data, starts[span_ids] + offsets, lengths[span_ids] - offsets
        )
        tail_chunks = mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(tail_chunk_counts)[:-1]
        )
    return mix64(hashes)
