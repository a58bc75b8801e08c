"""Language-independent surface statistics that distinguish prose from low-quality text."""

import numpy as np
import pyarrow as pa

from echoland.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from echoland.llm.kernels.words import (
    VISIBLE_BYTE_MASK,
    split_normalised_words,
    hash_ngrams,
    iter_text_batches,
    split_words,
    tally,
    to_utf8_buffer,
)

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "bare_marks",
    "repeated_words",
    "top_word",
    "stutter",
    "repeated_phrases",
)

# ASCII character classes to count, numbered from 1. All other bytes are class 0.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,:;?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) if byte in chars
        )
        for byte in range(256)
    ]
)

_PHRASE_WORDS = 3

# Smoothing terms added to the text length to keep ratios stable for short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 10, 2


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of STATISTICS per text. Sizes are log-scaled and ratios are sqrt-scaled."""
    return np.vstack(
        [
            np.empty((0, len(STATISTICS))),
            *map(_compute_batch_statistics, iter_text_batches(texts)),
        ]
    )


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    num_texts = len(texts)
    num_classes = len(_CHAR_CLASSES) + 1
    data, offsets = to_utf8_buffer(texts)
    byte_counts = np.diff(offsets)
    bins = np.repeat(
        np.arange(num_texts) * num_classes, byte_counts
    ) + _BYTE_TO_CHAR_CLASS.take(data)
    char_counts = np.bincount(bins, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )[:, 1:]

    hashes, word_counts = split_normalised_words(texts)
    non_word_counts = np.maximum(
        split_words(texts, VISIBLE_BYTE_MASK).per_text - word_counts, 0
    )
    word_freqs = tally(hashes, word_counts)
    top_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_repeats, word_freqs.owners, word_freqs.counts - 1)
    text_ids = lengths_to_segment_ids(word_counts)
    adjacent_repeat_text_ids = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    ngram_counts = np.maximum(word_counts - _PHRASE_WORDS + 1, 0)
    ngram_hashes = hash_ngrams(hashes, _PHRASE_WORDS)[
        concat_ranges(lengths_to_offsets(word_counts)[:-1], ngram_counts)
    ]
    word_features = [
        non_word_counts,
        word_counts - np.bincount(word_freqs.owners, minlength=num_texts),
        top_word_repeats,
        np.bincount(adjacent_repeat_text_ids, minlength=num_texts),
        ngram_counts
        - np.bincount(tally(ngram_hashes, ngram_counts).owners, minlength=num_texts),
    ]
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log((byte_counts + _EXTRA_BYTES) / (word_counts + _EXTRA_WORDS)),
            np.sqrt(char_counts / (byte_counts + _EXTRA_BYTES)[:, None]),
            np.sqrt(
                np.column_stack(word_features)
                / (word_counts + non_word_counts + _EXTRA_WORDS)[:, None]
            ),
        ]
    )
