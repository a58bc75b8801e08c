"""Batched byte-level BPE tokenization. Each distinct word in a batch is encoded only once."""

import base64
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken

from echoland.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from echoland.llm.kernels.words import to_utf8_buffer

# GPT-2 style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])

# The regex engine overflows on much longer runs of a single character class.
_MAX_PIECE_LENGTH = 100_000


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer for a tiktoken rank file. The end-of-text ID is the highest rank plus one."""

    rank_file: bytes

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        fields = (line.rpartition(b" ") for line in self.rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in fields}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    @cached_property
    def dtype(self) -> str:
        return "<u2" if self.end_of_text < 1 << 16 else "<u4"

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.end_of_text, np.int64)
        lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        return lengths

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each non-null text, followed by the end-of-text ID.

        The pattern always splits before a space followed by a visible character, so texts are
        pre-split there and the pieces are deduplicated before encoding. A piece longer than
        100,000 characters is encoded in chunks of that length, which decode to the same text.
        """
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 32) & ~_MAY_BEGIN_SPACE[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        ids, starts, lengths = self._encode_pieces(pieces.dictionary)

        def gather_token_ids(indices: np.ndarray) -> np.ndarray:
            return np.append(
                ids[concat_ranges(starts[indices], lengths[indices])],
                ids.dtype.type(end_of_text),
            )

        end_of_text = self.end_of_text
        text_ends = np.searchsorted(boundaries, offsets[1:-1])
        return list(
            map(gather_token_ids, np.split(pieces.indices.to_numpy(), text_ends))
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with each piece's start offset and token count."""
        data, offsets = to_utf8_buffer(pieces)
        data = np.append(data, np.uint8(0))
        sizes = np.diff(offsets)
        is_word = (data[offsets[:-1]] == 32) & ~_MAY_BEGIN_SPACE[data[offsets[:-1] + 1]]
        is_word &= (sizes > 1) & (sizes <= _MAX_PIECE_LENGTH)

        # The pattern re-splits concatenated words at the same boundaries, so one call encodes all.
        word_tokens = self._encode_text(
            to_utf8_buffer(pieces.filter(is_word))[0].tobytes().decode()
        )
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[word_tokens]),
            lengths_to_offsets(sizes[is_word]),
        )
        non_word_tokens = list(
            map(self._encode_long, pieces.filter(~is_word).to_pylist())
        )

        order = np.argsort(~is_word, kind="stable")
        starts, lengths = np.empty((2, len(pieces)), np.int64)
        lengths[order] = np.append(
            np.diff(word_offsets), list(map(len, non_word_tokens))
        )
        starts[order] = lengths_to_offsets(lengths[order])[:-1]
        return (
            np.concatenate([word_tokens, *non_word_tokens]).astype(self.dtype),
            starts,
            lengths,
        )

    def _encode_long(self, text: str) -> np.ndarray:
        starts = range(0, len(text), _MAX_PIECE_LENGTH)
        return np.concatenate(
            [self._encode_text(text[i : i + _MAX_PIECE_LENGTH]) for i in starts]
        )

    def _encode_text(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())
