"""Detect boilerplate repeated across a host's pages and extract each page's main text."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from echoland.llm.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from echoland.llm.kernels.markup import ARTICLE, MAIN, BlockMetadata, split_blocks
from echoland.llm.kernels.suffixes import count_pages, suffix_array
from echoland.llm.kernels.words import (
    VISIBLE_BYTE_MASK,
    hash_ngrams,
    iter_text_batches,
    split_words,
)

# A block counts as repeated when repeated n-grams cover more than this fraction of its words.
_COVERAGE_THRESHOLD = 2 / 3

# Minimum fraction and number of a host's pages on which a block inside a marked article must
# appear to count as part of the site template.
_TEMPLATE_SHARE, _TEMPLATE_PAGES = 0.8, 5

# Fingerprints and the number of pages containing each one.
PageCounts = tuple[np.ndarray, np.ndarray]


def pack_pages(pages: pa.Array) -> pa.Array:
    """Split each page's HTML into blocks, then serialise and compress them for the shuffle."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def pack_page(html: pa.Scalar) -> bytes:
        lines, metadata = split_blocks(html.as_py() or "")
        header = np.array([len(metadata), *chain.from_iterable(metadata)], "<i4")
        return compress(header.tobytes() + "\n".join(lines).encode())

    return pa.array(map(pack_page, pages), pa.binary())


class HostTokenStream:
    """Concatenated tags and words of packed pages, with a unique sentinel token after each page."""

    def __init__(self, packed_pages: pa.ChunkedArray, ngram_size: int):
        metadata, pages = [], []
        for page in map(
            zstandard.ZstdDecompressor().decompress, packed_pages.to_pylist()
        ):
            num_values = len(BlockMetadata._fields) * int.from_bytes(page[:4], "little")
            metadata.append(np.frombuffer(page, "<i4", num_values, 4))
            pages.append(page[4 + 4 * num_values :])
        lines = pc.split_pattern(pa.array(pages, pa.large_string()), "\n")
        self._facts = BlockMetadata(
            *np.concatenate(metadata).reshape(-1, len(BlockMetadata._fields)).T
        )
        self._length = ngram_size
        self._lines = lines.flatten()
        self._blocks = lines.value_lengths().to_numpy() // 2

        tokenised = zip(
            *(
                split_words(batch, VISIBLE_BYTE_MASK)
                for batch in iter_text_batches(self._lines)
            )
        )
        tokens, self._per_line = map(np.concatenate, tokenised)
        last_lines = 2 * np.cumsum(self._blocks) - 1
        sentinels = mix64(~np.arange(len(pages), dtype=np.uint64))
        self._tokens = np.insert(
            tokens, np.cumsum(self._per_line)[last_lines], sentinels
        )
        self._per_line[last_lines] = 1

        page_ends = np.cumsum(self._per_line)[last_lines]
        self._page_of = lengths_to_segment_ids(np.diff(page_ends, prepend=0))
        padded = np.append(self._tokens, np.zeros(ngram_size - 1, np.uint64))
        self._prefixes = hash_ngrams(padded, ngram_size).view(np.int64)
        self._is_long = (
            np.arange(len(self._tokens)) + ngram_size < page_ends[self._page_of]
        )

    def repeats(self, min_pages: int) -> np.ndarray:
        """Return the fingerprints of n-grams that occur on at least ``min_pages`` pages.

        Suffixes that start with the same n-gram are adjacent in the suffix array.
        """
        order = suffix_array(self._tokens)
        order = order[self._is_long[order]]
        fingerprints, page_counts = count_pages(
            self._prefixes[order], self._page_of[order]
        )
        return fingerprints[page_counts >= min_pages]

    def count(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given fingerprints that occur in the stream, with their page counts."""
        positions, match_idx = self._find(fingerprints)
        positions = positions[np.argsort(match_idx)]
        return count_pages(self._prefixes[positions], self._page_of[positions])

    def count_passages(self, page_keys: np.ndarray) -> PageCounts:
        """Return each passage's fingerprint and page count. Pages sharing a key count once."""
        fingerprints, block_ids = self._passages()
        page_ids = np.unique(page_keys, return_inverse=True)[1][
            lengths_to_segment_ids(self._blocks)
        ]
        order = np.argsort(fingerprints)
        return count_pages(fingerprints[order], page_ids[block_ids[order]])

    def main_texts(
        self, ngram_counts: PageCounts, passage_counts: PageCounts, num_host_pages: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each page's main text and number of repeated blocks, given host-level counts."""
        page_freq = np.maximum(
            self._spread(*ngram_counts), self._passage_spread(*passage_counts)
        )
        page_ids = lengths_to_segment_ids(self._blocks)
        blocks = _Blocks(self._facts, self._per_line[1::2], page_freq, self._blocks)
        is_main = blocks.main(
            self._length, max(_TEMPLATE_SHARE * num_host_pages, _TEMPLATE_PAGES)
        )
        texts = self._lines.take(2 * np.flatnonzero(is_main) + 1).cast(pa.string())
        blocks = to_list_array(
            texts, np.bincount(page_ids[is_main], minlength=len(self._blocks))
        )
        return pc.binary_join(blocks, "\n\n"), np.bincount(
            page_ids, page_freq > 1
        ).astype(np.int64)

    def _find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each matching n-gram and its index in ``fingerprints``."""
        match_idx = (
            pc.index_in(self._prefixes, pa.array(fingerprints)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(match_idx >= 0)
        return positions, match_idx[positions]

    def _spread(self, fingerprints: np.ndarray, page_counts: np.ndarray) -> np.ndarray:
        """Return the mean page count of the n-grams covering each block, or 1 if not repeated."""
        positions, match_idx = self._find(fingerprints)
        token_freq = np.zeros(len(self._tokens))
        match_freq = page_counts[match_idx]
        for offset in range(self._length):
            token_freq[positions + offset] = np.maximum(
                token_freq[positions + offset], match_freq
            )
        word_counts = self._per_line[1::2]
        token_freq = token_freq[
            concat_ranges(lengths_to_offsets(self._per_line)[1::2], word_counts)
        ]
        block_ids = lengths_to_segment_ids(word_counts)
        num_covered = np.bincount(block_ids, token_freq > 0, len(word_counts))
        is_repeated = num_covered > _COVERAGE_THRESHOLD * word_counts
        freq_sums = np.bincount(block_ids, token_freq, len(word_counts))
        return np.divide(
            freq_sums, num_covered, out=np.ones(len(word_counts)), where=is_repeated
        )

    def _passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint and block ID of each passage.

        A long block has one passage spanning all its words. A short block has one per n-gram that
        contains it, so a common heading only counts as repeated if its context also repeats.
        """
        word_counts = self._per_line[1::2]
        ends = lengths_to_offsets(self._per_line)[2::2]
        lengths = np.maximum(word_counts, self._length)
        num_passages = np.where(word_counts, lengths - word_counts + 1, 0)
        block_ids = lengths_to_segment_ids(num_passages)
        starts = concat_ranges(ends - lengths, num_passages)
        within_page = (starts >= 0) & self._is_long[np.maximum(starts, 0)]
        block_ids = block_ids[within_page]
        starts = starts[within_page]
        prefix_sums = lengths_to_offsets(
            mix64(self._prefixes.view(np.uint64)).view(np.int64)
        )
        return (
            prefix_sums[starts + lengths[block_ids] - self._length + 1]
            - prefix_sums[starts],
            block_ids,
        )

    def _passage_spread(
        self, fingerprints: np.ndarray, page_counts: np.ndarray
    ) -> np.ndarray:
        """Return the highest page count among each block's matching passages, or 1 if none match."""
        page_freq = np.ones(self._blocks.sum())
        if len(fingerprints):
            local_fingerprints, block_ids = self._passages()
            match_idx = (
                pc.index_in(local_fingerprints, pa.array(fingerprints))
                .fill_null(-1)
                .to_numpy()
            )
            np.maximum.at(
                page_freq,
                block_ids[match_idx >= 0],
                page_counts[match_idx[match_idx >= 0]].astype(float),
            )
        return page_freq


class _Blocks:
    """Text blocks from multiple pages, with the word count and page frequency of each block."""

    def __init__(
        self,
        metadata: BlockMetadata,
        word_counts: np.ndarray,
        page_freq: np.ndarray,
        blocks_per_page: np.ndarray,
    ):
        self._facts = metadata
        self._words = word_counts
        self._spread = page_freq
        self._page_of = lengths_to_segment_ids(blocks_per_page)
        self._place = concat_ranges(0, blocks_per_page)
        self._starts = lengths_to_offsets(blocks_per_page)[:-1]

    def main(self, long_block_words: int, template_freq: float) -> np.ndarray:
        """Return a mask selecting the main-text blocks.

        ``template_freq`` is the page frequency at which a block counts as site-wide template.
        """
        marks = self._facts.mark
        is_title = self._facts.is_title > 0
        page_freq = self._spread

        # Every block of a duplicated page repeats, so use its least frequent blocks as the baseline.
        eligible = marks <= ARTICLE
        base_freq = self._least(page_freq, eligible & (self._words >= long_block_words))
        base_freq = np.where(
            base_freq < template_freq, base_freq, self._least(page_freq, eligible)
        )
        is_unique = eligible & (page_freq < 2 * base_freq)

        is_marked = np.where(
            self._size(marks == ARTICLE), marks == ARTICLE, marks == MAIN
        )
        is_template = is_marked & ~is_unique & (page_freq >= template_freq)
        is_article = is_marked & ~(
            is_template & (2 * self._size(is_template) < self._size(is_marked))
        )
        article_dominates = self._size(is_article) >= self._size(is_unique & ~is_marked)
        use_markup = article_dominates | (self._size(is_article & is_title) > 0)
        return np.where(
            use_markup, is_article | is_unique & is_title, self._longest_run(is_unique)
        )

    def _longest_run(self, is_unique: np.ndarray) -> np.ndarray:
        """Select unique blocks from the title to the end of the container with the most unique text.

        This excludes teasers before the title and comments after the article, which are also unique.
        """
        container_ids = np.unique(
            self._page_of << 32 | self._facts.container, return_inverse=True
        )[1]
        container_words = np.bincount(container_ids, self._words * is_unique)[
            container_ids
        ]
        is_body = is_unique & (
            container_words == -self._least(-container_words, is_unique)
        )
        position = self._place
        end = -self._least(-self._facts.run_end, is_body)
        is_title = (
            is_unique
            & (self._facts.is_title > 0)
            & (position <= self._least(position, is_body))
        )
        start = np.nan_to_num(self._least(position, is_title), posinf=0)
        return is_unique & (start <= position) & (position < end)

    def _size(self, mask: np.ndarray) -> np.ndarray:
        """For each block, return the total word count of the selected blocks on its page."""
        return np.bincount(self._page_of, self._words * mask)[self._page_of]

    def _least(self, values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """For each block, return the minimum over its page's selected blocks, or infinity if none."""
        return np.minimum.reduceat(np.where(mask, values, np.inf), self._starts)[
            self._page_of
        ]
