"""Test the vectorised kernels against naive reference implementations."""

import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echoland.llm.kernels.bags import shingle_bags, signatures, weighted_jaccard
from echoland.llm.kernels.discriminant import Discriminant, moments
from echoland.llm.kernels.feistel import permute
from echoland.llm.kernels.neighbours import BlockMaxIndex, Vectors
from echoland.llm.kernels.suffixes import suffix_array
from echoland.llm.kernels.tokens import Tokenizer
from echoland.llm.kernels.words import split_normalised_words, iter_text_batches
from echoland.llm.token_shards import DEFAULT_VOCABULARY
from tests.llm.corpus import replace_random_words, prose

TEXTS_STRATEGY = st.lists(
    st.text("abAB1é字 .'s\n\t\u00a0\u2003\u3000\x85\x00", max_size=40), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes())


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_normalised_words_match(texts):
    texts = [*texts, "abcdefghij abcdefghik ABCDEFGHIJ abcdefgh"]
    word_lists = [
        re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower()) for text in texts
    ]
    hashes, word_counts = split_normalised_words(pa.array(texts))
    assert word_counts.tolist() == list(map(len, word_lists))
    pairs = set(zip(sum(word_lists, []), hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes))


def test_batching_does_not_split_texts():
    texts = ["a" * 30, None, "", "b" * 4, "c" * 4, "d" * 4]
    batches = [batch.to_pylist() for batch in iter_text_batches(pa.array(texts), 10)]
    assert batches == [["a" * 30], ["", "", "bbbb", "cccc"], ["dddd"]]


@pytest.mark.parametrize(
    "first, second",
    [
        ("a " * 9 + "b " * 3, "a " * 5 + "b " * 7),
        ("a " * 1000, "a " * 700),
        ("a b c", "a b c d e f"),
        (prose(300, 1, 40), prose(300, 2, 40)),
    ],
    ids=["small weights", "one heavy item", "subset", "prose"],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    first_bag = Counter(first.split())
    second_bag = Counter(second.split())
    similarity = (first_bag & second_bag).total() / (first_bag | second_bag).total()
    num_hashes = 20_000
    texts = pa.array([first, second])
    match_rate = np.mean(np.equal(*signatures(shingle_bags(texts, 1), 2, num_hashes)))
    assert weighted_jaccard(texts, 1)[0, 1] == pytest.approx(similarity)
    assert match_rate == pytest.approx(similarity, abs=4 * 0.5 / num_hashes**0.5)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(
        [
            prose(200, 1),
            "",
            "one",
            replace_random_words(prose(200, 1), 3, 0),
            "go " * 500,
        ]
    )
    batched = signatures(shingle_bags(texts, 5), len(texts), 125)
    for index in range(len(texts)):
        unbatched = signatures(shingle_bags(texts.slice(index, 1), 5), 1, 125)
        assert np.array_equal(unbatched[0], batched[index])


@pytest.mark.parametrize("k", [1, 7, 900])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(k)

    def make_sparse_vectors(count: int) -> tuple[np.ndarray, Vectors]:
        dense = rng.integers(1, 3, (count, 30)) * (rng.random((count, 30)) < 0.08)
        dense[np.arange(count), rng.integers(0, 30, count)] = 1
        dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
        return dense, Vectors(
            (dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0]
        )

    (entries, sparse_entries), (queries, sparse_queries) = make_sparse_vectors(
        400
    ), make_sparse_vectors(60)
    copy_counts = rng.integers(1, 4, 400)
    result = BlockMaxIndex.of(sparse_entries, copy_counts, 30, block_size=8).nearest(
        sparse_queries, k
    )
    for query_id, scores in enumerate((queries @ entries.T).round(12)):
        ranked = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]
        mask = result.queries == query_id
        assert np.array_equal(
            np.repeat(result.entries[mask], result.seats[mask]),
            np.repeat(ranked, copy_counts[ranked])[:k],
        )
        assert np.allclose(result.similarities[mask], scores[result.entries[mask]])


def test_unregularised_discriminant_matches_gaussian_posterior():
    rng = np.random.default_rng(0)
    class_samples = rng.normal(0, 3, (300, 2)), rng.normal(1, 1, (700, 2))
    points = rng.normal(0, 2, (50, 2))

    def compute_weighted_density(samples: np.ndarray) -> np.ndarray:
        covariance = np.cov(samples.T, bias=True)
        offsets = points - samples.mean(axis=0)
        mahalanobis_sq = np.sum(offsets @ np.linalg.inv(covariance) * offsets, axis=1)
        return (
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.linalg.det(covariance) ** 0.5
        )

    negative_density, positive_density = map(compute_weighted_density, class_samples)
    model = Discriminant.fit(
        np.array(list(map(moments, class_samples))), pooling=0, shrinkage=0
    )
    assert np.allclose(
        model.probability(points),
        positive_density / (negative_density + positive_density),
        atol=1e-3,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_and_deterministic_per_key():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (permute(indices, len(indices), key) for key in "ab")
    assert (
        np.abs(np.corrcoef([indices, permuted_a, permuted_b]) - np.eye(3)).max() < 0.05
    )
    assert np.array_equal(permute(indices[77:90], len(indices), "a"), permuted_a[77:90])
    assert permute(indices, 10**15, "a").max() > 10**14


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert suffix_array(np.array(tokens, np.uint64)).tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_encoding_distinct_words_matches_full_text_encoding(tokenizer, texts):
    reference_ids = map(tokenizer.encoding.encode_ordinary, texts)
    expected = [[*ids, tokenizer.end_of_text] for ids in reference_ids]
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == expected


@pytest.mark.parametrize("character", ["a", " ", "字"])
def test_tokenizer_round_trips_long_single_character_run(tokenizer, character):
    text = f"start {character * 1_200_000} end"
    (ids,) = tokenizer.encode(pa.array([text]))
    assert tokenizer.encoding.decode(ids[:-1].tolist()) == text
