import math
import re
from collections import Counter

import numpy as np
import pytest

from echoland.llm.embedding_duplicates import (
    VectorSearchConfig,
    find_embedding_duplicates,
)
from echoland.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from echoland.llm.queries import embedding_duplicates, near_duplicates
from echoland.sources.tables import read_table
from tests.llm.corpus import documents, replace_random_words, prose, table
from tests.support.compare import assert_same_rows, to_tuples


def connected_component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        labels
        > (neighbour_min := np.where(adjacency, labels, len(adjacency)).min(axis=1))
    ).any():
        labels = np.minimum(labels, neighbour_min)
    return labels


def expected_duplicate_clusters(texts: list[str]) -> list[tuple]:
    word_lists = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in word_lists
    ]
    shingle_sets = [
        {hash((shingle, n)) for shingle in bag for n in range(bag[shingle])}
        for bag in bags
    ]
    adjacency = np.zeros((len(texts), len(texts)), bool)
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            overlap = len(shingles & shingle_sets[j])
            adjacency[i, j] = (
                overlap / (len(shingles) + len(shingle_sets[j]) - overlap) >= 0.8
            )
    cluster_ids = connected_component_labels(adjacency | adjacency.T)
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def embeddings(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<double>")


@pytest.mark.parametrize(
    "likeness",
    [NearDuplicateConfig(), NearDuplicateConfig(block_texts=4)],
    ids=["whole", "cut"],
)
def test_near_duplicate_clusters_match_brute_force(spark, likeness):
    edit_chain = [prose(100, 0)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    texts = [
        *edit_chain,
        *(replace_random_words(prose(120, 1), 1 + n % 3, n) for n in range(60)),
        *(replace_random_words(prose(400, 2), 1, n) for n in range(60)),
        *(f"{prose(100, 3)} {prose(5 + n, 100 + n)}" for n in range(30)),
        *("go " * n for n in (20, 23, 60, 200)),
        *(prose(50, 200 + n) for n in range(20)),
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)).repartition(3), likeness
    )
    assert_same_rows(result_df.drop("digest"), expected_duplicate_clusters(texts))


def test_sample_document_clusters_match_brute_force(spark, sample_tables):
    texts = (
        read_table(spark, sample_tables, "documents")
        .orderBy("doc_id")
        .toArrow()["text"]
    )
    assert_same_rows(
        near_duplicates(spark, sample_tables),
        expected_duplicate_clusters(texts.to_pylist()),
    )


def test_deduplicates_edge_cases_to_one_row_per_cluster(spark):
    long_text = prose(150_000, 0)
    expected = [
        (1, None),
        (3, "?!"),
        (4, "Two words"),
        (8, "one"),
        (8, "two"),
        (None, "own"),
    ]
    expected += [
        (6, long_text),
        (9, f"{long_text[: len(long_text) // 2]} {prose(75_000, 1)}"),
    ]
    duplicates = [(2, ""), (4, "Two words"), (5, "two, WORDS"), (None, "two words")]
    duplicates += [(7, replace_random_words(long_text, 9, 0))]
    docs_df = documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("tile_vectors", [1024, 40])
def test_embedding_duplicates_have_high_recall_and_no_false_positives(
    spark, tile_vectors
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(1200, 36))
    noise = rng.normal(size=(900, 36))
    vectors = np.vstack(
        [
            centres,
            centres[:500] + 0.3 * noise[:500],
            centres[700] + np.linspace(0, 0.3, 400)[:, None] * noise[500:],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_embedding_duplicates(
        embeddings_df, VectorSearchConfig(tile_vectors=tile_vectors)
    )
    _, degrees, components = np.array(sorted(to_tuples(result_df))).T

    expected_degrees = adjacency.sum(axis=1) - 1
    assert (degrees <= expected_degrees).all()
    assert degrees[:500].sum() >= 0.97 * expected_degrees[:500].sum() > 200
    assert np.array_equal(degrees[1700:], expected_degrees[1700:])
    assert (components != connected_component_labels(adjacency)).sum() <= (
        expected_degrees - degrees
    ).sum() / 2


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    invalid_rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors)]
    similar_rows = [
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (1, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
    ]
    other_rows = [
        (3, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0]),
        (6, [3.0]),
        (None, [0.0, 1.0]),
    ]
    assert_same_rows(
        find_embedding_duplicates(
            embeddings(spark, invalid_rows + similar_rows + other_rows)
        ),
        [(vec_id, 0, vec_id) for vec_id, _ in invalid_rows]
        + [(vec_id, 3, 1) for vec_id, _ in similar_rows]
        + [(3, 0, 3), (4, 0, 4), (5, 1, 5), (6, 1, 5), (None, 0, None)],
    )


def test_embedding_duplicates_returns_one_row_per_vector(spark, sample_tables):
    result_df = embedding_duplicates(spark, sample_tables)
    assert result_df.dtypes == [
        *((name, "bigint") for name in ("vec_id", "n_links", "component_id")),
        ("kept", "boolean"),
    ]
    assert result_df.count() == read_table(spark, sample_tables, "embeddings").count()


def test_empty_tables(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert find_embedding_duplicates(embeddings(spark, [])).isEmpty()
