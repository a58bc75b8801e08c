import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from echoland.llm.examples import is_held_out, labelled_texts
from echoland.llm.quality import QualityClassifier
from echoland.llm.queries import quality_scores, toxicity_scores, training_labels
from echoland.llm.toxicity import ToxicityClassifier
from echoland.sources.tables import read_table
from tests.llm.corpus import documents, prose, table
from tests.support.compare import assert_same_rows, to_tuples

# Synthetic words used as placeholders for insults.
INSULTS = ["grumpkin", "snarlish", "blorp", "vexwit"]
LONG_TEXT = prose(200_000, 9)
EDGE_CASE_ROWS = [
    (None, "no id"),
    (900, None),
    (901, ""),
    *[(902, "twice")] * 2,
    (903, LONG_TEXT),
]


def labels(spark, rows):
    return table(
        spark, ((*row, row[1]) for row in rows), "doc_id bigint, quality int, toxic int"
    )


def make_corrupted_text(seed: int) -> str:
    """Generate low-quality text with symbol noise, all caps or a repeated word."""
    words = prose(80, seed).split()
    return ["### ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 80][
        seed % 3
    ]


def make_toxic_text(seed: int) -> str:
    return f"{prose(60 + seed % 50, seed, 300)} {INSULTS[seed % 4]} {INSULTS[seed // 4 % 4]}"


@pytest.fixture(scope="module")
def forum(spark):
    rows = [
        (n, make_toxic_text(n // 5) if n % 5 == 0 else prose(80, n, 300))
        for n in range(400)
    ]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    return dict(rows), ToxicityClassifier.train(documents(spark, rows), labels_df)


def test_labelled_texts_drops_invalid_labels_and_caps_sample_size(spark):
    docs_df = documents(spark, [(n, None) for n in range(50)] + [(None, "x")])
    labels_df = labels(
        spark, [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 0)]
    )
    assert to_tuples(labelled_texts(docs_df, labels_df, "toxic", 10)) == [(0, "", 1)]
    labels_df = labels(spark, [(n, n % 2) for n in range(50)])
    sample = to_tuples(labelled_texts(docs_df, labels_df, "toxic", 10))
    assert len(sample) == 10
    assert_same_rows(
        labelled_texts(docs_df, labels_df.repartition(7), "toxic", 10), sample
    )


def test_training_labels_exclude_held_out_documents(spark, sample_tables):
    all_ids = {
        row.doc_id for row in read_table(spark, sample_tables, "labels").collect()
    }
    training_ids = {
        row.doc_id for row in training_labels(spark, sample_tables).collect()
    }
    assert training_ids == {
        doc_id for doc_id in all_ids if zlib.crc32(str(doc_id).encode()) % 4 != 2
    }
    assert to_tuples(documents(spark, [(None, "")]).select(is_held_out())) == [(False,)]


@pytest.mark.parametrize(
    "query, label, recall",
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.85)],
)
def test_held_out_predictions_are_accurate_and_calibrated(
    spark, large_tables, query, label, recall
):
    scores_df = query(spark, large_tables)
    assert scores_df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, large_tables, "labels"), "doc_id"
    )
    y_true, y_pred, y_score = np.array(
        to_tuples(held_out_df.select(label, "predicted", "score"))
    ).T
    assert y_pred[y_true == 1].mean() >= recall
    assert y_pred[y_true == 0].mean() <= 0.02
    assert abs(y_score.mean() - y_true.mean()) < 0.02


def test_quality_classifier_drops_corrupted_text_and_scores_edge_cases(spark):
    rows = [
        (n, make_corrupted_text(n) if n % 4 == 0 else prose(20 + n, n))
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(150)])
    classifier = QualityClassifier.train(
        documents(spark, rows + EDGE_CASE_ROWS), labels_df
    )
    filtered_df = classifier.keep_good(documents(spark, rows))
    assert filtered_df.columns == documents(spark, []).columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [row for row in rows if row[0] % 4]
    )
    scores = [
        score
        for (score,) in to_tuples(
            documents(spark, EDGE_CASE_ROWS).select(classifier.score())
        )
    ]
    assert scores[1:3] == [0, 0] and scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)


def test_toxicity_classifier_flags_toxic_text_but_not_edge_cases(spark, forum):
    texts, classifier = forum
    rows = [(n, texts[n]) for n in range(300, 400)] + EDGE_CASE_ROWS
    scores = to_tuples(documents(spark, rows).select(classifier.judge()["score"]))
    expected = [any(insult in (text or "") for insult in INSULTS) for _, text in rows]
    assert [score >= 0.3 for (score,) in scores] == expected


def test_toxicity_classifier_matches_unseen_inflections_by_stem(spark):
    # Train on a synthetic insult with many suffixes and a non-toxic word with a similar prefix.
    def make_post(n: int, word: str) -> tuple[int, str]:
        return n, f"{prose(70, n, 300)} {word}"

    rows = [
        make_post(n, f"zürk{prose(1, n)}" if n % 5 == 0 else "zürl") for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    classifier = ToxicityClassifier.train(documents(spark, rows), labels_df)
    expected = {"Zürkissimo!": True, "zürk": True, "zürlissimo": False, "zür": False}
    query_df = documents(
        spark, [make_post(300 + n, word) for n, word in enumerate(expected)]
    )
    scores = to_tuples(query_df.select(classifier.judge()["score"]))
    assert [score >= 0.3 for (score,) in scores] == list(expected.values())


def test_large_vocabulary_includes_rarest_toxic_terms(spark):
    # Synthetic insults with distinct stems. The last 100 have the fewest training examples.
    insults = np.array(
        list(map("".join, product("cjqrstvwx", repeat=4)))[:4500]
    ).reshape(45, 100)
    groups = [*insults[:-1]] * 12 + [insults[-1]] * 10
    toxic_texts = [
        " ".join([*group, prose(3, n, 300)]) for n, group in enumerate(groups)
    ]
    rows = list(
        enumerate(toxic_texts + [prose(150, n, 300) for n in range(len(toxic_texts))])
    )
    labels_df = labels(spark, [(n, int(n < len(toxic_texts))) for n, _ in rows])
    classifier = ToxicityClassifier.train(documents(spark, rows), labels_df)
    query_df = documents(spark, [(1, toxic_texts[-1]), (2, prose(100, 9999, 300))])
    scores = to_tuples(query_df.select(classifier.judge()["score"]))
    assert [score >= 0.3 for (score,) in scores] == [True, False]
    assert len(classifier.vocabulary) == insults.size


def test_evidence_matches_exact_cosine_nearest_neighbours(spark, forum):
    texts, classifier = forum
    doc_frequency = Counter(
        word for text in texts.values() for word in set(text.split())
    )
    idf = [
        1 + math.log((len(texts) + 1) / (doc_frequency[word] + 1)) for word in INSULTS
    ]

    def vectorise(text: str) -> np.ndarray:
        counts = [text.split().count(word) for word in INSULTS]
        weights = np.sqrt([*counts, len(text.split()) - sum(counts) + 1]) * [*idf, 0.25]
        return weights / np.linalg.norm(weights)

    query_df = documents(spark, [(1, texts[305])])
    evidence = query_df.select(classifier.judge()["evidence"]).first()[0]
    similarities = {n: vectorise(texts[n]) @ vectorise(texts[305]) for n in range(300)}
    assert len(classifier.vocabulary) == len(INSULTS)
    assert [row.similarity for row in evidence] == pytest.approx(
        [similarities[row.doc_id] for row in evidence]
    )
    assert evidence[-1].similarity == pytest.approx(sorted(similarities.values())[-15])
    assert evidence[0].doc_id == max(similarities, key=similarities.get)


@pytest.mark.parametrize(
    "marks, quality, toxicity", [([], 0.5, 0), ([(1, 1)], 2 / 3, 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, marks, quality, toxicity):
    docs_df = documents(spark, [(1, "one text"), (2, make_corrupted_text(0))])
    marks = labels(spark, marks)
    quality_model = QualityClassifier.train(docs_df, marks)
    toxicity_model = ToxicityClassifier.train(docs_df, marks)
    scores_df = docs_df.select(quality_model.score(), toxicity_model.judge()["score"])
    assert_same_rows(scores_df, [(quality, float(toxicity))] * 2)
    assert quality_model.keep_good(docs_df).count() == 2


def test_empty_tables(spark):
    docs_df = documents(spark, [])
    labels_df = labels(spark, [])
    quality_model = QualityClassifier.train(docs_df, labels_df)
    toxicity_model = ToxicityClassifier.train(docs_df, labels_df)
    assert docs_df.select(quality_model.score(), toxicity_model.judge()).isEmpty()
