"""Toxicity classification by k-nearest neighbours, using exact TF-IDF cosine similarity.

With a full vocabulary, the nearest neighbours are texts on the same topic, since insults are a
small part of even a toxic text. The features are therefore the words and stems associated with
toxic labels (Yang and Pedersen, 1997), plus one catch-all term for the rest. Stems also match
inflections unseen in training. Document frequencies come from the whole corpus.

Every significant term is kept. The index is sparse, so its size is bounded by the examples alone.
It is shipped with the tasks; the corpus is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.llm.examples import labelled_texts
from echoland.llm.kernels.arrays import to_list_array, mix64, lengths_to_segment_ids
from echoland.llm.kernels.neighbours import Vectors
from echoland.llm.kernels.stems import STEM_MASKS, HeadedWords, disjoint_terms
from echoland.llm.kernels.votes import (
    Jury,
    apply_platt_scaling,
    fit_platt_scaling,
    count_terms,
    tf_idf,
)
from echoland.llm.kernels.words import iter_text_batches
from echoland.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.3

# Critical value of the G statistic at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83

# Weight of the catch-all term, relative to 1 for a word that occurs in every document.
_OTHER_WORDS_WEIGHT = 0.25

_CALIBRATION_FOLDS = 5
_QUERIES_PER_BATCH = 512
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: bigint, similarity: double, toxic: double>>"


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores toxicity without truncation. Null or empty text counts as having no vocabulary terms."""

    vocabulary: np.ndarray
    idf: np.ndarray
    jury: Jury
    curve: np.ndarray | None

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        num_neighbours: int = 15,
        max_examples: int = 50_000,
    ) -> "ToxicityClassifier":
        """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

        At most ``max_examples`` examples are used. Null and conflicting labels are dropped, and
        duplicate texts count once. Scores are calibrated on a held-out fifth of the examples, with
        terms and neighbours taken from the rest. If the held-out set is missing a class, the score
        is the uncalibrated vote share, which is 0 for an empty training set.
        """
        examples = materialize(
            labelled_texts(documents, labels, "toxic", max_examples)
            .groupBy("text", "label")
            .agg(F.min("doc_id").cast("bigint").alias("doc_id")),
            "examples",
        ).withColumn(
            "calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0
        )
        word_counts = materialize(_word_counts(examples), "words")
        vocabularies = {
            "rehearsal": _select_toxic_terms(word_counts.filter(~F.col("calibrates"))),
            "final": _select_toxic_terms(word_counts),
        }
        idfs = dict(
            zip(vocabularies, _compute_idf(documents, [*vocabularies.values()]))
        )

        count_columns = {
            name: _term_counts(vocabulary) for name, vocabulary in vocabularies.items()
        }
        features = examples.withColumns(count_columns).drop("text")
        # Limit again, since duplicate ids with different texts can yield more examples than ids.
        table = (
            features.orderBy(F.xxhash64("doc_id", "final"))
            .limit(max_examples)
            .toArrow()
        )
        table = table.sort_by("doc_id")
        doc_ids, toxic_labels, is_calibration = (
            table[name].to_numpy() for name in ("doc_id", "label", "calibrates")
        )
        vectors = {
            name: tf_idf(_as_vectors(table[name]), idf) for name, idf in idfs.items()
        }

        def build_knn(name: str, indices: np.ndarray) -> Jury:
            training_data = (
                vectors[name].take(indices),
                doc_ids[indices],
                toxic_labels[indices],
            )
            return Jury.of(*training_data, len(idfs[name]), num_neighbours)

        calibration_knn = build_knn("rehearsal", np.flatnonzero(~is_calibration))
        calibration_indices = np.flatnonzero(is_calibration)
        batches = np.array_split(
            calibration_indices, len(calibration_indices) // _QUERIES_PER_BATCH + 1
        )
        vote_shares = [
            calibration_knn.vote(vectors["rehearsal"].take(batch))[0]
            for batch in batches
        ]
        platt_params = fit_platt_scaling(
            np.concatenate(vote_shares), toxic_labels[calibration_indices]
        )
        knn = build_knn("final", np.arange(len(toxic_labels)))
        return cls(vocabularies["final"], idfs["final"], knn, platt_params)

    def judge(self, text: Column | str = "text") -> Column:
        """Return a struct of score (the probability that a text is toxic) and evidence.

        The evidence lists the neighbours, nearest first, with doc_id, similarity and label.
        Examples with identical vectors are listed once, with their lowest id and mean label.
        """
        vocabulary = self.vocabulary
        idf = self.idf
        knn = self.jury
        platt_params = self.curve

        def predict_batch(texts: pa.Array) -> pa.Array:
            vote_shares, neighbours = knn.vote(
                tf_idf(count_terms(HeadedWords.of(texts), vocabulary), idf)
            )
            fields = apply_platt_scaling(vote_shares, platt_params), knn.evidence(
                neighbours, len(texts)
            )
            return pa.StructArray.from_arrays(fields, ["score", "evidence"])

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(map(predict_batch, iter_text_batches(texts)))

        return toxicity(text)


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples containing each word, with the min and max toxic doc_id."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        hashes, prefixes, words_per_text = HeadedWords.of(texts)
        text_indices = lengths_to_segment_ids(words_per_text)
        keys = hashes.view(np.uint64) + mix64(text_indices.astype(np.uint64))
        first_indices = np.sort(np.unique(keys, return_index=True)[1])
        words = pa.StructArray.from_arrays(
            [hashes[first_indices], prefixes[first_indices]], ["word", "head"]
        )
        return to_list_array(
            words, np.bincount(text_indices[first_indices], minlength=len(texts))
        )

    @F.arrow_udf("array<struct<word: bigint, head: bigint>>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(extract_distinct_words, iter_text_batches(texts)))

    toxic_id = F.when(F.col("label") == 1, F.col("doc_id"))
    return (
        examples.select(
            "doc_id", "label", "calibrates", F.inline(distinct_words("text"))
        )
        .groupBy("word", "head", "calibrates")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - F.col("label")).alias("clean"),
            F.min(toxic_id).alias("first"),
            F.max(toxic_id).alias("last"),
        )
    )


def _select_toxic_terms(word_counts: DataFrame) -> np.ndarray:
    """Select all disjoint words and stems significantly associated with toxicity, strongest first.

    A stem counts once per distinct matching word in an example. A term must occur in at least two
    toxic examples.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    totals = word_counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not all(totals):
        return np.zeros(0, np.int64)
    word_forms = [
        *(F.col("head").bitwiseAND(mask) for mask in STEM_MASKS.tolist()),
        F.col("word"),
    ]
    terms = (
        word_counts.select(
            "*", F.posexplode(F.array(*word_forms)).alias("depth", "term")
        )
        .groupBy("depth", "term")
        .agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean")),
            *(F.min(name).alias(name) for name in ("word", "head")),
            (F.min("first") < F.max("last")).alias("recurs"),
        )
    )
    g_statistic = 2 * sum(
        F.coalesce(
            observed * F.log(observed / (toxic + clean) * (sum(totals) / total)),
            F.lit(0),
        )
        for observed, total in zip((toxic, clean), totals)
    )
    indicates_toxicity = (toxic > clean) & (toxic / totals[0] > clean / totals[1])
    ranked_terms = (
        terms.filter(
            F.col("recurs")
            & indicates_toxicity
            & (g_statistic >= _CHI_SQUARED_THRESHOLD)
        )
        .orderBy(g_statistic.desc(), F.desc("depth"), "term")
        .select(F.slice(F.array(*word_forms), 1, F.col("depth") + 1))
    )
    return disjoint_terms(prefix_chain for (prefix_chain,) in ranked_terms.collect())


def _compute_idf(
    documents: DataFrame, vocabularies: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute the smoothed IDF of each vocabulary's terms in one scan of the whole corpus."""
    end_offsets = np.cumsum([len(vocabulary) + 1 for vocabulary in vocabularies])

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(end_offsets[-1], np.int64)
        for batch in batches:
            for words in map(HeadedWords.of, iter_text_batches(batch["text"])):
                for vocabulary, counts in zip(
                    vocabularies, np.split(total, end_offsets)
                ):
                    counts += np.bincount(
                        count_terms(words, vocabulary).terms, minlength=len(counts)
                    )
        yield pa.record_batch({"term": np.arange(len(total)), "documents": total})

    def to_idf_weights(frequencies: np.ndarray) -> np.ndarray:
        # The last term occurs in every document, so its frequency is the document count.
        idf = 1 + np.log((frequencies[-1] + 1) / (frequencies[:-1] + 1))
        return np.append(idf, _OTHER_WORDS_WEIGHT)

    frequency_sums = (
        documents.select("text")
        .mapInArrow(count_document_frequencies, "term bigint, documents bigint")
        .groupBy("term")
        .agg(F.sum("documents"))
    )
    frequencies = np.zeros(end_offsets[-1])
    for term, frequency in frequency_sums.collect():
        frequencies[term] = frequency
    return list(map(to_idf_weights, np.split(frequencies, end_offsets[:-1])))


def _as_vectors(term_counts: pa.ChunkedArray) -> Vectors:
    terms, counts = term_counts.combine_chunks().flatten()
    arrays = terms.value_lengths(), terms.flatten(), counts.flatten()
    return Vectors(*(values.to_numpy() for values in arrays))


def _term_counts(vocabulary: np.ndarray) -> Column:
    def count_batch_terms(texts: pa.Array) -> pa.Array:
        lengths, *flat_arrays = count_terms(HeadedWords.of(texts), vocabulary)
        list_arrays = [to_list_array(values, lengths) for values in flat_arrays]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])

    @F.arrow_udf("terms array<bigint>, counts array<bigint>")
    def term_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(count_batch_terms, iter_text_batches(texts)))

    return term_counts("text")
