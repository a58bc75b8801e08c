"""Text quality classification by regularised quadratic discriminant analysis of surface features.

Each task reduces its labelled texts to two small moment matrices, which Spark then sums. Scoring
runs as part of the scan and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.llm.examples import labelled_texts
from echoland.llm.kernels.discriminant import Discriminant, moments
from echoland.llm.kernels.text_statistics import STATISTICS, compute_text_statistics

QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality without truncation. Texts that are null, empty or have no words score 0."""

    discriminant: Discriminant

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 200_000,
        pooling: float = 0.5,
        shrinkage: float = 0.05,
    ) -> "QualityClassifier":
        """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality).

        At most ``max_examples`` labelled ids are used. Null and conflicting labels are dropped,
        and documents are not deduplicated. If either class has no examples, every text scores
        the smoothed fraction of positive examples: 0.5 for an empty training set.
        """

        def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                statistics, classes = (
                    compute_text_statistics(batch["text"]),
                    batch["label"].to_numpy(),
                )
                total += [moments(statistics[classes == label]) for label in (0, 1)]
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

        shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)
        moment_sums = (
            labelled_texts(documents, labels, "quality", max_examples)
            .mapInArrow(sum_moments, "cell bigint, value double")
            .groupBy("cell")
            .agg(F.sum("value"))
        )
        class_moments = np.zeros(shape)
        for cell, value in moment_sums.collect():
            class_moments.flat[cell] = value
        return cls(Discriminant.fit(class_moments, pooling, shrinkage))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that a text is high quality."""
        discriminant = self.discriminant

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            statistics = compute_text_statistics(texts)
            has_words = statistics[:, STATISTICS.index("words")] > 0
            return pa.array(discriminant.probability(statistics) * has_words)

        return quality(text)

    def keep_good(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving all columns.

        A classifier that was not trained on both classes cannot separate them, so it keeps all rows.
        """
        if not self.discriminant.densities:
            return documents
        return documents.filter(self.score() >= threshold)
