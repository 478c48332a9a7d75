"""A quality classifier: ordinal cumulative-link regression on graded ratings.

A single weight vector over :mod:`hashed text features <kerbside.llm.hashed_text>` scores each
text, and ordered thresholds map the score to a probability distribution over the grades::

    P(grade is above the k-th lowest) = logistic(score - threshold[k])

The model is fitted on a bounded sample of the rated documents and then applied to the full text
of every document, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    sqrt,
    tanh,
)

from kerbside.functions.draws import DEFAULT_SEED, uniform
from kerbside.llm.buffers import rebatch_by_size
from kerbside.llm.descent import optimize_with_adam
from kerbside.llm.hashed_text import hashed_features
from kerbside.llm.rows import text_or_empty
from kerbside.workspace import materialize

# Down-weights rare features: among millions, many that occur in at most this many documents
# correlate with a grade by chance.
_FEW_DOCUMENTS = 8


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, thresholds between adjacent grades, and weights for sorted ``keys``."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    keys: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the weighted sum of a text's features."""
        keys = np.append(self.keys, 1 << 32)
        weights = np.append(self.weights, 0.0)

        def score_text(text: bytes) -> float:
            text_keys, values = hashed_features(text)
            indices = np.searchsorted(keys, text_keys)
            return (weights[indices] * (keys[indices] == text_keys)) @ values

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [score_text(text.as_py() or b"") for text in texts], pa.float64()
            )

        # Mark the expensive UDF nondeterministic so Spark does not inline it into every filter.
        return arrow_udf(score_batch, "double").asNondeterministic()(
            text.cast("binary")
        )

    def tail_probability(self, score: Column, grade: float) -> Column:
        """Return the probability of ``grade`` or higher, or 1 if fitted without ratings."""
        grades_below = sum(model_grade < grade for model_grade in self.grades)
        if grades_below in (0, len(self.grades)):
            return lit(float(grades_below == 0))
        return (1 + tanh((score - self.thresholds[grades_below - 1]) / 2)) / 2

    def expected_grade(self, score: Column) -> Column:
        """Return the mean of the grade distribution, or null if fitted without ratings."""
        expected = lit(min(self.grades, default=None)).cast("double")
        for lower, grade in zip(self.grades, self.grades[1:]):
            expected += (grade - lower) * self.tail_probability(score, grade)
        return expected


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` to every row.

    A document is kept if its probability of ``min_grade`` or higher is at least
    ``min_probability``. Results depend only on the text, with null treated as empty, so duplicate
    rows get the same result. Existing columns with these names are overwritten.
    """
    score = col("score")
    tail_probability = model.tail_probability(score, min_grade)
    return docs.withColumn("score", model.score(text_or_empty())).withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": tail_probability,
            "kept": tail_probability >= min_probability,
        }
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`grade_documents` keeps, with the input columns unchanged."""
    tail_probability = model.tail_probability(model.score(text_or_empty()), min_grade)
    return docs.filter(tail_probability >= min_probability)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_documents: int = 10_000,
    max_features: int = 512,
    penalty: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model to a uniform sample of at most ``max_documents`` rated documents.

    ``ratings`` has ``doc_id`` and a low-cardinality numeric ``grade``. Ratings with a null in
    either column are ignored, a document with multiple ratings gets its lowest grade, and
    documents are deduplicated by id. The ``max_features`` features most correlated with the grades
    are fitted with an L1 ``penalty``, measured in documents (the loss is summed, not averaged).
    Only the selected features of the sample are collected to the driver.
    """
    sample = _sample_rated_documents(
        docs.select("doc_id", "text"), ratings, max_documents, seed
    )
    schema = "doc_id bigint, grade double, key array<bigint>, value array<float>"
    sample = materialize(sample.mapInArrow(_with_features, schema), "rated-sample")
    labels = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    grades, level, counts = np.unique(
        labels["grade"], return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return QualityModel(
            tuple(grades.tolist()), (), np.empty(0, np.int64), np.empty(0)
        )

    features = sample.select("doc_id", "grade", inline(arrays_zip("key", "value")))
    keys = _select_top_features(
        features, dict(zip(grades.tolist(), counts.tolist())), max_features
    )
    selected = features.filter(f"key IN ({', '.join(map(str, keys))})").toArrow()
    indices = np.searchsorted(labels["doc_id"], selected["doc_id"]), np.searchsorted(
        keys, selected["key"]
    )
    matrix = np.zeros((len(labels), len(keys)), np.float32)
    np.add.at(matrix, indices, selected["value"].to_numpy())
    weights, thresholds = _fit_cumulative_link(matrix, level, penalty)
    return QualityModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), keys, weights
    )


def _sample_rated_documents(
    docs: DataFrame, ratings: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample ``doc_id``, ``grade`` and ``text``, one row per id, shuffling only sampled texts."""
    doc_grades = (
        ratings.filter(isnotnull("grade"))
        .groupBy("doc_id")
        .agg(F.min(col("grade").cast("double")).alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("luck", uniform(seed, "doc_id"))
    )
    doc_grades = materialize(doc_grades, "ratings")
    # Pre-filter so that the combined output of all tasks is not much larger than the sample.
    candidates = doc_grades.filter(col("luck") * doc_grades.count() < 2 * size + 100)
    sampled = candidates.orderBy("luck", "doc_id").limit(size)
    return (
        docs.join(broadcast(sampled), "doc_id")
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"), "grade")
        .agg(F.max(text_or_empty()).cast("binary").alias("text"))
    )


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        keys, values = zip(*map(hashed_features, batch["text"].to_pylist()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "grade": batch["grade"],
                "key": keys,
                "value": values,
            }
        )


def _select_top_features(
    features: DataFrame, grade_counts: dict[float, int], max_features: int
) -> np.ndarray:
    """Return the sorted keys of the features most correlated with any one grade."""
    value = col("value").cast("double")
    n_docs = sum(grade_counts.values())

    def scaled_covariance(grade: float, proportion: float) -> Column:
        centered_indicator = (col("grade") == grade).cast("double") - proportion
        return F.abs(F.sum(value * centered_indicator)) / math.sqrt(
            proportion * (1 - proportion)
        )

    max_covariance = greatest(
        *(
            scaled_covariance(grade, count / n_docs)
            for grade, count in grade_counts.items()
        )
    )
    sum_of_squares = greatest(F.sum(value**2) - F.sum(value) ** 2 / n_docs, lit(1e-6))
    support_weight = F.count("*") / (F.count("*") + _FEW_DOCUMENTS)
    # Round so that floating-point summation order does not affect tie-breaking.
    relevance = F.round(
        max_covariance * sqrt(support_weight / sum_of_squares), 6
    ).alias("relevance")
    ranked = features.groupBy("key").agg(relevance).orderBy(desc("relevance"), "key")
    return np.sort([row.key for row in ranked.take(max_features)])


def _fit_cumulative_link(
    matrix: np.ndarray, level: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the penalized likelihood.

    The thresholds are parameterized as the first threshold and the logarithms of the gaps between
    them, which keeps them ordered.
    """
    weights = np.zeros(matrix.shape[1], matrix.dtype)
    first_threshold = np.zeros(1)
    log_gaps = np.zeros(level.max() - 1)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(first_threshold, np.exp(log_gaps)))

    def compute_gradients() -> list[np.ndarray]:
        bounds = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        lower = bounds[level]
        upper = bounds[level + 1]
        score = matrix @ weights
        # P(level) = logistic(score - lower) * logistic(upper - score) * (1 - exp(lower - upper))
        p_below = _logistic(lower - score)
        p_above = _logistic(score - upper)
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        bound_grads = np.bincount(level, p_below + gap_term, len(bounds))
        bound_grads -= np.bincount(level + 1, p_above + gap_term, len(bounds))
        grad_suffix_sums = np.cumsum(bound_grads[-2:0:-1])[::-1]
        return [
            (p_above - p_below).astype(matrix.dtype) @ matrix
            + penalty * np.sign(weights),
            grad_suffix_sums[:1],
            grad_suffix_sums[1:] * np.exp(log_gaps),
        ]

    optimize_with_adam(
        [weights, first_threshold, log_gaps], compute_gradients, steps=600, rate=0.2
    )
    return weights, compute_thresholds()


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
