"""Rule-based quality filtering by host.

Every document is checked against a few rules, and the failures are counted per host. The raw
failure rate is noisy for hosts with few documents, so each host's rate is shrunk towards the corpus
rate using a beta prior estimated from the between-host variance. Each host is classified by its
smoothed rate, and the verdict is joined back to its documents:

``blocked``
    All documents are dropped, including those that pass every rule.
``ordinary``
    Documents that fail any rule are dropped.
``trusted``
    Only documents that fail a base rule are dropped; style violations are assumed intentional.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from kerbside.llm.buffers import rebatch_by_size
from kerbside.llm.rows import ROW_KEY_TYPE, fetch_kept_documents, row_key, text_or_empty
from kerbside.operators.skew import skew_aware_join
from kerbside.workspace import materialize

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_NOT_A_WORD_CHARACTER = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 5

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Document-level limits, and the smoothed failure rate thresholds used to classify hosts.

    To be blocked, a host must also exceed the corpus failure rate by ``block_margin``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.3
    max_dup_line_share: float = 0.5
    mean_word_chars: tuple[float, float] = (2.0, 20.0)
    trust_rate: float = 0.05
    block_rate: float = 0.5
    block_margin: float = 0.1

    def base_failed(self) -> Column:
        """Flag texts that are too short or too repetitive to keep, regardless of host."""
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def style_failed(self) -> Column:
        """Flag texts with excess symbols or duplicate lines, or mean word length out of range."""
        n_words = col("n_words")
        min_mean_chars, max_mean_chars = self.mean_word_chars
        return (
            (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_dup_line_share * col("n_lines"))
            | ~col("word_chars").between(
                min_mean_chars * n_words, max_mean_chars * n_words
            )
        )


def evaluate_quality_by_host(
    docs: DataFrame, host: Column | str, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute quality metrics and flag the rows to keep. ``host`` is a column, e.g. a URL's domain.

    Returns ``doc_id``, ``row``, ``host``, these metrics, with words split on ASCII whitespace:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words`` (words covered by a word 5-gram that occurs more than once in the text);

    and ``base_failed``, ``style_failed``, ``host_failure_rate``, ``host_verdict`` and ``kept``.

    A null or empty text has no words and fails. Rows with a null host are unrelated, so they are
    excluded from host statistics and treated as ``ordinary``. Duplicate rows are each counted and
    get the same result, other columns are ignored, and empty input gives empty output.
    """
    host = col(host) if isinstance(host, str) else host
    texts = docs.select(
        row_key(docs),
        host.cast("string").alias("host"),
        text_or_empty().cast("binary").alias("text"),
    )
    metrics_schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    metrics = texts.mapInArrow(
        _compute_batch_metrics, f"row {ROW_KEY_TYPE}, host string, {metrics_schema}"
    )
    failure_flags = {
        "base_failed": rules.base_failed(),
        "style_failed": rules.style_failed(),
    }
    metrics = materialize(metrics.withColumns(failure_flags), "measures")

    verdict = coalesce("host_verdict", lit("ordinary"))
    passes_host_policy = (verdict == "trusted") | (
        (verdict == "ordinary") & ~col("style_failed")
    )
    joined = skew_aware_join(
        metrics, _classify_hosts(metrics, rules), "host", spread_by="row", how="left"
    )
    return joined.select(
        "row.doc_id",
        *metrics.columns,
        "host_failure_rate",
        verdict.alias("host_verdict"),
        (passes_host_policy & ~col("base_failed")).alias("kept"),
    )


def filter_quality_by_host(
    docs: DataFrame, host: Column | str, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality_by_host` keeps, with all their columns."""
    return fetch_kept_documents(evaluate_quality_by_host(docs, host, rules), docs)


def _classify_hosts(metrics: DataFrame, rules: QualityThresholds) -> DataFrame:
    failed = col("base_failed") | col("style_failed")
    host_counts = metrics.filter(isnotnull("host")).groupBy("host")
    host_counts = host_counts.agg(
        count("*").alias("documents"), count_if(failed).alias("failures")
    )
    host_counts = materialize(host_counts, "hosts")
    mean, strength = fit_beta_prior(host_counts)
    smoothed_rate = (col("failures") + strength * mean) / (col("documents") + strength)
    verdict = (
        when(
            smoothed_rate > max(rules.block_rate, mean + rules.block_margin), "blocked"
        )
        .when(smoothed_rate <= rules.trust_rate, "trusted")
        .otherwise("ordinary")
    )
    return host_counts.select(
        "host", smoothed_rate.alias("host_failure_rate"), verdict.alias("host_verdict")
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate a beta prior's mean and strength (alpha + beta) from ``documents, failures`` rows.

    Uses the method of moments: variance in the observed rates that sampling noise does not explain
    is attributed to the true rates. Homogeneous hosts give the maximum prior strength.
    """
    size = col("documents").cast("double")
    failures = col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = host_counts.agg(
        count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size**2),
        F.sum(failures**2 / size),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not n_hosts:
        return 0.0, max_strength
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    overdispersion = weighted_sum_sq_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    max_overdispersion = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    if min(overdispersion, max_overdispersion) <= 1e-9:
        return mean, max_strength
    return mean, min(
        max(max_overdispersion / overdispersion - 1, min_strength), max_strength
    )


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        metrics = np.array(
            [_compute_text_metrics(text) for text in batch["text"].to_pylist()],
            np.int64,
        )
        columns = {"row": batch["row"], "host": batch["host"]}
        yield pa.record_batch(
            columns | dict(zip(METRIC_COLUMNS, metrics.T, strict=True))
        )


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_A_WORD_CHARACTER)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _words_in_repeated_windows(words),
    )


def _words_in_repeated_windows(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(_WINDOW_WORDS)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64, len(ngrams))
    return np.count_nonzero(np.convolve(ngram_counts > 1, np.ones(_WINDOW_WORDS, bool)))
