"""Language identification with a :mod:`byte convolutional network <kerbside.llm.byte_network>`.

The network is trained on a bounded sample of labelled text. At inference time, each document's full
text is split into fixed-length windows, windows from many documents are scored in batches, and each
document gets the length-weighted mean of its window probabilities. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    substr,
)

from kerbside.functions.draws import DEFAULT_SEED, uniform
from kerbside.llm.buffers import split_spans, flatten_bytes, text_slices
from kerbside.llm.byte_network import WINDOW, ByteNetwork, train_network
from kerbside.llm.rows import text_or_empty
from kerbside.operators.skew import skew_aware_join
from kerbside.workspace import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Small enough for a batch's activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``languages`` is in class index order, and empty if untrained."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for a batch of texts."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for batch_slice in text_slices(texts) if self.languages else ():
            has_letter = pc.match_substring_regex(
                texts[batch_slice], _LETTER
            ).fill_null(False)
            probs = self._mean_probabilities(texts[batch_slice].filter(has_letter))
            indices = batch_slice.start + np.flatnonzero(has_letter)
            class_ids[indices], scores[indices] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def _mean_probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        doc_indices, _, window_offsets = split_spans(offsets, WINDOW)
        starts = window_offsets[:-1]
        lengths = np.diff(window_offsets)
        ends = offsets[doc_indices + 1]
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(doc_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = self.network.windows(data, starts[batch], ends[batch])
            np.add.at(
                totals,
                doc_indices[batch],
                self.network.probabilities(windows) * lengths[batch, None],
            )
        return totals / totals.sum(axis=1, keepdims=True)


def _valid_utf8_text() -> Column:
    """Replace invalid UTF-8 bytes in the text with U+FFFD so that it can be lowercased."""
    return make_valid_utf8(text_or_empty())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is untrained. Ties go to the language that sorts first. Duplicate rows get the same prediction,
    and existing ``lang_pred`` and ``score`` columns are replaced.
    """

    def classify(texts: pa.Array) -> pa.Array:
        return model.classify(texts)

    prediction = arrow_udf(classify, "lang_pred string, score double")(
        _valid_utf8_text()
    )
    return docs.drop("lang_pred", "score").select("*", inline(array(prediction)))


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 8000,
    excerpt_chars: int = 1024,
    widths: Sequence[int] = (2, 3, 4),
    filters: int = 16,
    steps: int = 600,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a stratified sample of at most ``max_documents`` rows.

    The sample is balanced across languages as far as their row counts allow, and each sampled text
    contributes ``excerpt_chars`` characters from a random offset. Rows with a null ``lang`` or no
    letters are ignored. Identical texts are sampled together and deduplicated. The network has
    ``filters`` filters for each kernel width in ``widths``; use more for many languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), _valid_utf8_text().alias("text")
    ).dropna()
    lang_counts = materialize(labelled.groupBy("lang").count(), "languages")
    max_offset = greatest(lit(0), length("text") - excerpt_chars)
    start = (uniform(seed + 1, "text") * (max_offset + 1)).cast("int") + 1
    excerpt = substr("text", start, lit(excerpt_chars)).alias("excerpt")
    # Approximate rank of the row in a random ordering of its language's rows.
    rank = uniform(seed, "text") * col("count")
    sample = (
        skew_aware_join(labelled, lang_counts, "lang", spread_by="text")
        .filter(
            (rank < _estimate_language_quota(lang_counts, max_documents))
            & col("text").rlike(_LETTER)
        )
        .select(rank.alias("place"), "lang", excerpt)
        .distinct()
        .orderBy("place", "lang")
        .limit(max_documents)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(pc.utf8_lower(sample["excerpt"].combine_chunks()))
    network = train_network(
        data, offsets, labels, widths=widths, filters=filters, steps=steps, seed=seed
    )
    return LanguageModel(tuple(languages), network)


def _estimate_language_quota(lang_counts: DataFrame, sample_size: int) -> float:
    """Estimate the rows needed per language to fill the sample, with a 25% margin.

    Pre-filtering by this quota keeps the input to the final sampling step close to the sample size.
    """
    target = 1.25 * sample_size + 100
    quotas = np.geomspace(1, target, 64).tolist()
    totals = lang_counts.agg(
        *(F.sum(least("count", lit(quota))) for quota in quotas)
    ).first()
    return next(
        (quota for quota, total in zip(quotas, totals) if (total or 0) >= target),
        target,
    )
