"""End-to-end tests for the five pipeline stages, and for every query on an empty corpus."""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from kerbside.llm import queries
from kerbside.llm.corpus import Corpus
from kerbside.llm.tokens import ID_TYPE
from kerbside.workspace import materialize
from tests.llm.support import reference_token_ids, with_conflicting_columns


def run_stages_separately(spark, docs, folder) -> list[pd.DataFrame]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        results.append(docs.toPandas())
    return results


def test_each_stage_transforms_previous_stage_output(spark, small_folder):
    docs = pd.read_parquet(f"{small_folder}/documents.parquet")
    labelled = docs.merge(pd.read_parquet(f"{small_folder}/labels.parquet"))
    is_clean = (labelled.quality == 1) & (labelled.toxic == 0)
    original = labelled[is_clean].nlargest(1, "n_chars")[docs.columns]
    # Inject two duplicates: one exact, and one that differs only in whitespace.
    duplicates = original.assign(doc_id=9001), original.assign(
        doc_id=9002, text=original.text + " "
    )
    docs = spark.createDataFrame(pd.concat([docs, *duplicates]))
    clean, deduped, near_deduped, mixed, pieces = run_stages_separately(
        spark, docs, small_folder
    )

    assert labelled.doc_id.isin(clean.doc_id)[is_clean].all()
    assert not labelled.doc_id.isin(clean.doc_id)[labelled.quality == 0].any()
    lowercase_text = clean.text.map(lambda text: text.encode().lower())
    assert sorted(deduped.doc_id) == sorted(clean.groupby(lowercase_text).doc_id.max())
    assert {9001, 9002} <= set(deduped.doc_id)
    assert 9001 in set(near_deduped.doc_id) <= set(deduped.doc_id) - {9002}
    assert len(near_deduped) > 0.95 * len(deduped)
    assert (
        set(mixed.doc_id) <= set(near_deduped.doc_id)
        and mixed.doc_id.value_counts().max() == 2
    )
    assert mixed.n_chars.sum() == pytest.approx(
        1.5 * near_deduped.n_chars.sum(), rel=0.1
    )
    assert all(
        list(df.columns) == docs.columns for df in (clean, deduped, near_deduped, mixed)
    )
    token_counts = Counter(np.frombuffer(b"".join(pieces.ids), ID_TYPE).tolist())
    assert token_counts == Counter(
        chain(*reference_token_ids(queries.PACKING_TOKENIZER, mixed.text))
    )


def test_edge_case_rows_pass_through_all_stages(spark, odd_corpus):
    docs = with_conflicting_columns(Corpus(spark, odd_corpus).documents())
    *stage_outputs, pieces = run_stages_separately(spark, docs, odd_corpus)
    assert all(list(df.columns) == docs.columns for df in stage_outputs)
    assert (pieces.piece == 0).sum() == len(stage_outputs[-1]) > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.near_copies,
        queries.stored_tokens,
        queries.document_grades,
        queries.document_languages,
        queries.packed_sequences,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert result.columns[0] == "doc_id" and result.collect() == []
