"""Tests for the ordinal quality classifier, including evaluation on held-out ratings."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbside.llm import queries
from kerbside.llm.corpus import CLEAN, JUNK, TOXIC, Corpus
from kerbside.llm.quality_model import (
    fit_quality_model,
    grade_documents,
    select_documents,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_query_plan


def create_ratings_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, grade int")


def test_filters_junk_and_toxic_documents_from_held_out_set(spark, large_folder):
    corpus = Corpus(spark, large_folder)
    is_held_out = col("doc_id") % 3 == 0
    model = fit_quality_model(corpus.documents(), corpus.ratings().where(~is_held_out))
    held_out_df = corpus.documents().join(corpus.ratings().where(is_held_out), "doc_id")
    by_grade = (
        grade_documents(held_out_df, model, CLEAN)
        .drop("text")
        .toPandas()
        .groupby("grade")
    )
    keep_rate = by_grade.kept.mean()
    mean_prediction = by_grade.expected_grade.mean()
    assert keep_rate[JUNK] < 0.01 and keep_rate[TOXIC] < 0.1 and keep_rate[CLEAN] > 0.99
    np.testing.assert_allclose(mean_prediction, [JUNK, TOXIC, CLEAN], atol=0.15)
    assert list(model.thresholds) == sorted(model.thresholds)


def test_fit_recovers_known_cumulative_link_model(spark):
    """Grades are sampled from a model in which one word adds 2 to the score."""
    rng = random.Random(1)
    thresholds = np.array([-1, 0.5, 2.5])
    grades = (1, 2, 3, 5)
    rows = [(i, "good" if i % 2 else "poor") for i in range(8000)]
    tail_probs = {i: 1 / (1 + np.exp(thresholds - 2 * i)) for i in (0, 1)}
    ratings = ((i, grades[(rng.random() < tail_probs[i % 2]).sum()]) for i, _ in rows)
    model = fit_quality_model(documents(spark, rows), create_ratings_df(spark, ratings))
    assert model.grades == grades
    for row in grade_documents(
        documents(spark, rows[:2]), model, min_grade=3
    ).collect():
        assert row.tail_probability == pytest.approx(
            tail_probs[row.doc_id][1], abs=0.03
        )
        assert row.expected_grade == pytest.approx(
            1 + tail_probs[row.doc_id] @ [1, 1, 2], abs=0.08
        )
        assert row.kept == (row.text == "good")


def test_detects_predictive_word_at_end_of_long_text(spark):
    rows = [(i, generate_text(i, 20 + i) + " spam" * (i % 2)) for i in range(300)]
    ratings = create_ratings_df(spark, ((i, 1 - i % 2) for i, _ in rows))
    docs = documents(spark, rows)
    model = fit_quality_model(docs, ratings, max_documents=100)
    single_partition_model = fit_quality_model(
        docs.coalesce(1), ratings, max_documents=100
    )
    np.testing.assert_array_equal(model.weights, single_partition_model.weights)
    long_docs = documents(
        spark, [(1, generate_text(1, 30_000)), (2, generate_text(1, 30_000) + " spam")]
    )
    selected_df = select_documents(long_docs, model, min_grade=1)
    assert get_query_plan(selected_df, "simple").count("ArrowEvalPython") == 1
    assert [row.doc_id for row in selected_df.collect()] == [1]


@pytest.mark.parametrize(
    ("pairs", "expected", "kept"),
    [
        ([], None, True),
        ([(4, None), (None, 0), (99, 0), (5, 2)], 2, True),
        ([(5, 2), (5, 0)], 0, False),
    ],
)
def test_degenerate_models_handle_edge_case_rows(
    spark, odd_docs, pairs, expected, kept
):
    model = fit_quality_model(odd_docs, create_ratings_df(spark, pairs))
    graded = grade_documents(odd_docs, model, min_grade=2).select(
        "expected_grade", "kept"
    )
    assert graded.collect() == [(expected, kept)] * len(EDGE_CASE_ROWS)
    assert select_documents(odd_docs, model, min_grade=2).columns == odd_docs.columns


def test_document_grades_query_grades_all_edge_case_rows(spark, odd_corpus):
    graded = queries.document_grades(spark, odd_corpus).toPandas()
    assert (
        len(graded) == len(EDGE_CASE_ROWS)
        and graded.tail_probability.between(0, 1).all()
    )
    assert graded[graded.doc_id.isin([1, 2])].score.nunique() == 1
    assert graded[graded.doc_id == 5].kept.tolist() == [True, True]
    assert not graded[graded.doc_id == -9].kept.item()
