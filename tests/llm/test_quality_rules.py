"""Tests for document metrics, beta prior fitting and verdicts for synthetic hosts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, parse_url

from kerbside.llm import queries
from kerbside.llm.quality_rules import (
    METRIC_COLUMNS,
    filter_quality_by_host,
    fit_beta_prior,
    evaluate_quality_by_host,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    generate_text,
)


def test_computes_metrics_for_short_text(spark):
    text = "a b c d é\n \n \na b c d é\na b c d é \n#1 <x>\u00a0y"
    row = evaluate_quality_by_host(documents(spark, [(1, text)]), "source").first()
    assert [row[name] for name in METRIC_COLUMNS] == [17, 22, 3, 4, 1, 15]
    assert row.base_failed and not row.kept


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 5000)

    def fit_prior(rates):
        host_counts = pd.DataFrame(
            {"documents": sizes, "failures": rng.binomial(sizes, rates)}
        )
        return fit_beta_prior(spark.createDataFrame(host_counts))

    assert fit_prior(rng.beta(2, 8, len(sizes))) == pytest.approx((0.2, 10), rel=0.1)
    assert fit_prior(0.2)[1] > 300


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_host_verdict_determines_which_documents_are_kept(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("kerbside.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    texts = {
        "clean": generate_text(1, 30),
        "short": "too short",
        "symbols": generate_text(2, 30) + "#" * 20,
    }
    hosts = {
        "farm": {"short": 90, "clean": 10},
        "unlucky": {"short": 1, "symbols": 1, "clean": 1},
        "journal": {"clean": 900, "symbols": 2, "short": 1},
        None: {"short": 50, "symbols": 1, "clean": 1},
    } | {f"blog{i}": {"clean": 40, "short": 4} for i in range(60)}
    rows = [
        (0, texts[kind], kind, host and f"https://{host}.example/{i}")
        for host, kind_counts in hosts.items()
        for i, kind in enumerate(Counter(kind_counts).elements())
    ]
    domain = parse_url("source", lit("HOST"))
    evaluated = (
        evaluate_quality_by_host(documents(spark, rows), domain)
        .fillna("nowhere")
        .toPandas()
    )
    kept_counts = evaluated.groupby(["host", "host_verdict"]).kept.sum()
    assert kept_counts["farm.example", "blocked"] == 0
    assert (
        kept_counts["unlucky.example", "ordinary"]
        == kept_counts["nowhere", "ordinary"]
        == 1
    )
    assert kept_counts["journal.example", "trusted"] == 902
    assert kept_counts["blog7.example", "ordinary"] == 40 and len(evaluated) == len(
        rows
    )


def test_filter_keeps_valid_edge_case_rows_and_all_columns(odd_docs):
    filtered_df = filter_quality_by_host(odd_docs, lit("one host"))
    assert filtered_df.columns == odd_docs.columns
    valid_rows = EDGE_CASE_ROWS[3:10] + EDGE_CASE_ROWS[11:]
    assert Counter(tuple(row[:4]) for row in filtered_df.collect()) == Counter(
        valid_rows
    )


@pytest.mark.parametrize(
    "folder", ["medium_folder", "odd_corpus", "empty_corpus"], indirect=True
)
def test_metrics_match_reference_sql(spark, folder):
    result = queries.host_rule_verdicts(spark, folder)
    assert_matches_sql(result, folder, queries.TEXT_MEASURES_SQL)
    assert result.where("base_failed AND kept").isEmpty()
