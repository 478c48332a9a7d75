"""Tests for vector best-fit packing: token coverage, capacity limits and packing efficiency."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.packing import (
    POOLS_PER_TASK,
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    assign_sequences,
)
from kerbside.llm.tokens import ID_TYPE, DocumentEncoder, tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, reference_token_ids
from tests.support import get_query_plan


def assert_packed_within_capacity(pieces: pd.DataFrame, capacity: Capacity) -> None:
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (
            sequence.offset.tolist()
            == (sequence.length.cumsum() - sequence.length).tolist()
        )
        usage = sequence.length.sum(), len(sequence), (sequence.length**2).sum()
        assert all(np.less_equal(usage, capacity.limits))


@given(st.lists(st.integers(1, 14), max_size=60))
def test_best_fit_selects_bin_with_smallest_residual(lengths):
    capacity = Capacity(20, 4, 0.5, weights=(1.0, 0.3, 0.7))
    bins = []

    def compute_residual(sizes: list[int]) -> float:
        usage = (
            np.array([sum(sizes), len(sizes), sum(np.square(sizes))]) / capacity.limits
        )
        return np.dot(capacity.weights, 1 - usage) if usage.max() <= 1 else math.inf

    for length, bin_index, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        min_residual = min(
            (compute_residual([*sizes, length]) for sizes in bins), default=math.inf
        )
        if min_residual == math.inf:
            assert bin_index == len(bins)
            bins.append([])
        else:
            assert compute_residual([*bins[bin_index], length]) == pytest.approx(
                min_residual
            )
        assert offset == sum(bins[bin_index])
        bins[bin_index].append(length)


def test_best_fit_enforces_each_capacity_limit():
    assert pack_best_fit([6, 5, 4], Capacity(10))[0].tolist() == [0, 1, 0]
    assert pack_best_fit([1, 1, 1], Capacity(10, documents=2))[0].tolist() == [0, 0, 1]
    assert pack_best_fit([5, 5, 2], Capacity(10, attention=0.3))[0].tolist() == [
        0,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="fits into no sequence"):
        pack_best_fit([6], Capacity(10, attention=0.3))


def test_duplicate_doc_ids_are_distributed_across_pools(spark):
    pieces = spark.range(0, 4000, numPartitions=40).selectExpr(
        "7L doc_id", "0 piece", "5L length"
    )
    assignments = assign_sequences(pieces, Capacity(10), pools=4).toPandas()
    assert_packed_within_capacity(assignments, Capacity(10))
    assert (assignments.sequence_id % 4).value_counts().max() < 2000


def test_task_count_scales_with_pool_count(spark):
    pieces = spark.range(20_000).selectExpr("id doc_id", "0 piece", "5L length")
    pools = 20 * POOLS_PER_TASK
    packed = assign_sequences(pieces, Capacity(10), pools)
    assert get_query_plan(packed, "simple").count("Exchange") == 1
    rows = packed.selectExpr(
        f"sequence_id % {pools} pool", "spark_partition_id() task"
    ).toPandas()
    assert rows.groupby("task").pool.nunique().tolist() == [POOLS_PER_TASK] * 20


def test_edge_case_rows_round_trip_through_sequences(spark, odd_docs):
    capacity = Capacity(64, documents=3, attention=0.6)
    encoder = DocumentEncoder(spark, tokenizer_file(queries.PACKING_TOKENIZER))
    packed = pack_documents(odd_docs, encoder, capacity)
    assert_packed_within_capacity(packed.toPandas(), capacity)
    actual = []
    for row in assemble_sequences(packed).collect():
        pieces = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        actual += [
            (str(doc_id), ids.tolist()) for doc_id, ids in zip(row.doc_ids, pieces)
        ]
    expected_ids = reference_token_ids(
        queries.PACKING_TOKENIZER, (text for _, text, *_ in EDGE_CASE_ROWS)
    )
    assert sorted(actual) == sorted(
        (str(row[0]), ids[start : start + 49])
        for row, ids in zip(EDGE_CASE_ROWS, expected_ids, strict=True)
        for start in range(0, len(ids), 49)
    )


def test_corpus_packs_into_near_optimal_sequence_count(spark, medium_folder):
    docs = pd.read_parquet(f"{medium_folder}/documents.parquet").sort_values("doc_id")
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
        for doc_id, ids in zip(
            docs.doc_id, reference_token_ids(queries.PACKING_TOKENIZER, docs.text)
        )
        for start in range(0, len(ids), 2048)
        for piece in [np.array(ids[start : start + 2048], ID_TYPE)]
    ]
    pieces = queries.packed_sequences(spark, medium_folder).toPandas()
    assert sorted(pieces.iloc[:, :5].itertuples(index=False, name=None)) == expected
    assert_packed_within_capacity(pieces, queries.SEQUENCE_CAPACITY)
    assert pieces.sequence_id.nunique() <= 1.01 * math.ceil(pieces.length.sum() / 2048)
