"""Test helpers: input builders, brute-force reference implementations and table assertions."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from kerbside.model import ClusterModel
from kerbside.schemas import ENVELOPE_SCHEMA, PICKUP_SCHEMA
from kerbside.workspace import create_local_df

TABLES = (
    "pickups",
    "pickup_lines",
    "topic_records",
    "stored_trips",
    "centers",
    "fine_centers",
)
NOON = datetime(2025, 3, 17, 12)
TWO_CENTERS = ClusterModel.of([(0, 40.0, -74.0), (1, 41.0, -74.0)])


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = f"{folder}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*" if os.path.isdir(path) else path
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float summation error."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in float_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        )
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting rows read across all jobs."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_scanned


def create_pickups_df(
    spark: SparkSession, points: Iterable, base: str | None = "Z1"
) -> DataFrame:
    return create_local_df(
        spark, [(NOON, lat, lon, base) for lat, lon in points], PICKUP_SCHEMA
    )


def make_kafka_record(
    value: str | bytes | None, offset: int, partition: int = 0, timestamp=None
) -> tuple:
    payload = value.encode() if isinstance(value, str) else value
    return (
        None,
        payload,
        "pickups",
        partition,
        offset,
        timestamp or NOON + timedelta(seconds=offset),
        0,
    )


def create_records_df(
    spark: SparkSession, values: Iterable, first_offset: int = 0
) -> DataFrame:
    rows = [
        make_kafka_record(value, offset)
        for offset, value in enumerate(values, first_offset)
    ]
    return create_local_df(spark, rows, ENVELOPE_SCHEMA).coalesce(1)


def delete_last_commit(folder: str, log: str = "commits") -> None:
    """Delete the latest checkpoint or sink log entry to simulate a crash after a batch write."""
    log_dir = Path(folder, log)
    last_batch_id = max(
        int(path.name) for path in log_dir.iterdir() if path.name.isdigit()
    )
    for path in log_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def load_valid_pickups(folder: str) -> pd.DataFrame:
    """Load valid pickups with their nearest center (``cid``) and squared distance (``cost``)."""
    pickups = pd.read_parquet(f"{folder}/pickups.parquet")
    pickups = pickups[pickups.lat.abs().le(90) & pickups.lon.abs().le(180)].reset_index(
        drop=True
    )
    centers = load_centers(folder)
    labels, cost = find_nearest_centers(
        get_coordinates(pickups), centers[["clat", "clon"]].to_numpy()
    )
    return pickups.join(centers.iloc[labels].reset_index(drop=True)).assign(cost=cost)


def load_centers(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/centers.parquet").sort_values(
        "cid", ignore_index=True
    )


def get_coordinates(df: pd.DataFrame) -> np.ndarray:
    return df[["lat", "lon"]].to_numpy()


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's nearest center index (first on ties) and squared distance by brute force."""
    distances = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_kmeans_step(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    labels, _ = find_nearest_centers(points, centers)
    clusters = [points[labels == i] for i in range(len(centers))]
    return np.array(
        [
            pts.mean(axis=0) if len(pts) else center
            for pts, center in zip(clusters, centers)
        ]
    )


def sum_squared_deviations(points: np.ndarray) -> float:
    return ((points - points.mean(axis=0)) ** 2).sum()


def assert_cluster_stats(
    stats: pd.DataFrame, points: np.ndarray, where=("clat", "clon")
) -> None:
    """Assert that each center's ``pickups`` and optional ``cost`` match its assigned ``points``."""
    labels, cost = find_nearest_centers(points, stats[list(where)].to_numpy())
    assert stats.pickups.tolist() == np.bincount(labels, minlength=len(stats)).tolist()
    if "cost" in stats:
        np.testing.assert_allclose(
            stats.cost, np.bincount(labels, cost, len(stats)), atol=1e-12
        )
