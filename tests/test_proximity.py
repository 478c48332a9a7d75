"""Tests for proximity search: shuffle volume and correctness across partition boundaries."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from kerbside.operators.proximity import count_pickups_with_neighbours
from kerbside.schemas import PICKUP_SCHEMA
from kerbside.workspace import create_local_df
from tests.support import NOON, TWO_CENTERS, collect_row_counts, get_query_plan


def generate_random_pickups(
    count: int, center: tuple[float, float], spread_degrees: float, minutes: int
) -> list[tuple]:
    """Generate random synthetic pickups around `center`, within `minutes` after noon."""
    rng = np.random.default_rng(count)
    north_offsets, east_offsets = rng.uniform(
        -spread_degrees, spread_degrees, (2, count)
    )
    lats = center[0] + north_offsets
    lons = center[1] + east_offsets / math.cos(math.radians(center[0]))
    seconds = rng.integers(0, minutes * 6, count) * 10
    timestamps = (NOON + timedelta(seconds=offset) for offset in seconds.tolist())
    return [
        (dt, lat, (lon + 180) % 360 - 180, None)
        for dt, lat, lon in zip(timestamps, lats, lons)
    ]


def brute_force_proximity_counts(rows: list[tuple]) -> Counter:
    seconds = np.array([(row[0] - NOON).total_seconds() for row in rows])
    lat_rad, lon_rad = np.radians([row[1:3] for row in rows]).T
    haversine = np.sin((lat_rad[:, None] - lat_rad) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat_rad), np.cos(lat_rad))
        * np.sin((lon_rad[:, None] - lon_rad) / 2) ** 2
    )
    distance_km = 2 * 6371 * np.arcsin(np.sqrt(haversine))
    in_range = (distance_km <= 0.1) & (abs(seconds[:, None] - seconds) <= 120)
    keys = [(int(row[1] > 40.5), row[0].hour) for row in rows]
    with_neighbours = Counter(
        key for key, match_count in zip(keys, in_range.sum(axis=1)) if match_count > 1
    )
    return Counter(
        (*key, count, with_neighbours[key]) for key, count in Counter(keys).items()
    )


def count_shuffled_rows(df) -> int:
    """Execute `df` and return the total shuffle records written. Requires AQE to be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize("count", [5000, 50_000])
def test_shuffle_volume_stays_close_to_input_row_count(spark, monkeypatch, count):
    monkeypatch.setattr("kerbside.operators.proximity.materialize", lambda df, _: df)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    pickups = create_local_df(
        session, generate_random_pickups(count, (40.5, -74.0), 0.05, 600), PICKUP_SCHEMA
    )
    assert (
        count
        <= count_shuffled_rows(count_pickups_with_neighbours(pickups, TWO_CENTERS))
        < 1.5 * count
    )


@pytest.mark.parametrize("middle", [(40.5, -74.0), (0.0, 180.0), (89.995, 0.0)])
def test_neighbours_are_found_across_dense_and_sparse_partitions(spark, middle):
    rows = generate_random_pickups(1500, middle, 0.004, 900) + generate_random_pickups(
        1200, middle, 0.005, 70
    )
    rows += rows[::40] + rows[:1] * 300
    result_df = count_pickups_with_neighbours(
        create_local_df(spark, rows, PICKUP_SCHEMA), TWO_CENTERS, block_points=40
    )
    assert "FlatMapGroupsInArrow" in get_query_plan(
        result_df
    ) and "LeftSemi" in get_query_plan(result_df)
    assert collect_row_counts(result_df) == brute_force_proximity_counts(rows)


@pytest.mark.parametrize("block_points", [100_000, 5])
def test_two_minute_threshold_is_inclusive_and_exact_at_any_start_time(
    spark, block_points
):
    starts = [NOON + timedelta(minutes=5 * step) for step in range(200)]
    gaps = {40.0: timedelta(seconds=120), 41.0: timedelta(seconds=120, microseconds=1)}
    rows = [
        (dt, lat, -74.0, None)
        for start in starts
        for lat in gaps
        for dt in (start, start + gaps[lat])
    ]
    pickups = create_local_df(spark, rows, PICKUP_SCHEMA)
    result_df = count_pickups_with_neighbours(
        pickups, TWO_CENTERS, block_points=block_points
    )
    assert set(
        collect_row_counts(result_df.groupBy("cid").sum("pickups", "accompanied"))
    ) == {
        (0, 400, 400),
        (1, 400, 0),
    }


def test_in_memory_hotspot_search_avoids_pairwise_comparison(spark):
    hotspot_df = spark.range(400_000).selectExpr(
        "TIMESTAMP_NTZ '2025-03-17 12:00:00' AS dt",
        "40D + id % 2 * 0.001D AS lat",
        "-74D AS lon",
    )
    nearby_rows = [(NOON, lat, -74.0, None) for lat in (39.9992, 40.002)]
    pickups = hotspot_df.union(
        create_local_df(spark, nearby_rows, PICKUP_SCHEMA).drop("base")
    )
    assert collect_row_counts(
        count_pickups_with_neighbours(pickups, TWO_CENTERS)
    ) == Counter([(0, 12, 400_002, 400_001)])
