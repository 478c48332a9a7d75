"""Tests comparing skew-aware operators with naive reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from kerbside.operators.audits import find_offset_gaps
from kerbside.operators.density import find_hotspots
from kerbside.operators.proximity import count_pickups_with_neighbours, split_blocks
from kerbside.operators.quantiles import compute_exact_percentiles
from kerbside.operators.rekeying import find_superseded_trips
from kerbside.operators.skew import (
    skew_aware_join,
    repeat_rows,
    salted_join,
    salted_sort,
    get_top_n_per_group,
    with_running_aggregate,
)
from kerbside.plans.topic import OFFSET_GAPS_SQL
from kerbside.schemas import PICKUP_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.workspace import create_local_df
from tests.support import (
    NOON,
    TWO_CENTERS,
    assert_same_rows,
    collect_row_counts,
    with_scan_counter,
    create_pickups_df,
    get_query_plan,
    run_sql,
)


@pytest.fixture
def lopsided(spark):
    """Return 3000 skewed rows in seven partitions; over half have key 0 and some values are null."""
    return spark.range(0, 3000, 1, 7).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 11) AS key",
        "IF(id % 97 < 9, NULL, bigint(hash(id))) AS value",
    )


def test_top_n_matches_row_number_window_and_uses_partial_limit(lopsided):
    top_df = get_top_n_per_group(lopsided, ["key"], [desc("value"), "id"], 4)
    rank_expr = "row_number() OVER (PARTITION BY key ORDER BY value DESC, id) AS place"
    assert "Partial" in get_query_plan(top_df)
    assert collect_row_counts(top_df) == collect_row_counts(
        lopsided.selectExpr("*", rank_expr).filter("place <= 4")
    )


@pytest.mark.parametrize("aggregate", ["sum", "max"])
def test_running_aggregates_carry_across_blocks(lopsided, aggregate):
    block = expr("id div 40")
    result_df = with_running_aggregate(
        lopsided, "before", aggregate, "value", keys=["key"], order=["id"], block=block
    )
    window = (
        "PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        lopsided.selectExpr("*", f"{aggregate}(value) OVER ({window})")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, lopsided, how):
    lookup_df = spark.range(5).selectExpr("id * 2 AS key", "id AS extra")
    assert collect_row_counts(
        salted_join(lopsided, lookup_df, "key", how)
    ) == collect_row_counts(lopsided.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_skew_aware_join_matches_regular_join_and_distributes_hot_key(
    spark, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr("kerbside.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(0, 3000, 1, 7).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 11) AS key"
    )
    lookup_df = session.range(5).selectExpr("id * 2 AS key", "id AS extra")
    joined_df = skew_aware_join(skewed_df, lookup_df, "key", spread_by="id", how=how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(
            collect_row_counts(joined_df.select(spark_partition_id(), "extra")).values()
        )
        < 1500 / 4
    )


def test_salted_sort_distributes_hot_key_across_partitions(spark, lopsided):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = (
            salted_sort(lopsided, "key").select("key", spark_partition_id()).collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows == sorted(rows)
    assert max(Counter(partition for _, partition in rows).values()) < len(rows) / 4


def test_rows_are_repeated_across_chunks(spark):
    counts_df = spark.sql("SELECT explode(array(-1L, 0L, 1L, 10L, 11L, 25L)) AS times")
    expected = Counter(
        (times, i + 1) for times in (1, 10, 11, 25) for i in range(times)
    )
    assert collect_row_counts(repeat_rows(counts_df, "times", chunk=10)) == expected


@pytest.mark.parametrize("bucket_bits", [0, 6, 40])
def test_percentiles_are_exact_for_any_bucket_width(lopsided, bucket_bits):
    values_df = lopsided.dropna().selectExpr(
        "nullif(key, 0) AS key", "value % 500 AS value"
    )
    counts_df = (
        values_df.groupBy("key", "value").count().withColumnRenamed("count", "rows")
    )
    percentiles = {"lowest": 1, "median": 50, "high": 95, "top": 100}
    values_by_key = {}
    for key, value in values_df.collect():
        values_by_key.setdefault(key, []).append(value)
    assert collect_row_counts(
        compute_exact_percentiles(counts_df, "key", percentiles, bucket_bits)
    ) == Counter(
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    )


@pytest.mark.parametrize("block_offsets", [1, 7])
def test_offset_gaps_are_independent_of_block_size(
    spark, awkward_folder, block_offsets
):
    gaps_df = find_offset_gaps(Dataset(spark, awkward_folder).records(), block_offsets)
    assert_same_rows(gaps_df, run_sql(awkward_folder, OFFSET_GAPS_SQL))


@pytest.mark.parametrize("middle", [(40.5, -74.0), (0.0, 180.0), (89.996, 0.0)])
def test_neighbour_counts_match_brute_force_search(spark, middle):
    rng = np.random.default_rng(5)
    lat = middle[0] + rng.uniform(-0.004, 0.004, 1500)
    lon = middle[1] + rng.uniform(-0.004, 0.004, 1500) / math.cos(
        math.radians(middle[0])
    )
    lon, seconds = (lon + 180) % 360 - 180, rng.integers(0, 400, 1500) * 60
    rows = [
        (NOON + timedelta(seconds=int(s)), a, b, None)
        for s, a, b in zip(seconds, lat, lon)
    ]

    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    haversine = np.sin((lat_rad[:, None] - lat_rad) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat_rad), np.cos(lat_rad))
        * np.sin((lon_rad[:, None] - lon_rad) / 2) ** 2
    )
    distance_km = 2 * 6371 * np.arcsin(np.sqrt(haversine))
    is_nearby = (distance_km <= 0.1) & (abs(seconds[:, None] - seconds) <= 120)
    expected = Counter(
        (int(row[1] > 40.5), row[0].hour)
        for row, nearby_count in zip(rows, is_nearby.sum(axis=1))
        if nearby_count > 1
    )

    assert 300 < expected.total() < 1300
    for block_points in (100_000, 3):
        pickups_df, scan_counter = with_scan_counter(
            create_local_df(spark, rows, PICKUP_SCHEMA)
        )
        actual = count_pickups_with_neighbours(
            pickups_df, TWO_CENTERS, block_points=block_points
        ).collect()
        assert (
            Counter({(row.cid, row.hr): row.accompanied for row in actual}) == expected
        )
        assert scan_counter.value == len(rows)


def test_skewed_search_block_is_split(spark):
    points_df = spark.range(3000).selectExpr(
        "id AS micros", "0D AS lat", "0D AS lon", "IF(id % 3 = 0, 0, id) AS block"
    )
    probes_df, split_points_df = split_blocks(
        points_df.filter("micros < 2"), points_df, size=100
    )
    part_sizes = collect_row_counts(split_points_df.select("block", "part"))
    assert part_sizes.total() == 3000 and max(part_sizes.values()) < 150
    assert collect_row_counts(probes_df.select("block", "part")) == Counter(
        part for part in part_sizes if part[0] < 2
    )


def test_hot_key_collision_supersedes_all_but_one_trip(spark, monkeypatch):
    monkeypatch.setattr("kerbside.operators.skew.BROADCAST_BYTES", -1)
    trips_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS _id", "id AS old_id"
    )
    superseded_df = find_superseded_trips(trips_df)
    assert "_lane" in get_query_plan(superseded_df)
    assert sorted(row.old_id for row in superseded_df.collect()) == list(
        range(3, 3000, 3)
    )


def test_colocated_pickups_avoid_pairwise_comparison(spark):
    pickups_df = spark.range(1_000_000).selectExpr(
        "TIMESTAMP_NTZ '2025-03-17 12:00:00' + id * INTERVAL '0.0001' SECOND AS dt",
        "40D AS lat",
        "-74D AS lon",
    )
    assert collect_row_counts(
        count_pickups_with_neighbours(pickups_df, TWO_CENTERS)
    ) == Counter([(0, 12, 10**6, 10**6)])


def test_long_chain_of_adjacent_cells_forms_one_hotspot(spark):
    chain = [(abs(step - 60), step) for step in range(120)]
    points = [((lat + 0.5) / 500, (lon + 0.5) / 500) for lat, lon in [*chain, (90, 0)]]
    cells_df = find_hotspots(create_pickups_df(spark, points * 3 + [(0.5, 0.5)] * 2))
    assert collect_row_counts(
        cells_df.select("hotspot_lat", "hotspot_lon", "hotspot_pickups")
    ) == {
        (0, 60, 360): 120,
        (90, 0, 3): 1,
    }
