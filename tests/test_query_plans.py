"""Tests for the physical plan properties that determine query performance at scale."""

from __future__ import annotations

import re

import pytest

from kerbside.learning.forecast import counts_by_week
from kerbside.operators.messages import enrich, validate_messages
from kerbside.operators.publishing import assign_send_positions
from kerbside.plans import (
    archive,
    demand,
    model_fit,
    table_lookups,
    table_reports,
    topic,
)
from kerbside.sources.dataset import Dataset
from tests.support import get_query_plan


@pytest.fixture
def session(spark):
    """Return a session with adaptive query execution disabled and untruncated plan metadata."""
    plan_session = spark.newSession()
    plan_session.conf.set("spark.sql.adaptive.enabled", "false")
    plan_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return plan_session


def name_of(parameter) -> str:
    return getattr(parameter, "__name__", "")


def forecast_history(spark, folder):
    dataset = Dataset(spark, folder)
    return counts_by_week(dataset.pickups(), dataset.model(), demand.FORECAST_START)


def assert_jit_compilable(df) -> None:
    """Assert that all generated methods are below the JIT compiler's bytecode size limit.

    The JVM interprets larger methods, which is about 20 times slower.
    """
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen"))
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            archive.pickups_in_bounding_box,
            "GreaterThan(lat,40.699), LessThan(lat,40.72)",
        ),
        (table_lookups.find_cluster_trips, "EqualTo(cid,9)"),
        (
            table_lookups.find_base_by_key_prefix,
            "EqualTo(base,Z004170), StringStartsWith(_id,9)",
        ),
        (
            table_lookups.scan_key_range_by_send_time,
            "GreaterThanOrEqual(_id,0_92233702952",
        ),
        (table_reports.report_stored_trips, "LessThanOrEqual(_id,1)"),
        (table_reports.report_stored_trips, "Or(IsNull(dt),LessThan(dt,"),
        (forecast_history, "LessThan(dt,2025-03-31T00:00)"),
    ],
    ids=name_of,
)
def test_filters_are_pushed_down_to_scan(session, small_folder, query, pushed):
    assert pushed in get_query_plan(query(session, small_folder))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (archive.distinct_bases, {"base"}),
        (model_fit.assign_fine_zones, {"lat", "lon"}),
        (table_reports.pivot_hour_by_cluster, {"dt", "cid"}),
        (topic.topic_offset_gaps, {"msg_partition", "msg_offset", "msg_timestamp"}),
        (topic.key_collisions, {"msg_value"}),
    ],
    ids=name_of,
)
def test_unused_columns_are_pruned(session, small_folder, query, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(query(session, small_folder))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


@pytest.mark.parametrize(
    "query",
    [
        archive.assign_nearest_center,
        archive.label_and_summarize_pickups,
        demand.leading_bases_per_cluster,
        demand.weekday_hour_profile,
        demand.hourly_surges,
        model_fit.assign_fine_zones,
        model_fit.cluster_spread,
        model_fit.weekly_cluster_drift,
    ],
    ids=name_of,
)
def test_query_scans_archive_once_and_is_jit_compilable(session, small_folder, query):
    result_df = query(session, small_folder)
    assert get_query_plan(result_df).count("pickups.parquet") == 1
    assert len(re.findall(r"least\(.*Infinity\)", get_query_plan(result_df))) == 1
    assert_jit_compilable(result_df)


@pytest.mark.parametrize("model_of", [Dataset.model, Dataset.fine_model], ids=name_of)
def test_combined_parsing_and_labelling_is_jit_compilable(
    session, small_folder, model_of
):
    dataset = Dataset(session, small_folder)
    trips_df = enrich(validate_messages(dataset.records()), model_of(dataset))
    assert "lambdafunction" not in get_query_plan(trips_df)
    assert_jit_compilable(trips_df)


def test_table_reports_share_one_full_scan(session, small_folder):
    plan = get_query_plan(table_reports.report_stored_trips(session, small_folder))
    assert plan.count("stored_trips.parquet") == 1 + plan.count("PushedFilters") == 3


def test_contiguous_lines_are_numbered_without_shuffling_line_text(
    session, small_folder
):
    plan = get_query_plan(assign_send_positions(Dataset(session, small_folder).lines()))
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchange_inputs and not any(
        "line_text" in columns for columns in exchange_inputs
    )
