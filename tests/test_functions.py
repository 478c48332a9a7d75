"""Tests for text parsing, timestamp, row key and distance column expressions."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from kerbside.functions import clock, geo, keys, text
from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.functions.general import null_as_false, lookup, integer_divide
from kerbside.schemas import (
    PICKUP_SCHEMA,
    STRING,
    SchemaMismatchError,
    enforce_schema,
    build_schema,
)
from kerbside.workspace import create_local_df
from tests.awkward_data import DST_GAP_TIME
from tests.support import create_pickups_df


def evaluate_column(spark, column):
    return spark.range(0, 1, 1, 1).select(column).first()[0]


def parse_fields(spark, column, values):
    df = create_local_df(
        spark, [(value,) for value in values], build_schema(field=STRING)
    )
    return dict(df.select("field", column).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_decimal_parsing_is_strict(either_mode):
    expected = {"40.75": 40.75, " -74 ": -74.0, "+.5": 0.5, "1.": 1.0, "4.07E+1": 40.7}
    invalid_values = [
        "",
        " ",
        ".",
        "1e",
        "1.5d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "4 0",
        "\t1",
        "1\n",
    ]
    expected |= dict.fromkeys([*invalid_values, "٤٠", "1_0", None])
    parse_expr = expr(text.finite_sql(text.parse_decimal_sql("field")))
    assert parse_fields(either_mode, parse_expr, expected) == expected


def test_timestamp_parsing_is_strict(either_mode):
    expected = {
        "2025-03-09 02:30:00": DST_GAP_TIME,
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
    }
    expected |= dict.fromkeys(
        [
            "2025-02-29 00:00:00",
            "2025-03-01 24:00:00",
            "2025-03-01 23:59:60",
            "0000-01-01 00:00:00",
            "2025-3-1 1:02:03",
            "2025-03-01T01:02:03",
            "2025-03-01 01:02:03Z",
            "2025-03-01 01:02:03\n",
            "2025-03-01",
            "now",
            None,
        ]
    )
    assert (
        parse_fields(either_mode, expr(text.parse_timestamp_sql("field")), expected)
        == expected
    )


@pytest.mark.parametrize(
    "time",
    [
        DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        datetime(9999, 12, 31, 23, 59),
    ],
)
def test_timestamp_arithmetic_floors_and_ignores_session_timezone(spark, time):
    literal = timestamp_ntz_literal(time)
    hour = clock.period_start(literal, clock.HOUR)
    assert evaluate_column(spark, hour) == time.replace(
        minute=0, second=0, microsecond=0
    )
    assert evaluate_column(
        spark, clock.epoch_millis(literal)
    ) == clock.datetime_to_millis(time)
    truncated = time.replace(microsecond=time.microsecond // 1000 * 1000)
    assert (
        evaluate_column(spark, clock.from_epoch_millis(clock.epoch_millis(literal)))
        == truncated
    )


def test_sliding_windows_emit_one_row_per_window(spark):
    slide = timedelta(minutes=10)
    window_starts = spark.range(1).select(
        clock.period_start(timestamp_ntz_literal(DST_GAP_TIME), 3 * slide, slide)
    )
    assert sorted(window_starts.collect()) == [
        (DST_GAP_TIME - offset * slide,) for offset in (2, 1, 0)
    ]


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_ntz_literal(datetime(2025, 3, 1, tzinfo=UTC))


@pytest.mark.parametrize("number", [0.1 + 0.2, -73.98253669425347, 1e-100, 5e22])
def test_coordinate_literals_preserve_full_precision(spark, number):
    pickups = create_pickups_df(spark, [(number, -number)])
    assert pickups.select(geo.squared_degrees_to(number, -number)).first()[0] == 0


def test_row_keys_sort_newest_first_and_round_trip_send_time(spark):
    older_key = keys.format_row_key(3, DST_GAP_TIME)
    newer_key = keys.format_row_key(3, DST_GAP_TIME + clock.MILLISECOND)
    assert newer_key < older_key
    reverse_ts = keys.reverse_timestamp(
        clock.epoch_millis(timestamp_ntz_literal(DST_GAP_TIME))
    )
    assert evaluate_column(spark, keys.row_key(lit(3), reverse_ts)) == older_key
    malformed_keys = [
        "x" + older_key,
        older_key + "0",
        older_key[:-1],
        "3_-922337029468513575",
        "",
        "fix",
    ]
    expected = {older_key: DST_GAP_TIME} | dict.fromkeys(malformed_keys)
    assert parse_fields(spark, keys.sent_at("field"), expected) == expected


def test_row_key_padding_does_not_truncate_cluster_id(spark):
    assert evaluate_column(spark, keys.row_key(lit(7), lit("r"), digits=3)) == "007_r"
    assert (
        evaluate_column(spark, keys.row_key(lit(1234), lit("r"), digits=3)) == "1234_r"
    )


def test_great_circle_distance_for_quarter_and_half_circumference(spark):
    pickups = create_pickups_df(spark, [(90.0, 0.0), (0.0, 180.0)]).withColumn(
        "zero", lit(0.0)
    )
    distances = [
        km for (km,) in pickups.select(geo.great_circle_km("zero", "zero")).collect()
    ]
    assert distances == pytest.approx([10007.543398, 20015.086796])


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert (
        evaluate_column(spark, integer_divide(lit(keys.LONG_MAX), 10))
        == keys.LONG_MAX // 10
    )


def test_missing_lookup_key_returns_null_and_null_condition_becomes_false(spark):
    missing = lookup(lit(2), {1: "one"})
    assert evaluate_column(spark, lookup(lit(1), {1: "one"})) == "one"
    assert evaluate_column(spark, missing) is None
    assert evaluate_column(spark, null_as_false(missing == "one")) is False


def test_enforce_schema_orders_columns_and_reports_all_mismatches(spark):
    pickups = create_local_df(spark, [], PICKUP_SCHEMA)
    assert (
        enforce_schema(
            pickups.selectExpr("1 AS x", *reversed(PICKUP_SCHEMA.names)), PICKUP_SCHEMA
        ).schema
        == PICKUP_SCHEMA
    )
    error_pattern = "lat: expected double, found string; base: .* no such"
    with pytest.raises(SchemaMismatchError, match=error_pattern):
        enforce_schema(
            pickups.selectExpr("dt", "string(lat) AS lat", "lon"), PICKUP_SCHEMA
        )
