"""Tests for the message parser. All messages, including the corrupted ones, are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from kerbside.operators.messages import (
    decode_messages,
    validate_messages,
    parse_messages,
    register_parser,
)
from kerbside.schemas import MESSAGE_SCHEMA
from kerbside.sources.dataset import Dataset
from tests.support import NOON, collect_row_counts, get_query_plan, create_records_df

REJECTION_REASONS = {
    None: "empty",
    b"": "empty",
    b"\xff": "encoding",
    b"x,40.7,-74,\xed\xa0\x80,1": "encoding",
    b" ": "fields",
    b"x,40.7,-74,Z1": "fields",
    b"x,NaN,-74,Z1,,1": "fields",
    b"x,NaN,999,Z1,1": "number",
    b"x,40.7,1e999,Z1,1": "number",
    b'x,"40.7",-74,Z1,1': "number",
    b"x,90.1,-74,Z1,1": "range",
    b"x,40.7,-180.1,Z1,1": "range",
    b",-90,180,, ": None,
}


def test_rejection_reason_is_first_failed_check(spark):
    validated_df = validate_messages(
        create_records_df(spark, REJECTION_REASONS)
    ).orderBy("msg_offset")
    assert [row.reason for row in validated_df.collect()] == list(
        REJECTION_REASONS.values()
    )


def test_quotes_are_literal_and_extra_fields_are_ignored(spark):
    records = create_records_df(
        spark, ['2025-03-17 12:00:00, 4.07e1 ,-74,"Z1, yard",922,more']
    )
    parsed_df = parse_messages(records).select(*MESSAGE_SCHEMA.names)
    assert tuple(parsed_df.first()) == (NOON, 40.7, -74.0, '"Z1', ' yard"')


def test_strict_mode_accepts_valid_records_and_raises_on_first_invalid(spark):
    valid_message = "x,40.7,-74,Z1,1"
    assert (
        parse_messages(create_records_df(spark, [valid_message]), strict=True).count()
        == 1
    )
    with pytest.raises(
        SparkRuntimeException, match=r"\(range\) in partition 0 at offset 1"
    ):
        parse_messages(
            create_records_df(spark, [valid_message, "x,99,-74,Z1,1"]), strict=True
        ).count()


def test_sql_function_matches_dataframe_parser(spark, awkward_folder):
    records = Dataset(spark, awkward_folder).records()
    register_parser(spark)
    parsed_df = spark.sql(
        "SELECT parse_pickup(msg_value) AS message FROM {records}", records=records
    )
    assert (
        parsed_df.schema["message"].dataType.simpleString()
        == MESSAGE_SCHEMA.simpleString()
    )
    flattened_df = parsed_df.filter("message IS NOT NULL").select("message.*")
    assert collect_row_counts(flattened_df) == collect_row_counts(
        parse_messages(records).select(*MESSAGE_SCHEMA.names)
    )


def test_sql_function_supports_streaming(spark, awkward_folder):
    topic = Dataset(spark, awkward_folder).topic()
    register_parser(spark)
    parsed_df = topic.stream(spark).selectExpr("parse_pickup(msg_value) AS message")
    writer = parsed_df.writeStream.format("memory").queryName("parsed_in_sql")
    writer.trigger(availableNow=True).start().awaitTermination()
    valid_df = spark.table("parsed_in_sql").filter("message IS NOT NULL")
    assert valid_df.count() == parse_messages(topic.read(spark)).count()


def test_filters_do_not_duplicate_split_in_query_plan(spark, awkward_folder):
    messages = parse_messages(Dataset(spark, awkward_folder).records())
    assert (
        get_query_plan(messages.filter("dt IS NOT NULL AND base != ''")).count("split(")
        == 1
    )


# Boundary values for UTF-8 lead and continuation bytes generate many malformed sequences.
UTF8_EDGE_CASE_BYTES = st.sampled_from(
    b"a,\x00\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5\xff"
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(UTF8_EDGE_CASE_BYTES, max_size=8).map(bytes),
        min_size=150,
        max_size=150,
    )
)
def test_malformed_bytes_are_replaced_as_unicode_recommends(spark, values):
    decoded = (
        decode_messages(create_records_df(spark, values))
        .orderBy("msg_offset")
        .toArrow()["message"]
    )
    assert decoded.to_pylist() == [value.decode(errors="replace") for value in values]
