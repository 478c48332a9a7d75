"""Parsing topic messages, ``dt,lat,lon,base,rdt``, with one parser for batch, stream and SQL.

A message is split at every comma; quotes mean nothing and extra fields are ignored. It is valid
if it is UTF-8 and has a location on the globe and a non-empty ``rdt``. An unreadable time only
makes ``dt`` null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    format_string,
    make_valid_utf8,
    raise_error,
    when,
)

from kerbside.functions.general import evaluate_once
from kerbside.functions.geo import is_valid_location_sql
from kerbside.functions.keys import row_key
from kerbside.functions.text import parse_decimal_sql, finite_sql, parse_timestamp_sql
from kerbside.model import ClusterModel
from kerbside.operators.assign import with_nearest, with_nearest_briefly
from kerbside.schemas import MESSAGE_SCHEMA

# Reasons for rejecting a message, in the order they are checked.
REJECT_REASONS = ("empty", "encoding", "fields", "number", "range")

# Up to this many distance calculations, running the slow path costs less than planning the fast one.
_TINY_BATCH_DISTANCES = 50_000

_PARTS_SQL = f"split(string(msg_value), ',', {len(MESSAGE_SCHEMA) + 1})"
_FIELD_SQL = {
    "dt": parse_timestamp_sql("get(_parts, 0)"),
    "lat": parse_decimal_sql("get(_parts, 1)"),
    "lon": parse_decimal_sql("get(_parts, 2)"),
    "base": "get(_parts, 3)",
    "rdt": "get(_parts, 4)",
}


def _build_reject_reason_sql(lat: str, lon: str, rdt: str) -> str:
    return f"""CASE
        WHEN coalesce(length(msg_value), 0) = 0 THEN 'empty'
        WHEN NOT is_valid_utf8(string(msg_value)) THEN 'encoding'
        WHEN coalesce({rdt}, '') = '' THEN 'fields'
        WHEN {finite_sql(lat)} IS NULL OR {finite_sql(lon)} IS NULL THEN 'number'
        WHEN NOT {is_valid_location_sql(lat, lon)} THEN 'range'
    END"""


def is_valid() -> Column:
    """Check whether a record from :func:`validate_messages` passed validation."""
    return col("reason").isNull()


def validate_messages(records: DataFrame) -> DataFrame:
    """Add the five fields parsed from ``msg_value`` and a reject ``reason`` (null if valid)."""
    fields = evaluate_once(**{name: expr(sql) for name, sql in _FIELD_SQL.items()})
    return (
        records.withColumn("_parts", expr(_PARTS_SQL))
        .select(*records.columns, fields)
        .withColumn("reason", expr(_build_reject_reason_sql("lat", "lon", "rdt")))
    )


def parse_messages(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid records with their parsed fields. If ``strict``, fail on any invalid record."""
    predicate = is_valid()
    if strict:
        error_template = "invalid message (%s) in partition %d at offset %d"
        error = raise_error(
            format_string(error_template, "reason", "msg_partition", "msg_offset")
        )
        predicate = when(predicate, True).otherwise(error)
    return validate_messages(records).filter(predicate).drop("reason")


def register_parser(spark: SparkSession, name: str = "parse_pickup") -> None:
    """Register the parser as a SQL function returning a five-field struct, or null if invalid."""
    struct_args = ", ".join(f"'{field}', {sql}" for field, sql in _FIELD_SQL.items())
    # The body must be one expression, so lambdas over a one-element array bind intermediate values.
    parsed_sql = (
        f"transform(array({_PARTS_SQL}), _parts -> named_struct({struct_args}))"
    )
    valid_sql = f"filter({parsed_sql}, one -> {_build_reject_reason_sql('one.lat', 'one.lon', 'one.rdt')} IS NULL)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(msg_value BINARY) "
        f"RETURNS {MESSAGE_SCHEMA.simpleString()} RETURN get({valid_sql}, 0)"
    )


def enrich(
    messages: DataFrame,
    model: ClusterModel,
    key_digits: int | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add cluster, centre and row key to valid messages, using the model's key width by default.

    ``most_rows`` is an optional upper bound on the batch size, used only to pick the cheapest plan.
    """
    is_tiny_batch = (
        most_rows is not None and 0 < most_rows * len(model) <= _TINY_BATCH_DISTANCES
    )
    labelled_df = (with_nearest_briefly if is_tiny_batch else with_nearest)(
        messages, model
    )
    return labelled_df.withColumn(
        "_id", row_key(col("cid"), "rdt", key_digits or model.key_digits)
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Return each record's partition, offset and text, replacing malformed UTF-8 with U+FFFD."""
    message = make_valid_utf8(col("msg_value").cast("string"))
    return records.select("msg_partition", "msg_offset", message.alias("message"))


def build_quality_counters() -> list[Column]:
    """Build counts over validated records: total, valid, valid with null ``dt``, and per reason."""
    reason_col = col("reason")
    return [
        count("*").alias("records"),
        count_if(is_valid()).alias("valid"),
        count_if(is_valid() & col("dt").isNull()).alias("unreadable_times"),
        *(
            count_if(reason_col == reason).alias(f"bad_{reason}")
            for reason in REJECT_REASONS
        ),
    ]


def summarize_message_quality(records: DataFrame) -> DataFrame:
    """Compute the :func:`build_quality_counters` metrics per topic partition."""
    return (
        validate_messages(records)
        .groupBy("msg_partition")
        .agg(*build_quality_counters())
    )
