"""Reading the lines of pickup files, ``dt,lat,lon,base``.

Fields are split as text and typed afterwards, one by one, so that a damaged field becomes null
without spoiling its neighbours and the original text is still there for a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    lit,
    nullif,
    size,
    split,
    struct,
    trim,
    when,
)

from kerbside.functions.general import evaluate_once, null_as_false
from kerbside.functions.geo import is_valid_location
from kerbside.functions.text import parse_decimal_sql, finite_sql, parse_timestamp_sql
from kerbside.schemas import PICKUP_SCHEMA, RAW_PICKUP_SCHEMA, REJECTED_ROW_SCHEMA

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def is_header() -> Column:
    """Check whether an archived line is its file's header (line 1), regardless of content."""
    return col("line_no") == 1


def is_pickup_row() -> Column:
    """Check whether an archived line is a pickup row, i.e. neither a header nor blank."""
    return ~is_header() & (trim("line_text") != "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers from archived lines, keeping blank and malformed lines."""
    return lines.filter(~is_header())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse archived lines into raw and typed fields, skipping headers and blank lines."""
    return with_parsed_fields(lines.filter(is_pickup_row()))


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` as CSV, respecting quotes, and add the raw and typed fields."""
    fields = from_csv("line_text", RAW_PICKUP_SCHEMA.simpleString(), CSV_OPTIONS)
    return with_typed_fields(
        lines.withColumn("fields", fields).select(*lines.columns, "fields.*")
    )


def with_typed_fields(raw_df: DataFrame) -> DataFrame:
    """Add ``dt, lat, lon, base`` to raw fields; one that is empty or unreadable gives null."""
    typed_fields = evaluate_once(
        dt=expr(parse_timestamp_sql("raw_dt")),
        lat=expr(parse_decimal_sql("raw_lat")),
        lon=expr(parse_decimal_sql("raw_lon")),
        base=nullif("raw_base", lit("")),
    )
    finite_coords = {axis: expr(finite_sql(axis)) for axis in ("lat", "lon")}
    return raw_df.select("*", typed_fields).withColumns(finite_coords)


def with_rejected_fields(df: DataFrame, is_valid: Column) -> DataFrame:
    """Select the typed fields, plus a ``rejected`` raw-text struct for rows failing ``is_valid``.

    Parsing dominates the cost of reading files, and this is the smallest projection a job can
    cache to avoid parsing twice.
    """
    rejected = when(~null_as_false(is_valid), struct(*REJECTED_ROW_SCHEMA.names))
    return df.select(*PICKUP_SCHEMA.names, rejected.alias("rejected"))


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the raw text of the rows rejected by :func:`with_rejected_fields`."""
    return df.filter(col("rejected").isNotNull()).select("rejected.*")


def validate_for_publishing(lines: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon`` and an ``is_good`` flag for lines that would produce a valid message.

    The message format does not support quoting, so a line must have exactly four fields when split
    on every comma, and valid coordinates. An extra field would be read as the reverse timestamp.
    """
    parsed_fields = evaluate_once(
        lat=expr(parse_decimal_sql("get(_fields, 1)")),
        lon=expr(parse_decimal_sql("get(_fields, 2)")),
        _size=size("_fields"),
    )
    return (
        lines.withColumn("_fields", split("line_text", ",", len(PICKUP_SCHEMA) + 1))
        .select(*lines.columns, parsed_fields)
        .withColumn(
            "is_good",
            null_as_false((col("_size") == len(PICKUP_SCHEMA)) & is_valid_location()),
        )
        .drop("_size")
    )
