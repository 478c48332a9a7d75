"""The keyed table of enriched trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import (
    POSITION_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    TRIP_SCHEMA,
    enforce_schema,
    build_schema,
)
from kerbside.sources.keyed_table import KeyedTable

# Each row stores the eight trip columns, source message metadata (so a replay cannot overwrite a
# newer message with an older one), and the row's key before the last relabelling.
STORED_TRIP_SCHEMA = build_schema(
    TRIP_SCHEMA, POSITION_SCHEMA, msg_timestamp=TIMESTAMP_NTZ, old_id=STRING
)


def open_trip_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the trip table at ``path``. Upserts keep the most recently sent message per key."""
    precedence = ("msg_timestamp", "msg_partition", "msg_offset")
    return KeyedTable(
        spark, path, STORED_TRIP_SCHEMA, key=("_id",), precedence=precedence
    )


def load_trips(spark: SparkSession, path: str) -> DataFrame:
    """Load the eight ``TRIP_SCHEMA`` columns from a trip table or a plain Parquet export of one."""
    table = open_trip_table(spark, path)
    return (
        enforce_schema(table.read(), TRIP_SCHEMA)
        if table.exists()
        else spark.read.schema(TRIP_SCHEMA).parquet(path)
    )
