"""Explicit schemas for all files, topics and tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PICKUP_SCHEMA = build_schema(dt=TIMESTAMP_NTZ, lat=DOUBLE, lon=DOUBLE, base=STRING)
RAW_PICKUP_SCHEMA = build_schema(
    raw_dt=STRING, raw_lat=STRING, raw_lon=STRING, raw_base=STRING
)
REJECTED_ROW_SCHEMA = build_schema(build_schema(file_name=STRING), RAW_PICKUP_SCHEMA)
PICKUP_LINE_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)

POSITION_SCHEMA = build_schema(msg_partition=INT, msg_offset=LONG)
ENVELOPE_SCHEMA = build_schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP_NTZ,
    msg_timestamp_type=INT,
)
MESSAGE_SCHEMA = build_schema(PICKUP_SCHEMA, rdt=STRING)
REJECTED_MESSAGE_SCHEMA = build_schema(POSITION_SCHEMA, reason=STRING, msg_value=BINARY)

CENTER_SCHEMA = build_schema(cid=LONG, clat=DOUBLE, clon=DOUBLE)
LABELLED_PICKUP_SCHEMA = build_schema(PICKUP_SCHEMA, cid=LONG)
TRIP_SCHEMA = build_schema(build_schema(_id=STRING), PICKUP_SCHEMA, CENTER_SCHEMA)


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing from a DataFrame or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, raising on missing columns or type mismatches."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name}: expected {field.dataType.simpleString()}, "
        f"found {actual_types.get(field.name, 'no such column')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.selectExpr(*schema.names)
