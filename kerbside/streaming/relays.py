"""Streaming jobs that tail, republish or deduplicate the pickup topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    inline,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.messages import decode_messages, enrich, parse_messages
from kerbside.schemas import (
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
    STRING,
    TRIP_SCHEMA,
    build_schema,
)
from kerbside.sources.folders import BatchLog
from kerbside.sources.json_export import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS
from kerbside.sources.model_store import load_model
from kerbside.sources.topics import Topic
from kerbside.streaming.outputs import FileOutput
from kerbside.streaming.runs import StreamRunConfig, foreach_batch_writer


def tail_output(path: str) -> FileOutput:
    """Return the output written by :func:`start_tail`."""
    return FileOutput(path, build_schema(POSITION_SCHEMA, message=STRING))


def start_tail(
    spark: SparkSession, topic: Topic, path: str | None, run: StreamRunConfig
) -> StreamingQuery:
    """Write every message's decoded text to a folder, or to stdout if ``path`` is ``None``."""
    records, run = run.reading(spark, topic)
    messages = decode_messages(records)
    if path is None:
        return run.start(spark, messages.writeStream.foreachBatch(_print_batch), "tail")
    return run.start(spark, tail_output(path).writer(messages), "tail")


def _print_batch(batch: DataFrame, _number: int) -> None:
    for row in batch.toLocalIterator():
        print(row.message, flush=True)


def _with_key_value(records: DataFrame, key: Column, value: Column) -> DataFrame:
    """Replace each record's key and value, preserving its partition, offset and timestamp."""
    return records.withColumns(
        {"msg_key": key.cast("binary"), "msg_value": value.cast("binary")}
    )


def start_latitude_relay(
    spark: SparkSession, source: Topic, target: Topic, run: StreamRunConfig
) -> StreamingQuery:
    """Republish each valid message with its base as the key and its latitude as the value."""
    records, run = run.reading(spark, source)
    messages = parse_messages(records)
    output_df = _with_key_value(messages, col("base"), col("lat").cast("string"))
    return run.start(spark, target.sink(output_df), "latitude_relay")


def start_json_relay(
    spark: SparkSession,
    model_folder: str,
    source: Topic,
    target: Topic,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Republish each valid message as a JSON trip, with cluster and centre, keyed by ``_id``."""
    records, run = run.reading(spark, source)
    messages = parse_messages(records)
    trips = enrich(messages, load_model(spark, model_folder))
    output_df = _with_key_value(
        trips, col("_id"), to_json(struct(*TRIP_SCHEMA.names), JSON_WRITE_OPTIONS)
    )
    return run.start(spark, target.sink(output_df), "json_relay")


def parse_json_trips(records: DataFrame) -> DataFrame:
    """Parse trips from records published by :func:`start_json_relay`."""
    trip = from_json(col("msg_value").cast("string"), TRIP_SCHEMA, JSON_READ_OPTIONS)
    return records.select(inline(array(trip)))


def unique_messages(spark: SparkSession, path: str) -> BatchLog:
    """Return the output written by :func:`start_deduplication`."""
    return BatchLog(spark, path, MESSAGE_SCHEMA)


def start_deduplication(
    spark: SparkSession, topic: Topic, path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Append valid messages, deduplicated by value across all batches and partitions.

    Duplicates can arrive arbitrarily late, so the state never expires. ``dropDuplicates`` would
    shuffle every copy to one task, whereas an aggregation combines them map-side first. A value is
    new if the first and last batch it appeared in are the same.
    """
    records, run = run.reading(spark, topic)
    new_values_df = (
        records.withColumn("batch_time", current_timestamp())
        .groupBy("msg_value")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    output = unique_messages(spark, path)
    writer = foreach_batch_writer(
        parse_messages(new_values_df), output.append, output.has_batch
    )
    return run.start(spark, writer, "deduplication", large_state=True)
