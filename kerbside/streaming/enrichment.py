"""Streaming jobs that parse the pickup topic, assign clusters and quarantine invalid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.messages import (
    enrich,
    validate_messages,
    is_valid,
    build_quality_counters,
)
from kerbside.schemas import (
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    TRIP_SCHEMA,
    build_schema,
)
from kerbside.sources.folders import BatchId, BatchLog
from kerbside.sources.model_store import load_model
from kerbside.sources.topics import Topic
from kerbside.sources.trip_table import open_trip_table
from kerbside.streaming.outputs import SplitOutput
from kerbside.streaming.runs import StreamRunConfig, foreach_batch_writer
from kerbside.workspace import cached


def open_message_quarantine(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of invalid messages written by :func:`start_enrichment`."""
    return BatchLog(spark, path, REJECTED_MESSAGE_SCHEMA)


def start_enrichment(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    table_path: str,
    quarantine_path: str,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Upsert every valid message, with its cluster and centre, into an existing trip table.

    The most recently sent message per key is kept, regardless of read order. Invalid messages are
    quarantined with their raw value. Each batch's valid and invalid counts are reported in the
    query progress as the observed metrics ``messages``.
    """
    table = open_trip_table(spark, table_path).require()
    model = load_model(spark, model_folder)
    quarantine = open_message_quarantine(spark, quarantine_path)

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(batch):
            if not (invalid_df := batch.filter(~is_valid())).isEmpty():
                quarantine.append(invalid_df, batch_id)
            trips = enrich(batch.filter(is_valid()), model, most_rows=run.max_records)
            table.upsert(trips, batch_id)

    value_if_invalid = when(~is_valid(), col("msg_value")).alias("msg_value")
    records, run = run.reading(spark, topic)
    messages = (
        validate_messages(records)
        .select(
            *POSITION_SCHEMA.names,
            *MESSAGE_SCHEMA.names,
            "msg_timestamp",
            "reason",
            value_if_invalid,
        )
        .observe("messages", *build_quality_counters())
    )
    return run.start(
        spark,
        foreach_batch_writer(messages, write_batch, table.has_batch),
        "enrichment",
    )


def open_validated_output(path: str) -> SplitOutput:
    """Return the output written by :func:`start_validation`."""
    return SplitOutput(
        path, build_schema(POSITION_SCHEMA, MESSAGE_SCHEMA), REJECTED_MESSAGE_SCHEMA
    )


def start_validation(
    spark: SparkSession, topic: Topic, path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Write valid messages as typed rows and quarantine the rest with a rejection reason."""
    records, run = run.reading(spark, topic)
    messages = validate_messages(records)
    return run.start(
        spark, open_validated_output(path).writer(messages, is_valid()), "validation"
    )


def enriched_log(path: str) -> SplitOutput:
    """Return the output written by :func:`start_enriched_log`."""
    return SplitOutput(
        path, build_schema(POSITION_SCHEMA, TRIP_SCHEMA), REJECTED_MESSAGE_SCHEMA
    )


def start_enriched_log(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    path: str,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Append enriched trips and quarantine invalid records, retaining partition and offset."""
    records, run = run.reading(spark, topic)
    messages = validate_messages(records)
    trips = enrich(messages, load_model(spark, model_folder))
    return run.start(
        spark, enriched_log(path).writer(trips, is_valid()), "enriched_log"
    )


def summarize_output_records(spark: SparkSession, path: str) -> DataFrame:
    """Summarize an enriched log by partition and cluster; quarantined rows have a null cluster."""
    log = enriched_log(path)
    return (
        log.accepted(spark)
        .unionByName(log.quarantined(spark), allowMissingColumns=True)
        .groupBy("msg_partition", "cid")
        .agg(
            count("*").alias("records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
