"""Streaming job that writes late messages, which a watermark would drop, to a side output."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import HOUR, SECOND
from kerbside.functions.general import integer_divide
from kerbside.operators.messages import parse_messages
from kerbside.operators.skew import with_running_aggregate
from kerbside.schemas import LONG, POSITION_SCHEMA, TIMESTAMP_NTZ, build_schema
from kerbside.sources.folders import BatchId, BatchLog
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.topics import Topic
from kerbside.streaming.runs import StreamRunConfig, foreach_batch_writer
from kerbside.workspace import cached

TIMESTAMPED_POSITION_SCHEMA = build_schema(POSITION_SCHEMA, dt=TIMESTAMP_NTZ)
LATE_RECORD_SCHEMA = build_schema(
    TIMESTAMPED_POSITION_SCHEMA, newest_dt=TIMESTAMP_NTZ, behind_seconds=LONG
)


def find_late_records(
    events: DataFrame, allowed_lateness: timedelta, offsets_per_block: int = 100_000
) -> DataFrame:
    """Return records more than ``allowed_lateness`` behind their partition's running max ``dt``."""
    running_max_df = with_running_aggregate(
        events,
        "newest_dt",
        "max",
        "dt",
        keys=["msg_partition"],
        order=["msg_offset"],
        block=integer_divide("msg_offset", offsets_per_block),
    )
    lateness = col("newest_dt") - col("dt")
    late_df = running_max_df.filter(lateness > allowed_lateness)
    return late_df.withColumn("behind_seconds", integer_divide(lateness, SECOND))


def late_output(spark: SparkSession, path: str) -> BatchLog:
    """Return the side output written by :func:`start_late_arrivals`."""
    return BatchLog(spark, path, LATE_RECORD_SCHEMA)


def start_late_arrivals(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: StreamRunConfig,
    allowed_lateness: timedelta = HOUR,
) -> StreamingQuery:
    """Append the topic's late records (see :func:`find_late_records`) to a side output.

    A state table in the checkpoint folder stores each partition's high-water mark: its maximum
    offset and event time. The mark acts as the partition's first record in the next batch. If a
    folder topic later delivers offsets at or below it, the query fails to avoid misclassifying them.
    """
    output = late_output(spark, path)
    state_table = KeyedTable(
        spark,
        f"{run.checkpoint}/marks",
        TIMESTAMPED_POSITION_SCHEMA,
        key=("msg_partition",),
    )
    state_table.create_if_missing()

    def write_late_records(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(batch):
            high_water_marks = state_table.read()
            _require_offset_order(batch, high_water_marks)
            events = batch.unionByName(high_water_marks)
            output.append(find_late_records(events, allowed_lateness), batch_id)
            agg_exprs = F.max("msg_offset").alias("msg_offset"), F.max("dt").alias("dt")
            state_table.upsert(
                events.groupBy("msg_partition").agg(*agg_exprs), batch_id
            )

    records, run = run.reading(spark, topic, in_order=True)
    messages = parse_messages(records).filter(col("dt").isNotNull())
    writer = foreach_batch_writer(
        messages.select(*TIMESTAMPED_POSITION_SCHEMA.names),
        write_late_records,
        state_table.has_batch,
    )
    return run.start(spark, writer, "late_arrivals")


def _require_offset_order(batch: DataFrame, high_water_marks: DataFrame) -> None:
    last_offsets = {
        row.msg_partition: row.msg_offset for row in high_water_marks.collect()
    }
    min_offsets = (
        batch.groupBy("msg_partition").min("msg_offset").collect()
        if last_offsets
        else []
    )
    for partition, min_offset in min_offsets:
        if partition in last_offsets and min_offset <= last_offsets[partition]:
            raise ValueError(
                f"partition {partition} delivered offset {min_offset} after offset {last_offsets[partition]}"
            )
