"""Streaming enrichment that switches between saved models at scheduled message timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.model import ClusterModel
from kerbside.operators.messages import enrich, parse_messages
from kerbside.schemas import POSITION_SCHEMA, STRING, TRIP_SCHEMA, build_schema
from kerbside.sources.folders import BatchId, BatchLog
from kerbside.sources.model_store import load_model
from kerbside.sources.topics import Topic
from kerbside.streaming.runs import StreamRunConfig, foreach_batch_writer


@dataclass(frozen=True)
class ScheduledModel:
    """A saved model for records sent at or after ``since``, which the first model may omit.

    ``padded_keys`` pads cluster IDs in row keys to the width of the largest ID, so that key ranges
    still correspond to cluster ranges when there are more than ten clusters.
    """

    name: str
    folder: str
    since: datetime | None = None
    padded_keys: bool = False


def scheduled_output(spark: SparkSession, path: str) -> BatchLog:
    """Return the output written by :func:`start_scheduled_enrichment`."""
    return BatchLog(
        spark, path, build_schema(POSITION_SCHEMA, TRIP_SCHEMA, model=STRING)
    )


def start_scheduled_enrichment(
    spark: SparkSession,
    topic: Topic,
    schedule: Sequence[ScheduledModel],
    path: str,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Append each valid message, enriched with the model in effect at its send time.

    A model can be added to the schedule on any restart before it takes effect. Model selection
    depends only on the record's timestamp, so later restarts and batch boundaries do not affect it.
    """
    switch_times = [entry.since for entry in schedule[1:]]
    if (
        not schedule
        or None in switch_times
        or switch_times != sorted(set(switch_times))
    ):
        raise ValueError(
            "after the first model, each needs a starting time later than the last"
        )
    models = [load_model(spark, entry.folder) for entry in schedule]
    periods = list(
        zip(schedule, models, [None, *switch_times], [*switch_times, None], strict=True)
    )
    output = scheduled_output(spark, path)

    # Split by model inside the batch. Branches of the streaming DataFrame would count as separate
    # sources, and a query cannot resume from its checkpoint if the number of sources changes.
    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        enriched_dfs = (
            _enrich_with_model(filter_by_send_time(batch, start, end), entry, model)
            for entry, model, start, end in periods
        )
        output.append(reduce(DataFrame.unionByName, enriched_dfs), batch_id)

    records, run = run.reading(spark, topic)
    writer = foreach_batch_writer(records, write_batch, output.has_batch)
    return run.start(spark, writer, "scheduled_enrichment")


def filter_by_send_time(
    records: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return records sent in ``[start, end)``. Pass ``None`` to leave either side unbounded."""
    if start is not None:
        records = records.filter(col("msg_timestamp") >= timestamp_ntz_literal(start))
    if end is not None:
        records = records.filter(col("msg_timestamp") < timestamp_ntz_literal(end))
    return records


def _enrich_with_model(
    records: DataFrame, entry: ScheduledModel, model: ClusterModel
) -> DataFrame:
    cid_width = len(str(max(model.cids))) if entry.padded_keys else 1
    return enrich(parse_messages(records), model, cid_width).withColumn(
        "model", lit(entry.name)
    )
