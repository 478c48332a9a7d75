"""Streaming queries that process all available pickup topic records and return their output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kerbside.jobs.reporting import report_during_stream
from kerbside.plans.shared_sql import (
    ENRICHED_MESSAGES,
    VALID_MESSAGES,
    PARSED_RECORDS,
    build_nearest_center_sql,
)
from kerbside.schemas import CENTER_SCHEMA, INT, LONG, POSITION_SCHEMA, build_schema
from kerbside.sources.dataset import Dataset
from kerbside.sources.topics import FolderTopic
from kerbside.sources.trip_table import load_trips
from kerbside.streaming import enrichment, model_switch, relays
from kerbside.streaming.late_arrivals import late_output, start_late_arrivals
from kerbside.streaming.live_table import (
    BROKER_BATCH_RECORDS,
    progress,
    start_live_table,
)
from kerbside.streaming.runs import (
    StreamRunConfig,
    finish,
    running,
    stop_after_first_batch,
)
from kerbside.workspace import create_local_df, create_scratch_dir

log = logging.getLogger(__name__)

# Messages sent at or after this time are labelled by the fine-grained model.
FINE_MODEL_START = datetime(2025, 3, 24)

REFRESH_SCHEMA = build_schema(
    refresh_no=INT, msg_partition=INT, cid=LONG, read_to=LONG, records=LONG
)


def tail_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Read every message as text from the earliest offset, to inspect what was published.

    Messages are not parsed or filtered. Invalid UTF-8 bytes appear as the replacement character.
    """
    work_dir = create_scratch_dir(spark, "tail")
    config = StreamRunConfig(f"{work_dir}/checkpoint")
    finish(
        relays.start_tail(
            spark, Dataset(spark, folder).topic(), f"{work_dir}/text", config
        )
    )
    return relays.tail_output(f"{work_dir}/text").read(spark)


def enrich_stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the whole topic, upsert it into the trip table and return the table.

    This is the main stream. It keeps the most recently sent message per key, so restarts and
    replays are idempotent. Invalid messages are quarantined.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "enrich")
    table = data.writable_trips(f"{work_dir}/trips")
    paths = data.path("centers"), table.path, f"{work_dir}/quarantine"
    config = StreamRunConfig(f"{work_dir}/checkpoint")
    finish(enrichment.start_enrichment(spark, data.topic(), *paths, config))
    return load_trips(spark, table.path)


UPSERTED_TRIPS_SQL = f"""
WITH latest AS (
    SELECT _id, dt, lat, lon, base, cid, clat, clon
    FROM {ENRICHED_MESSAGES}
    QUALIFY row_number() OVER (
        PARTITION BY _id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT * FROM stored_trips ANTI JOIN latest USING (_id)
"""


def query_table_while_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard reports from another session while the stream writes to the trip table.

    The stream writes three micro-batches back to back. ``batches`` is the number visible to a
    report, which depends on timing for all but the final report. No report sees a partial batch.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "concurrent")
    table = data.writable_trips(f"{work_dir}/trips")
    paths = data.path("centers"), table.path, f"{work_dir}/quarantine"
    config = StreamRunConfig(
        f"{work_dir}/checkpoint", max_records=data.cap_for(batches=3)
    )
    with running(
        enrichment.start_enrichment(spark, data.topic(), *paths, config)
    ) as query:
        return report_during_stream(spark, table.path, query, f"{work_dir}/reports")


def _run_with_restart(
    start_query: Callable[[StreamRunConfig], StreamingQuery],
    checkpoint: str,
    after: int,
) -> None:
    """Run one micro-batch capped at ``after`` records, then restart and run to completion."""
    stop_after_first_batch(
        start_query(StreamRunConfig(checkpoint, interval="1 hour", max_records=after))
    )
    finish(start_query(StreamRunConfig(checkpoint)))


def resume_stream_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the enrichment stream halfway and resume it, writing each record exactly once.

    Returns output record counts per partition and cluster. Quarantined records have a null cluster.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "resume")
    source_args = spark, data.topic(), data.path("centers")
    start_query = partial(
        enrichment.start_enriched_log, *source_args, f"{work_dir}/log"
    )
    _run_with_restart(
        start_query, f"{work_dir}/checkpoint", after=data.cap_for(batches=2)
    )
    return enrichment.summarize_output_records(spark, f"{work_dir}/log")


RECORD_COUNTS_SQL = f"""
SELECT msg_partition, cid,
    count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM topic_records LEFT JOIN {ENRICHED_MESSAGES} USING (msg_partition, msg_offset)
GROUP BY ALL
"""


def stream_quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed messages and return them with their rejection reason and raw bytes.

    The reasons are ``empty``, ``encoding``, ``fields``, ``number`` and ``range``. Valid messages go
    to a separate output, so one faulty producer cannot stop the stream.
    """
    work_dir = create_scratch_dir(spark, "validate")
    config = StreamRunConfig(f"{work_dir}/checkpoint")
    finish(
        enrichment.start_validation(
            spark, Dataset(spark, folder).topic(), f"{work_dir}/out", config
        )
    )
    return enrichment.open_validated_output(f"{work_dir}/out").quarantined(spark)


BAD_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, reason, msg_value FROM {PARSED_RECORDS} WHERE reason IS NOT NULL
"""


def stream_switch_model(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the topic across a restart and a switch to the fine-grained model with padded keys.

    Both models are configured from the start. The stream is restarted after a third of the records,
    regardless of when the switch occurs. Each row records the model that labelled it.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "switch")
    schedule = [
        model_switch.ScheduledModel("centers", data.path("centers")),
        model_switch.ScheduledModel(
            "fine_centers",
            data.path("fine_centers"),
            since=FINE_MODEL_START,
            padded_keys=True,
        ),
    ]
    output_path = f"{work_dir}/trips"
    start_query = partial(
        model_switch.start_scheduled_enrichment,
        spark,
        data.topic(),
        schedule,
        output_path,
    )
    _run_with_restart(
        start_query, f"{work_dir}/checkpoint", after=data.cap_for(batches=3)
    )
    trips = model_switch.scheduled_output(spark, output_path).read()
    return trips.select(*POSITION_SCHEMA.names, "model", "_id", *CENTER_SCHEMA.names)


SWITCHED_MODEL_SQL = f"""
SELECT msg_partition, msg_offset, 'centers' AS model, _id, cid, clat, clon
FROM {ENRICHED_MESSAGES}
WHERE msg_timestamp < '2025-03-24'
UNION ALL
SELECT msg_partition, msg_offset, 'fine_centers',
    lpad(cid::TEXT, (SELECT length(max(cid)::TEXT)::INT FROM fine_centers), '0') || '_' || rdt,
    cid, clat, clon
FROM {build_nearest_center_sql(VALID_MESSAGES, "fine_centers")}
WHERE msg_timestamp >= '2025-03-24'
"""


def live_table_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five dashboard panels from ``live_trips`` once the stream has caught up.

    The table holds every valid message, including duplicates. ``report`` identifies a row's panel.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "live")
    config = StreamRunConfig(f"{work_dir}/checkpoint", interval="200 milliseconds")
    source_args = data.topic(), data.path("centers")
    with start_live_table(
        spark, *source_args, "live_trips", f"{work_dir}/trips", config
    ) as table:
        table.catch_up()
        log.info("first rows of %s: %s", table.name, table.preview())
        return table.dashboard()


DASHBOARD_SQL = f"""
WITH live AS (SELECT *, day(dt)::INT AS dom, hour(dt)::INT AS hr FROM {ENRICHED_MESSAGES})
SELECT 'hour_cluster' AS report, NULL AS dom, hr, NULL AS base, cid, count(*) AS pickups
FROM live GROUP BY hr, cid
UNION ALL SELECT 'cluster', NULL, NULL, NULL, cid, count(*) FROM live GROUP BY cid
UNION ALL SELECT 'hour', NULL, hr, NULL, NULL, count(*) FROM live GROUP BY hr
UNION ALL SELECT 'day_cluster', dom, NULL, NULL, cid, count(*) FROM live GROUP BY dom, cid
UNION ALL SELECT 'base_cluster', NULL, NULL, base, cid, count(*) FROM live GROUP BY base, cid
"""


def watch_live_table_grow(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the record counts in ``watched_trips`` after each of about eight micro-batches.

    Each refresh queries cumulative counts per partition and cluster with SQL while the stream runs.
    Invalid records have a null cluster. ``read_to`` is the partition's highest offset read so far.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "watch")
    snapshots = []

    def capture_snapshot() -> None:
        # The collected result is small: one row per topic partition and cluster.
        snapshots.append(progress(spark, "watched_trips").collect())

    max_records = max(BROKER_BATCH_RECORDS, data.cap_for(batches=8))
    config = StreamRunConfig(f"{work_dir}/checkpoint", max_records=max_records)
    source_args = data.topic(), data.path("centers")
    finish(
        start_live_table(
            spark,
            *source_args,
            "watched_trips",
            f"{work_dir}/trips",
            config,
            capture_snapshot,
        ).query
    )
    rows = (
        (refresh_no, *row)
        for refresh_no, snapshot in enumerate(snapshots, start=1)
        for row in snapshot
    )
    return create_local_df(spark, rows, REFRESH_SCHEMA)


def stream_base_latitude_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each valid message's latitude to an output topic keyed by base, and read it back."""
    work_dir = create_scratch_dir(spark, "latitudes")
    target = FolderTopic(f"{work_dir}/latitudes")
    config = StreamRunConfig(f"{work_dir}/checkpoint")
    finish(
        relays.start_latitude_relay(
            spark, Dataset(spark, folder).topic(), target, config
        )
    )
    return target.read(spark).select(
        col("msg_key").cast("string").alias("out_key"),
        col("msg_value").cast("string").alias("out_value"),
    )


BASE_LATITUDES_SQL = (
    f"SELECT base AS out_key, lat::TEXT AS out_value FROM {VALID_MESSAGES}"
)


def stream_enriched_json_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish enriched trips as JSON to an output topic and return its parsed records.

    Consumers get cluster assignments without needing the model. Keys are not deduplicated.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "json")
    target = FolderTopic(f"{work_dir}/trips")
    config = StreamRunConfig(f"{work_dir}/checkpoint")
    finish(
        relays.start_json_relay(
            spark, data.path("centers"), data.topic(), target, config
        )
    )
    return relays.parse_json_trips(target.read(spark))


ENRICHED_MESSAGES_SQL = (
    f"SELECT _id, dt, lat, lon, base, cid, clat, clon FROM {ENRICHED_MESSAGES}"
)


def stream_drop_resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid messages, deduplicated to remove producer resends.

    Only byte-identical payloads count as duplicates, regardless of how far apart they arrive.
    """
    work_dir = create_scratch_dir(spark, "unique")
    config = StreamRunConfig(f"{work_dir}/checkpoint")
    finish(
        relays.start_deduplication(
            spark, Dataset(spark, folder).topic(), f"{work_dir}/out", config
        )
    )
    return relays.unique_messages(spark, f"{work_dir}/out").read()


UNIQUE_MESSAGES_SQL = (
    f"SELECT DISTINCT ON (msg_value) dt, lat, lon, base, rdt FROM {VALID_MESSAGES}"
)


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages that arrived more than an hour behind their partition's latest event time.

    A stream that closed its windows after an hour would drop them. ``behind_seconds`` is the
    allowed lateness needed to include each message.
    """
    work_dir = create_scratch_dir(spark, "late")
    config = StreamRunConfig(f"{work_dir}/checkpoint")
    finish(
        start_late_arrivals(
            spark, Dataset(spark, folder).topic(), f"{work_dir}/late", config
        )
    )
    return late_output(spark, f"{work_dir}/late").read()


LATE_ARRIVALS_SQL = f"""
SELECT msg_partition, msg_offset, dt,
    max(dt) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_dt,
    date_diff('second', dt, newest_dt) AS behind_seconds
FROM {VALID_MESSAGES}
QUALIFY behind_seconds > 3600
"""
