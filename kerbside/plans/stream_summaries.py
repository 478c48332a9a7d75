"""Streaming summary tables, each read after its stream has processed all available input."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.plans.shared_sql import ENRICHED_MESSAGES, TIMESTAMPED_PICKUPS
from kerbside.sources.dataset import Dataset
from kerbside.streaming import summaries
from kerbside.streaming.base_sessions import sessions_table, start_base_sessions
from kerbside.streaming.online_kmeans import live_centers_table, start_online_kmeans
from kerbside.streaming.runs import StreamRunConfig, finish
from kerbside.workspace import create_scratch_dir

# Pickups before this time determine each cluster's baseline share per hour of the day.
HISTORY_END = datetime(2025, 3, 17)


def _create_table_path_and_run(
    spark: SparkSession, label: str
) -> tuple[str, StreamRunConfig]:
    work_dir = create_scratch_dir(spark, label)
    return f"{work_dir}/table", StreamRunConfig(f"{work_dir}/checkpoint")


def stream_hourly_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count hourly pickups per cluster from the topic, updating past hours with late messages."""
    data, (table_path, config) = Dataset(spark, folder), _create_table_path_and_run(
        spark, "hourly"
    )
    finish(
        summaries.start_hourly_counts(
            spark, data.topic(), data.model(), table_path, config
        )
    )
    return summaries.hourly_counts_table(spark, table_path).read()


HOURLY_MESSAGE_COUNTS_SQL = f"""
SELECT cid, date_trunc('hour', dt) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS pickups
FROM {ENRICHED_MESSAGES}
WHERE dt IS NOT NULL
GROUP BY cid, window_start
"""


def stream_latest_pickup_per_base(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one row per base with its latest pickup, that pickup's cluster and a running count.

    Pickups are ordered by event time, so a late message never overwrites a newer pickup.
    """
    data, (table_path, config) = Dataset(spark, folder), _create_table_path_and_run(
        spark, "latest"
    )
    finish(
        summaries.start_latest_pickups(
            spark, data.topic(), data.model(), table_path, config
        )
    )
    return summaries.latest_pickups_table(spark, table_path).read()


LATEST_PICKUPS_SQL = f"""
SELECT base, dt, lat, lon, cid, count(*) OVER (PARTITION BY base) AS records
FROM {ENRICHED_MESSAGES}
WHERE dt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY base ORDER BY dt DESC, msg_partition DESC, msg_offset DESC) = 1
"""


def stream_sliding_busiest_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Find the busiest cluster in each 30-minute window, sliding every 10 minutes.

    ``pickups`` is that cluster's count and ``all_pickups`` is the citywide total. Late rows are
    included.
    """
    data, (table_path, config) = Dataset(spark, folder), _create_table_path_and_run(
        spark, "busiest"
    )
    finish(
        summaries.start_busiest_cluster(
            data.pickup_stream(), data.model(), table_path, config
        )
    )
    return summaries.busiest_cluster_table(spark, table_path).read()


BUSIEST_CLUSTERS_SQL = f"""
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, cid, count(*) AS pickups,
    sum(pickups) OVER (PARTITION BY window_start)::BIGINT AS all_pickups
FROM (
    SELECT cid, time_bucket('10 minutes', dt) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM {TIMESTAMPED_PICKUPS})
GROUP BY window_start, cid
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY pickups DESC, cid) = 1
"""


def stream_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag hours in which a cluster's share of the topic's pickups exceeds twice its baseline.

    The baseline is the historical share for the same hour of the day. An alert requires at least
    three pickups and is retracted if later messages mean the threshold is no longer exceeded.
    """
    data, (table_path, config) = Dataset(spark, folder), _create_table_path_and_run(
        spark, "alerts"
    )
    history = data.pickups().filter(col("dt") < timestamp_ntz_literal(HISTORY_END))
    finish(
        summaries.start_surge_alerts(
            spark, data.topic(), history, data.model(), table_path, config
        )
    )
    return summaries.surge_alerts_table(spark, table_path).read()


SURGE_ALERTS_SQL = f"""
WITH usual AS (
    SELECT cid, hour(dt) AS hr, count(*) / sum(count(*)) OVER (PARTITION BY hr) AS share
    FROM {TIMESTAMPED_PICKUPS}
    WHERE dt < '2025-03-17'
    GROUP BY 1, 2),
live AS (
    SELECT cid, date_trunc('hour', dt) AS hour_start, hour(dt) AS hr, count(*) AS pickups,
        sum(pickups) OVER (PARTITION BY hour_start)::BIGINT AS all_pickups
    FROM {ENRICHED_MESSAGES}
    WHERE dt IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT cid, hour_start, pickups, all_pickups, coalesce(share, 0) AS usual_share
FROM live LEFT JOIN usual USING (cid, hr)
WHERE pickups >= 3 AND pickups / all_pickups > 2 * usual_share
"""


def stream_base_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each base's pickups, starting a new session after a gap of over 30 minutes.

    Sessions indicate shifts, and gaps between them indicate outages in a base's feed. A late pickup
    can merge two sessions.
    """
    table_path, config = _create_table_path_and_run(spark, "sessions")
    finish(
        start_base_sessions(Dataset(spark, folder).pickup_stream(), table_path, config)
    )
    return sessions_table(spark, table_path).read()


BASE_SESSIONS_SQL = """
WITH paused AS (
    SELECT base, dt, dt > lag(dt) OVER (PARTITION BY base ORDER BY dt) + INTERVAL 30 MINUTE AS opens
    FROM pickups
    WHERE dt IS NOT NULL AND base IS NOT NULL)
SELECT base, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS pickups
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY base ORDER BY dt) AS stretch FROM paused)
GROUP BY base, stretch
"""


def stream_online_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Run online k-means from the saved centres over three micro-batches, with a decay of 0.5.

    ``weight`` is a centre's decayed pickup count, ``pickups`` is the total assigned to it, and
    ``shift`` is the distance it has moved, in degrees.
    """
    data, (table_path, config) = Dataset(spark, folder), _create_table_path_and_run(
        spark, "online"
    )
    config = replace(config, max_records=data.cap_for(batches=3))
    finish(
        start_online_kmeans(
            spark, data.topic(), data.model(), table_path, config, decay=0.5
        )
    )
    return live_centers_table(spark, table_path).read()
