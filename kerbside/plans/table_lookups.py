"""Lookups on the keyed trip table by cluster, base and row key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.lookups import (
    find_trips,
    get_latest_trips_per_cluster,
    compute_reporting_delays,
    find_trips_sent_between,
)
from kerbside.plans.shared_sql import TRIPS_WITH_SENT_AT
from kerbside.sources.dataset import Dataset


def first_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five trips in row key order as a preview of the table."""
    return find_trips(Dataset(spark, folder).trips(), limit=5)


FIRST_TRIPS_SQL = "SELECT * FROM stored_trips ORDER BY _id LIMIT 5"


def find_cluster_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten trips in cluster 9, filtering on the ``cid`` column."""
    return find_trips(Dataset(spark, folder).trips(), cid=9)


CLUSTER_TRIPS_SQL = "SELECT * FROM stored_trips WHERE cid = 9 ORDER BY _id LIMIT 10"


def find_base_by_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the largest base's first ten trips with the row key prefix ``9``."""
    return find_trips(Dataset(spark, folder).trips(), base="Z004170", key_prefix="9")


BASE_BY_KEY_PREFIX_SQL = """
SELECT * FROM stored_trips WHERE base = 'Z004170' AND _id LIKE '9%' ORDER BY _id LIMIT 10
"""


def scan_key_range_by_send_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return cluster 0's trips sent in the week starting 3 March 2025, using a key range scan.

    The filter uses only the row key, not the pickup time or the cluster column, so a table sorted
    by key can skip files outside the range.
    """
    trips = Dataset(spark, folder).trips()
    return find_trips_sent_between(
        trips, 0, datetime(2025, 3, 3), datetime(2025, 3, 10)
    )


KEY_RANGE_SQL = f"""
SELECT _id, sent_at, dt, lat, lon, base, cid
FROM {TRIPS_WITH_SENT_AT}
WHERE starts_with(_id, '0_') AND sent_at >= '2025-03-03' AND sent_at < '2025-03-10'
"""


def newest_trips_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recently sent trips for each cluster.

    The send time is decoded from the row key, so trips with any other key format are excluded.
    """
    return get_latest_trips_per_cluster(Dataset(spark, folder).trips())


NEWEST_TRIPS_SQL = f"""
SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY sent_at DESC, _id)::INT AS place,
    _id, sent_at, dt, lat, lon, base
FROM {TRIPS_WITH_SENT_AT}
WHERE cid IS NOT NULL AND sent_at IS NOT NULL
QUALIFY place <= 10
"""


def ingest_delay_by_base(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each base's delay between pickup time and the send time in the row key.

    The median, 95th percentile and maximum are exact. ``late_trips`` counts delays over an hour.
    """
    return compute_reporting_delays(Dataset(spark, folder).trips())


REPORTING_DELAYS_SQL = f"""
SELECT base, count(*) AS trips,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms,
    max(delay) AS max_ms,
    count(*) FILTER (delay > 3600000) AS late_trips
FROM (
    SELECT base, sent_ms - epoch_us(date_trunc('millisecond', dt)) // 1000 AS delay
    FROM {TRIPS_WITH_SENT_AT})
WHERE delay IS NOT NULL
GROUP BY base
"""
