"""Audits and maintenance for the keyed trip table. Writes go to an overlay on the stored table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs.upkeep import summarize_trip_stores, backfill, expire, relabel
from kerbside.operators.audits import find_duplicate_pickups, find_trip_violations
from kerbside.operators.lines import parse_lines
from kerbside.plans.shared_sql import (
    FILE_ROWS,
    HAS_VALID_COORDINATES,
    TRIPS_WITH_SENT_AT,
    build_nearest_center_sql,
)
from kerbside.schemas import TRIP_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.trip_table import open_trip_table
from kerbside.workspace import create_scratch_dir

# Trips picked up before this time are moved to the archive.
RETENTION_CUTOFF = datetime(2025, 2, 17)


def audit_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Check stored trips against row key and data quality rules, returning one row per violation.

    The violations are ``key_form``, ``key_cluster``, ``unknown_cluster``, ``no_time``,
    ``sent_early`` and ``location``.
    """
    data = Dataset(spark, folder)
    return find_trip_violations(data.trips(), data.model())


TRIP_AUDIT_SQL = f"""
WITH trips AS {TRIPS_WITH_SENT_AT}
SELECT _id, 'key_form' AS fault FROM trips WHERE sent_at IS NULL
UNION ALL SELECT _id, 'key_cluster' FROM trips WHERE starts_with(_id, cid || '_') IS NOT TRUE
UNION ALL SELECT _id, 'unknown_cluster' FROM trips WHERE cid NOT IN (SELECT cid FROM centers)
UNION ALL SELECT _id, 'no_time' FROM trips WHERE dt IS NULL
UNION ALL SELECT _id, 'sent_early' FROM trips WHERE sent_at < dt
UNION ALL SELECT _id, 'location' FROM trips WHERE ({HAS_VALID_COORDINATES}) IS NOT TRUE
"""


def repeated_stored_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate pickups stored under different keys, which inflate every report's counts."""
    return find_duplicate_pickups(Dataset(spark, folder).trips())


DUPLICATE_PICKUPS_SQL = f"""
SELECT dt, lat, lon, base, count(*) AS keys, count(DISTINCT cid) AS clusters,
    min(_id) AS first_id, max(_id) AS last_id
FROM stored_trips
WHERE dt IS NOT NULL AND {HAS_VALID_COORDINATES}
GROUP BY ALL
HAVING count(*) > 1
"""


def backfill_files_into_table(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the table from the pickup files and return the inserted trips.

    This recovers records lost from the topic. Identical pickups are counted in both the files and
    the table, so legitimate duplicates are preserved and reruns are idempotent.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "backfill")
    table = data.writable_trips(f"{work_dir}/trips")
    return backfill(
        table, parse_lines(data.lines()), data.model(), f"{work_dir}/quarantine"
    )


_MISSING_PICKUPS = f"""(
    SELECT dt, lat, lon, base FROM {FILE_ROWS} WHERE dt IS NOT NULL AND {HAS_VALID_COORDINATES}
    EXCEPT ALL
    SELECT dt, lat, lon, nullif(base, '') FROM stored_trips)"""
BACKFILLED_TRIPS_WITHOUT_KEYS_SQL = (
    f"SELECT * FROM {build_nearest_center_sql(_MISSING_PICKUPS)}"
)


def relabel_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the table's clusters, centres and row keys using the current model.

    ``old_id`` is a trip's previous key. On a key collision, the trip with the smaller previous key
    is kept and the other is written to a separate output.
    """
    data = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "relabel")
    table = data.writable_trips(f"{work_dir}/trips")
    relabel(table, data.model(), f"{work_dir}/set_aside")
    return table.read().select(*TRIP_SCHEMA.names, "old_id")


_CAN_REKEY = f"({HAS_VALID_COORDINATES} AND contains(_id, '_'))"
_REKEYABLE_TRIPS = (
    f"(SELECT _id AS old_id, dt, lat, lon, base FROM stored_trips WHERE {_CAN_REKEY})"
)
RELABELLED_TRIPS_SQL = f"""
SELECT * FROM (
    SELECT *, _id AS old_id FROM stored_trips WHERE {_CAN_REKEY} IS NOT TRUE
    UNION ALL BY NAME
    SELECT *, cid || old_id[instr(old_id, '_'):] AS _id FROM {build_nearest_center_sql(_REKEYABLE_TRIPS)})
QUALIFY old_id = min(old_id) OVER (PARTITION BY _id)
"""


def expire_and_compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Archive expired trips, compact the table and summarize both stores.

    Trips with a null pickup time never expire. Returns one row per store and cluster, with the trip
    count and the minimum and maximum row key.
    """
    work_dir = create_scratch_dir(spark, "expire")
    table = Dataset(spark, folder).writable_trips(f"{work_dir}/trips")
    archive = open_trip_table(spark, f"{work_dir}/archive")
    expire(table, archive, RETENTION_CUTOFF)
    return summarize_trip_stores(archive=archive, table=table)


EXPIRY_SUMMARY_SQL = """
SELECT CASE WHEN dt < '2025-02-17' THEN 'archive' ELSE 'table' END AS store, cid,
    count(*) AS trips, min(_id) AS first_id, max(_id) AS last_id
FROM stored_trips
GROUP BY ALL
"""
