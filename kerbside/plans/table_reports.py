"""Counts and pivot tables over the keyed trip table, using its stored cluster assignments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs.reporting import register_hourly_windows, report_on_table, write_cube
from kerbside.operators.demand import peak_hours
from kerbside.operators.reports import (
    rank_busiest_day_hours,
    pivot_by_base,
    pivot_by_cluster,
)
from kerbside.sources.dataset import Dataset
from kerbside.workspace import create_scratch_dir

log = logging.getLogger(__name__)

# Bases shown as separate bars in the chart.
MAIN_BASES = ("Z004170", "Z004307", "Z004444", "Z004581", "Z004718")

_TRIPS = "(SELECT *, day(dt)::INT AS dom, hour(dt)::INT AS hr FROM stored_trips)"
_CLUSTER_PIVOT_COLUMNS = ", ".join(
    [f"nullif(count(*) FILTER (cid = {cid}), 0) AS c{cid}" for cid in range(10)]
    + ["nullif(count(*) FILTER (cid NOT BETWEEN 0 AND 9), 0) AS c_other"]
)
_BASE_PIVOT_COLUMNS = ", ".join(
    [
        f"nullif(count(*) FILTER (base = '{base}'), 0) AS {base.lower()}"
        for base in MAIN_BASES
    ]
    + [
        f"nullif(count(*) FILTER ((base IN {MAIN_BASES}) IS NOT TRUE), 0) AS other_bases"
    ]
)


def report_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard reports: total, earliest counts, and busiest clusters, hours and days.

    ``report`` identifies a row's report. ``key_range_hours`` selects cluster 0 by row key range.
    The table remains registered as the ``trips`` view.
    """
    report = report_on_table(spark, Dataset(spark, folder).path("stored_trips"))
    log.info("first rows of the trip table: %s", report.preview.collect())
    return report.counts


TABLE_REPORTS_SQL = f"""
WITH trips AS {_TRIPS}
SELECT 'total' AS report, NULL AS dt, NULL AS dom, NULL AS hr, NULL AS cid, count(*) AS pickups
FROM trips
UNION ALL (
    SELECT 'first_times', dt, NULL, NULL, cid, count(cid) FROM trips
    GROUP BY dt, cid ORDER BY dt NULLS FIRST, cid NULLS FIRST LIMIT 100)
UNION ALL
    SELECT 'key_range_hours', NULL, NULL, hr, cid, count(cid) FROM trips
    WHERE _id <= '1' GROUP BY hr, cid
UNION ALL SELECT 'cluster', NULL, NULL, NULL, cid, count(*) FROM trips GROUP BY cid
UNION ALL SELECT 'hour_cluster', NULL, NULL, hr, cid, count(cid) FROM trips GROUP BY hr, cid
UNION ALL SELECT 'day_hour_cluster', NULL, dom, hr, cid, count(cid) FROM trips GROUP BY dom, hr, cid
"""


def busiest_day_hour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 combinations of day, hour and cluster by pickup count.

    ``dom`` is the day of the month, so counts are aggregated across months.
    """
    return rank_busiest_day_hours(Dataset(spark, folder).trips())


BUSIEST_DAY_HOURS_SQL = f"""
SELECT row_number() OVER (
        ORDER BY count(cid) DESC, dom NULLS FIRST, hr NULLS FIRST, cid NULLS FIRST)::INT AS place,
    dom, hr, cid, count(cid) AS pickups
FROM {_TRIPS}
GROUP BY dom, hr, cid
QUALIFY place <= 20
"""


def peak_hours_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three busiest hours of the day for each cluster."""
    return peak_hours(Dataset(spark, folder).trips())


PEAK_HOURS_SQL = f"""
SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY count(*) DESC, hr)::INT AS place, hr,
    count(*) AS pickups, count(*) / sum(count(*)) OVER (PARTITION BY cid) AS share
FROM {_TRIPS}
WHERE dt IS NOT NULL AND cid IS NOT NULL
GROUP BY cid, hr
QUALIFY place <= 3
"""


def pivot_hour_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot trip counts into hour-of-day rows and cluster columns for a grouped bar chart."""
    return pivot_by_cluster(Dataset(spark, folder).trips(), "hr")


HOUR_BY_CLUSTER_SQL = f"SELECT hr, {_CLUSTER_PIVOT_COLUMNS} FROM {_TRIPS} WHERE cid IS NOT NULL GROUP BY 1"


def pivot_day_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot trip counts into day-of-month rows and cluster columns for a grouped bar chart."""
    return pivot_by_cluster(Dataset(spark, folder).trips(), "dom")


DAY_BY_CLUSTER_SQL = f"SELECT dom, {_CLUSTER_PIVOT_COLUMNS} FROM {_TRIPS} WHERE cid IS NOT NULL GROUP BY 1"


def pivot_cluster_by_base(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot trip counts into cluster rows and main base columns for a grouped bar chart."""
    return pivot_by_base(Dataset(spark, folder).trips(), MAIN_BASES)


CLUSTER_BY_BASE_SQL = (
    f"SELECT cid, {_BASE_PIVOT_COLUMNS} FROM {_TRIPS} WHERE cid IS NOT NULL GROUP BY 1"
)


def hourly_windows_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per cluster in hourly windows and register the ``hourly_counts`` view."""
    return register_hourly_windows(Dataset(spark, folder).trips())


HOURLY_WINDOWS_SQL = """
SELECT cid, date_trunc('hour', dt) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS pickups
FROM stored_trips
WHERE dt IS NOT NULL
GROUP BY cid, window_start
"""


def demand_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write a cube of trip counts by cluster, base and hour, and read it back.

    Dashboards can query the cube without scanning the trip table. ``rolled_up`` is the grouping ID,
    which identifies the columns that a row aggregates over.
    """
    return write_cube(Dataset(spark, folder).trips(), create_scratch_dir(spark, "cube"))


DEMAND_CUBE_SQL = f"""
SELECT grouping(cid, base, hr)::INT AS rolled_up, cid, base, hr, count(*) AS pickups
FROM {_TRIPS}
GROUP BY CUBE (cid, base, hr)
HAVING pickups > 0
"""
