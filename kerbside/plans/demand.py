"""Cluster demand by time and base, and demand forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.learning.forecast import forecast_week
from kerbside.learning.segments import segment_bases
from kerbside.operators.assign import label
from kerbside.operators.demand import (
    daily_trend,
    top_bases,
    detect_surges,
    weekly_profile,
)
from kerbside.plans.shared_sql import LABELLED_PICKUPS, TIMESTAMPED_PICKUPS
from kerbside.sources.dataset import Dataset

# The first hour with four weeks of history, and the start of the forecast week.
SURGE_START = datetime(2025, 3, 3)
FORECAST_START = datetime(2025, 3, 24)


def leading_bases_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's top five bases by pickups, with their lift over their citywide share.

    A ``lift`` of 2 means that the base's share in this cluster is twice its overall share.
    """
    dataset = Dataset(spark, folder)
    return top_bases(label(dataset.pickups(), dataset.model()))


TOP_BASES_SQL = f"""
SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY pickups DESC, base)::INT AS place,
    base, pickups,
    pickups / sum(pickups) OVER (PARTITION BY cid) AS share,
    share / (sum(pickups) OVER (PARTITION BY base) / sum(pickups) OVER ()) AS lift
FROM (SELECT cid, base, count(*) AS pickups FROM {LABELLED_PICKUPS} WHERE base IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's demand by day of week and hour, for shift planning.

    Each cluster has all 168 hours, including empty ones. ``share`` is relative to its own total.
    """
    dataset = Dataset(spark, folder)
    model = dataset.model()
    return weekly_profile(label(dataset.pickups(), model), model)


WEEKLY_PROFILE_SQL = f"""
WITH hours AS (
    SELECT *, unnest(range(24))::INT AS hr
    FROM (SELECT cid, unnest(range(1, 8))::INT AS dow FROM centers))
SELECT cid, hours.dow, hours.hr, count(dt) AS pickups,
    count(dt) / nullif(sum(count(dt)) OVER (PARTITION BY cid), 0) AS share
FROM hours
LEFT JOIN (SELECT *, isodow(dt) AS dow, hour(dt) AS hr FROM {TIMESTAMPED_PICKUPS}) USING (cid, dow, hr)
GROUP BY 1, 2, 3
"""


def daily_cluster_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily pickups per cluster, with a rolling seven-day total and week-over-week ratio.

    Days without pickups have no row but count as 0 in the metrics for later days.
    """
    dataset = Dataset(spark, folder)
    return daily_trend(label(dataset.pickups(), dataset.model()))


DAILY_TREND_SQL = f"""
WITH days AS (SELECT cid, dt::DATE AS pickup_date, count(*) AS pickups FROM {TIMESTAMPED_PICKUPS} GROUP BY ALL)
SELECT d.cid, d.pickup_date, d.pickups,
    sum(e.pickups) FILTER (e.pickup_date > d.pickup_date - 7)::BIGINT AS week_total,
    coalesce(sum(e.pickups) FILTER (e.pickup_date = d.pickup_date - 7), 0)::BIGINT AS week_ago,
    d.pickups / nullif(week_ago, 0) AS growth
FROM days d
JOIN days e ON e.cid = d.cid AND e.pickup_date BETWEEN d.pickup_date - 7 AND d.pickup_date
GROUP BY 1, 2, 3
"""


def hourly_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hours in which a cluster had at least twice its usual number of pickups.

    ``usual`` is the mean for the same hour of the week over the previous four weeks. Hours with
    fewer than five pickups are excluded as too noisy.
    """
    dataset = Dataset(spark, folder)
    return detect_surges(label(dataset.pickups(), dataset.model()), SURGE_START)


HOURLY_SURGES_SQL = f"""
WITH hours AS (
    SELECT cid, date_trunc('hour', dt) AS hour_start, count(*) AS pickups FROM {TIMESTAMPED_PICKUPS} GROUP BY ALL)
SELECT h.cid, h.hour_start, h.pickups, coalesce(sum(e.pickups), 0) / 4 AS usual
FROM hours h
LEFT JOIN (SELECT *, hour_start + to_days(unnest([7, 14, 21, 28])) AS later FROM hours) e
    ON e.cid = h.cid AND e.later = h.hour_start
WHERE h.hour_start >= '2025-03-03' AND h.pickups >= 5
GROUP BY 1, 2, 3
HAVING h.pickups >= 2 * usual
"""


def forecast_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast a week of pickups per cluster and hour, alongside actual and prior-week counts.

    The model trains only on earlier data, so ``actual`` serves as a holdout. ``baseline`` is the
    seasonal naive forecast to compare against: a repeat of the previous week.
    """
    dataset = Dataset(spark, folder)
    return forecast_week(dataset.pickups(), dataset.model(), FORECAST_START)


def segment_bases_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Group bases into five segments with similar pickup distributions across clusters.

    Bases with fewer than 20 pickups are excluded because their distributions are too noisy.
    """
    dataset = Dataset(spark, folder)
    return segment_bases(dataset.pickups(), dataset.model())
