"""Cluster demand metrics by time and base. Inputs are labeled pickups or stored trips.

All window functions run over aggregated counts rather than raw pickups, so their partition sizes
are bounded by the number of time periods or clusters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    hour,
    lit,
    pmod,
    row_number,
    sequence,
    to_date,
    try_divide,
    unix_date,
    weekday,
)

from kerbside.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    timestamp_ntz_literal,
    period_start,
    periods_since_epoch,
)
from kerbside.functions.general import integer_divide
from kerbside.model import ClusterModel
from kerbside.operators.reports import count_by, share_of_group
from kerbside.operators.skew import get_top_n_per_group


def _count_by_period(labeled_df: DataFrame, period: Column) -> DataFrame:
    valid_df = labeled_df.filter(col("dt").isNotNull() & col("cid").isNotNull())
    return valid_df.groupBy("cid", period).agg(count("*").alias("pickups"))


def hourly_counts(labeled_df: DataFrame) -> DataFrame:
    """Count pickups per cluster and hour as ``cid, hour_start, pickups``, omitting empty hours."""
    return _count_by_period(labeled_df, period_start("dt", HOUR).alias("hour_start"))


def fill_missing_slots(
    counts: DataFrame, model: ClusterModel, num_slots: int
) -> DataFrame:
    """Sum ``pickups`` by ``cid, slot``, zero-filling each cluster's gaps below ``num_slots``."""
    zeros = model.to_frame(counts.sparkSession).select(
        "cid",
        explode(sequence(lit(0), lit(num_slots - 1))).alias("slot"),
        lit(0).alias("pickups"),
    )
    return (
        counts.unionByName(zeros)
        .groupBy("cid", "slot")
        .agg(F.sum("pickups").alias("pickups"))
    )


def peak_hours(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each cluster's ``top_n`` busiest hours of the day and their share of its pickups."""
    rank = row_number().over(Window.partitionBy("cid").orderBy(desc("pickups"), "hr"))
    share = share_of_group("pickups", "cid")
    return (
        _count_by_period(trips, hour("dt").alias("hr"))
        .select("cid", rank.alias("place"), "hr", "pickups", share.alias("share"))
        .filter(col("place") <= top_n)
    )


def top_bases(labeled_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each cluster's top bases. ``lift`` is the ratio of cluster share to citywide share."""
    counts = count_by(labeled_df.filter(col("base").isNotNull()), "cid", "base")
    cluster_totals = (
        counts.groupBy("cid")
        .agg(F.sum("pickups").alias("in_cluster"))
        .withColumn("in_city", F.sum("in_cluster").over(Window.partitionBy()))
    )
    with_totals = counts.withColumn(
        "of_base", F.sum("pickups").over(Window.partitionBy("base"))
    )
    share = col("pickups") / col("in_cluster")
    lift = share / (col("of_base") / col("in_city"))
    return (
        get_top_n_per_group(with_totals, ["cid"], [desc("pickups"), "base"], top_n)
        .join(cluster_totals, "cid")
        .select(
            "cid", "place", "base", "pickups", share.alias("share"), lift.alias("lift")
        )
    )


def weekly_profile(labeled_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return zero-filled pickup counts and shares by cluster, weekday (1 is Monday) and hour."""
    hour_of_week = weekday("hour_start") * 24 + hour("hour_start")
    counts = hourly_counts(labeled_df).select(
        "cid", hour_of_week.alias("slot"), "pickups"
    )
    return fill_missing_slots(counts, model, HOURS_PER_WEEK).select(
        "cid",
        (integer_divide("slot", 24) + 1).cast("int").alias("dow"),
        (col("slot") % 24).alias("hr"),
        "pickups",
        share_of_group("pickups", "cid").alias("share"),
    )


def daily_trend(labeled_df: DataFrame) -> DataFrame:
    """Return each cluster's daily pickups, rolling seven-day total and week-over-week ratio."""
    window = Window.partitionBy("cid").orderBy(unix_date("pickup_date"))
    totals = {
        "week_total": F.sum("pickups").over(window.rangeBetween(-6, 0)),
        "week_ago": coalesce(
            F.sum("pickups").over(window.rangeBetween(-7, -7)), lit(0)
        ),
    }
    return (
        _count_by_period(labeled_df, to_date("dt").alias("pickup_date"))
        .withColumns(totals)
        .withColumn("growth", try_divide("pickups", "week_ago"))
    )


def detect_surges(
    labeled_df: DataFrame,
    since: datetime,
    weeks: int = 4,
    factor: float = 2,
    min_pickups: int = 5,
) -> DataFrame:
    """Find hours from ``since`` on with at least ``min_pickups`` and ``factor`` times the baseline.

    The baseline, ``usual``, is the cluster's mean for the same hour of the week over the previous
    ``weeks`` weeks. Hours with no pickups count as 0.
    """
    hour_start = col("hour_start")
    pickups = col("pickups")
    epoch_hour = periods_since_epoch(hour_start, HOUR)
    baseline_window = (
        Window.partitionBy("cid", pmod(epoch_hour, HOURS_PER_WEEK))
        .orderBy(epoch_hour)
        .rangeBetween(-weeks * HOURS_PER_WEEK, -HOURS_PER_WEEK)
    )
    return (
        hourly_counts(labeled_df)
        .withColumn(
            "usual", coalesce(F.sum(pickups).over(baseline_window), lit(0)) / weeks
        )
        .filter(hour_start >= timestamp_ntz_literal(since))
        .filter((pickups >= min_pickups) & (pickups >= factor * col("usual")))
    )


def baseline_shares(labeled_df: DataFrame) -> DataFrame:
    """Return each cluster's share of pickups per hour of the day as ``cid, hr, usual_share``."""
    counts = _count_by_period(labeled_df, hour("dt").alias("hr"))
    return counts.select(
        "cid", "hr", share_of_group("pickups", "hr").alias("usual_share")
    )
