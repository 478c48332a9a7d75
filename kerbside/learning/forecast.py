"""Forecast next week's pickups per cluster and hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from kerbside.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    add_periods,
    timestamp_ntz_literal,
)
from kerbside.functions.general import integer_divide
from kerbside.model import ClusterModel
from kerbside.operators.assign import label
from kerbside.operators.demand import hourly_counts
from kerbside.workspace import materialize

# A week with less than this fraction of the busiest week's pickups is probably incomplete.
# Its weight scales with its pickup count raised to this power.
_FULL_WEEK_SHARE, _SPARSE_POWER = 0.5, 4
# Minimum total weight, in weeks, needed before outliers can be trimmed.
_WEEKS_TO_TRIM = 4


def forecast_week(
    pickups: DataFrame, model: ClusterModel, start: datetime, recent_weeks: int = 8
) -> DataFrame:
    """Return actual, baseline and predicted pickups per cluster and hour of the week from ``start``.

    The forecast is a weighted mean of the same hour in all weeks before ``start``. The last
    ``recent_weeks`` get full weight, and older weights decay with a half-life of ``recent_weeks``.
    Sparse weeks, e.g. from before the archive started or from a clock reset, are downweighted.
    Given enough history, one week's weight is trimmed from both the highest and the lowest counts,
    so that a single concert or outage does not distort the forecast.

    ``baseline`` is the previous week's count. ``actual`` is for evaluation only and is never an
    input to the forecast.
    """
    week = col("week")
    count = col("pickups")
    weight = col("weight")
    counts = materialize(counts_by_week(pickups, model, start), "hourly-counts")

    # Hours without pickups have no row. They would sort last and contribute only their weight.
    count_desc_window = Window.partitionBy("cid", "week_hour").orderBy(
        count.desc(), week
    )
    cum_weight = F.sum(weight).over(count_desc_window)
    total_weight = col("history")
    trim = (total_weight >= _WEEKS_TO_TRIM).cast("double")

    def clamp(position: Column) -> Column:
        return least(greatest(position, trim), total_weight - trim)

    share = try_divide(
        clamp(cum_weight) - clamp(cum_weight - weight), total_weight - 2 * trim
    )
    # The weights have one row per calendar week, so they are small enough to broadcast.
    weighted_counts = counts.join(
        broadcast(_week_weights(counts, recent_weeks)), "week", "left"
    )
    hour_spine = model.to_frame(pickups.sparkSession).select(
        "cid", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("week_hour")
    )
    return (
        weighted_counts.withColumn("share", share)
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("cid", add_periods(start, col("week_hour"), HOUR).alias("hour_start"))
        .agg(
            F.sum(when(week == 0, count)).alias("actual"),
            F.sum(when(week == -1, count)).alias("baseline"),
            F.sum(col("share") * count).alias("predicted"),
        )
        .fillna(0)
    )


def counts_by_week(
    pickups: DataFrame, model: ClusterModel, start: datetime
) -> DataFrame:
    """Return ``cid, week, week_hour, pickups`` through week 0, which begins at ``start``."""
    labelled = label(
        pickups.filter(col("dt") < timestamp_ntz_literal(start + timedelta(weeks=1))),
        model,
    )
    hour_offset = integer_divide(col("hour_start") - timestamp_ntz_literal(start), HOUR)
    return hourly_counts(labelled).select(
        "cid",
        floor(hour_offset / HOURS_PER_WEEK).alias("week"),
        pmod(hour_offset, lit(HOURS_PER_WEEK)).alias("week_hour"),
        "pickups",
    )


def _week_weights(counts: DataFrame, recent_weeks: int) -> DataFrame:
    """Return each past ``week`` with its ``weight``, and the sum of all weights as ``history``."""
    all_weeks = Window.partitionBy()
    total = col("total")
    completeness = least(
        total / F.max(total).over(all_weeks) / _FULL_WEEK_SHARE, lit(1.0)
    )
    recency_weight = F.pow(2.0, least(col("week") / recent_weeks + 1, lit(0.0)))
    return (
        counts.filter(col("week") < 0)
        .groupBy("week")
        .agg(F.sum("pickups").alias("total"))
        .select("week", (recency_weight * completeness**_SPARSE_POWER).alias("weight"))
        .withColumn("history", F.sum("weight").over(all_weeks))
    )
