"""Sessionize each base's pickups, starting a new session when inactivity exceeds a given gap."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from kerbside.functions.clock import period_start
from kerbside.functions.general import null_as_false
from kerbside.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema

SESSION_SCHEMA = build_schema(
    base=STRING, first_dt=TIMESTAMP_NTZ, last_dt=TIMESTAMP_NTZ, pickups=LONG
)


def build_partial_sessions(pickups: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate pickups into one partial session per base and tumbling window of length ``gap``.

    Inactivity within a window cannot exceed the gap, so no session boundary is lost. The number
    of windows bounds the output rows of even the largest base.
    """
    return (
        pickups.filter(col("base").isNotNull())
        .groupBy("base", period_start("dt", gap))
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("pickups"),
        )
        .select(*SESSION_SCHEMA.names)
    )


def compute_session_changes(
    sessions: DataFrame, partials: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new partial sessions into existing ``sessions``, which are keyed by ``base, first_dt``.

    Only sessions that pass :func:`build_session_overlap_filter` are needed. Returns the up-to-date
    sessions and, flagged as ``absorbed``, any existing session merged into one that starts earlier.
    """
    existing = sessions.withColumn("known", lit(True))
    intervals = existing.unionByName(partials.withColumn("known", lit(False)))

    ordered_window = Window.partitionBy("base").orderBy("first_dt", desc("known"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_session = Window.partitionBy("base", "session_no")
    is_within_gap = col("first_dt") - F.max("last_dt").over(preceding_window) <= lit(
        gap
    )
    aggs = {
        "last_dt": F.max("last_dt").over(by_session),
        "pickups": F.sum("pickups").over(by_session),
    }
    return (
        intervals.withColumn("absorbed", null_as_false(is_within_gap))
        .withColumn("session_no", count_if(~col("absorbed")).over(running_window))
        .withColumns(aggs)
        .filter(col("known") | ~col("absorbed"))
        .select(*SESSION_SCHEMA.names, "absorbed")
    )


def build_session_overlap_filter(
    partials: DataFrame, gap: timedelta
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for sessions within ``gap`` of the time range of their base's ``partials``.

    The overall time range is a literal, so it is pushed down to the Parquet scan. Sessions only
    grow, so if one version of a session passes the filter, all later versions do too.
    """
    earliest = F.min("first_dt") - gap
    latest = F.max("last_dt") + gap
    bounds = earliest.alias("reach_start"), latest.alias("reach_end")
    base_ranges = partials.groupBy(col("base").alias("reach_base")).agg(*bounds)
    overall_range = partials.agg(*(bound.cast("string") for bound in bounds)).first()

    def overlaps(start: Column, end: Column) -> Column:
        return (col("last_dt") >= start) & (col("first_dt") <= end)

    in_overall_range = overlaps(
        *(lit(bound).cast(TIMESTAMP_NTZ) for bound in overall_range)
    )
    in_base_range = overlaps(col("reach_start"), col("reach_end"))
    join_condition = (col("base") == col("reach_base")) & in_base_range
    return lambda sessions: sessions.filter(in_overall_range).join(
        base_ranges, join_condition, "semi"
    )
