"""Counts of labelled pickups or stored trips by cluster, base and time.

All of them aggregate inside each task first, so a cluster with most of the rows costs no more in
the shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    desc,
    expr,
    grouping_id,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
)

from kerbside.functions.clock import HOUR, period_start
from kerbside.functions.general import lookup

# What a report can group by, in the order in which the columns are shown.
DIMENSIONS = {
    "dt": "dt",
    "dom": "dayofmonth(dt)",
    "hr": "hour(dt)",
    "base": "base",
    "cid": "cid",
}

# Named reports, each with its dimensions.
ReportSpecs = Mapping[str, Sequence[str]]

CLUSTER_SUMMARIES: ReportSpecs = {
    "cluster": ("cid",),
    "cluster_base": ("cid", "base"),
    "hour_cluster": ("hr", "cid"),
    "hour": ("hr",),
}
TABLE_SUMMARIES: ReportSpecs = {
    "cluster": ("cid",),
    "hour_cluster": ("hr", "cid"),
    "day_hour_cluster": ("dom", "hr", "cid"),
}

# Every key of cluster 0 begins with "0_" and so sorts before this.
_CLUSTER_ZERO_END_KEY = "1"


def _dimension_column(name: str) -> Column:
    return expr(f"{DIMENSIONS[name]} AS {name}")


def _get_report_dimensions(reports: ReportSpecs) -> list[str]:
    return [
        name
        for name in DIMENSIONS
        if any(name in groups for groups in reports.values())
    ]


def count_by(trips: DataFrame, *dimensions: str, counting: str = "*") -> DataFrame:
    """``pickups`` per group of :data:`DIMENSIONS`: all rows, or those that have ``counting``."""
    return trips.groupBy(*map(_dimension_column, dimensions)).agg(
        count(counting).alias("pickups")
    )


def share_of_group(value: str, *group: str) -> Column:
    """A count as a share of its group's total, null if that is 0. For tables of counts only."""
    return try_divide(value, F.sum(value).over(Window.partitionBy(*group)))


def sort_by_pickups_desc(counts: DataFrame) -> DataFrame:
    """Order counts by ``pickups`` descending, report by report, with ties in group order."""
    leading = ["report"] if "report" in counts.columns else []
    groups = [name for name in DIMENSIONS if name in counts.columns]
    return counts.orderBy(*leading, desc("pickups"), *groups)


def count_by_grouping_sets(trips: DataFrame, reports: ReportSpecs) -> DataFrame:
    """Several reports from one scan, told apart by ``report``; unused group columns are null."""
    return roll_up_counts(count_by(trips, *_get_report_dimensions(reports)), reports)


def roll_up_counts(counts: DataFrame, reports: ReportSpecs) -> DataFrame:
    """:func:`stacked_counts` from ``pickups`` that are counted by all the reports' dimensions."""
    used = _get_report_dimensions(reports)
    bits = {name: 1 << position for position, name in enumerate(reversed(used))}
    by_grouping_id = {
        sum(bit for name, bit in bits.items() if name not in groups): report
        for report, groups in reports.items()
    }
    report = lookup(grouping_id().cast("int"), by_grouping_id)
    return (
        counts.groupingSets(list(reports.values()), *used)
        .agg(report.alias("report"), F.sum("pickups").alias("pickups"))
        .select("report", *used, "pickups")
    )


def build_table_reports(trips: DataFrame, first_groups: int = 100) -> DataFrame:
    """The standing questions about the trip table, stacked as in :func:`stacked_counts`.

    ``total`` and ``cluster`` count every row. The others count labelled rows, so their groups
    without a cluster show 0.

    Only one scan counts every trip, by hour. ``key_range_hours`` reads cluster 0's range of keys,
    and ``first_times`` the days in which its groups must lie.
    """
    day = to_date("dt").alias("day")
    hourly = trips.groupBy(day, _dimension_column("hr"), "cid").agg(
        count("*").alias("pickups")
    )
    earliest = count_by(
        _filter_to_earliest_days(trips, hourly, first_groups), "dt", "cid"
    )
    key_range = trips.filter(col("_id") <= _CLUSTER_ZERO_END_KEY)
    others = {
        "total": hourly.agg(coalesce(F.sum("pickups"), lit(0)).alias("pickups")),
        "first_times": earliest.orderBy("dt", "cid").limit(first_groups),
        "key_range_hours": count_by(key_range, "hr", "cid"),
    }
    stacked = roll_up_counts(
        hourly.withColumn("dom", dayofmonth("day")), TABLE_SUMMARIES
    )
    for report, counts in others.items():
        named = counts.withColumn("report", lit(report))
        stacked = stacked.unionByName(named, allowMissingColumns=True)

    is_counted = col("cid").isNotNull() | col("report").isin("total", "cluster")
    pickups = when(is_counted, col("pickups")).otherwise(0)
    return stacked.select("report", "dt", "dom", "hr", "cid", pickups.alias("pickups"))


def _filter_to_earliest_days(
    trips: DataFrame, hourly: DataFrame, groups: int
) -> DataFrame:
    """The trips without a time, and those on the days that hold the first hourly ``groups``."""
    # With the count among its columns, this reads the shuffle that the other reports read.
    first = hourly.orderBy("day", "hr", "cid", "pickups").limit(groups)
    end = first.agg(date_add(F.max("day"), 1).cast("timestamp_ntz")).scalar()
    return trips.filter(col("dt").isNull() | (col("dt") < end))


def rank_busiest_day_hours(trips: DataFrame, limit: int = 20) -> DataFrame:
    """The combinations of day of month, hour and cluster with the most pickups, with ``place``."""
    order = [desc("pickups"), "dom", "hr", "cid"]
    leaders = (
        count_by(trips, "dom", "hr", "cid", counting="cid").orderBy(*order).limit(limit)
    )
    return leaders.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def build_crosstab(
    trips: DataFrame, rows: str, across: str, columns: Mapping[object, str], other: str
) -> DataFrame:
    """Counts of labelled trips with one dimension as ``rows`` and another ``across``.

    ``columns`` maps the values that get a column of their own to its name, and ``other`` takes the
    rest, so the shape never depends on the data. A cell without trips is null.
    """
    heading = coalesce(lookup(col(across), columns), lit(other))
    return (
        trips.filter(col("cid").isNotNull())
        .select(_dimension_column(rows), heading.alias("heading"))
        .groupBy(rows)
        .pivot("heading", [*columns.values(), other])
        .count()
    )


def pivot_by_cluster(
    trips: DataFrame, rows: str, cids: Sequence[int] = range(10)
) -> DataFrame:
    """A cross table with the columns ``c<cid>`` and ``c_other``."""
    return build_crosstab(
        trips, rows, "cid", {cid: f"c{cid}" for cid in cids}, "c_other"
    )


def pivot_by_base(trips: DataFrame, bases: Sequence[str]) -> DataFrame:
    """A cross table of clusters, with the bases' lower-case names and ``other_bases`` across."""
    return build_crosstab(
        trips, "cid", "base", {base: base.lower() for base in bases}, "other_bases"
    )


def count_by_hourly_window(trips: DataFrame) -> DataFrame:
    """Counts per cluster and clock hour of ``dt``, on a table or a stream; no time, no count."""
    window_end = (col("window_start") + HOUR).alias("window_end")
    return (
        trips.groupBy("cid", period_start("dt", HOUR).alias("window_start"))
        .agg(count("*").alias("pickups"))
        .select("cid", "window_start", window_end, "pickups")
    )


def build_subtotal_cube(trips: DataFrame) -> DataFrame:
    """Counts by cluster, base and hour with every subtotal.

    ``rolled_up`` adds 4, 2 and 1 where cluster, base and hour are summed over, which tells a
    subtotal from a group of real nulls. The cube expands the finest counts, not the trips.
    """
    return (
        count_by(trips, "cid", "base", "hr")
        .cube("cid", "base", "hr")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("pickups").alias("pickups"),
        )
        .select("rolled_up", "cid", "base", "hr", "pickups")
    )
