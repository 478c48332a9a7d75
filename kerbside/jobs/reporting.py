"""Reporting jobs for pickups and the trip table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.assign import label, score
from kerbside.operators.reports import (
    CLUSTER_SUMMARIES,
    sort_by_pickups_desc,
    count_by_hourly_window,
    count_by_grouping_sets,
    build_subtotal_cube,
    build_table_reports,
)
from kerbside.operators.sketches import DAILY_SUMMARY, daily_summaries
from kerbside.schemas import (
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    TRIP_SCHEMA,
    enforce_schema,
    build_schema,
)
from kerbside.sources.folders import BatchLog, VersionedOutput
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.model_store import load_model
from kerbside.sources.trip_table import load_trips, open_trip_table
from kerbside.workspace import evaluated

PREVIEW_ROWS = 20
INTERIM_REPORT_SCHEMA = build_schema(
    batches=INT,
    report=STRING,
    dt=TIMESTAMP_NTZ,
    dom=INT,
    hr=INT,
    cid=LONG,
    pickups=LONG,
)

_POLL_SECONDS = 0.05


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temp view and return it."""
    df.createOrReplaceTempView(view_name)
    return df


def score_pickups(
    pickups: DataFrame, model_path: str, view_name: str = "model_centers"
) -> DataFrame:
    """Assign all pickups to clusters with a saved model and register its centroids as a temp view."""
    model = load_model(pickups.sparkSession, model_path)
    register_temp_view(model.to_frame(pickups.sparkSession), view_name)
    return score(pickups, model)


def summarize_pickups(
    pickups: DataFrame, model_path: str, view_name: str = "labelled_pickups"
) -> DataFrame:
    """Label pickups with a saved model, register them as a temp view and return counts, highest first."""
    labelled = register_temp_view(
        label(pickups, load_model(pickups.sparkSession, model_path)), view_name
    )
    summaries = sort_by_pickups_desc(
        count_by_grouping_sets(labelled, CLUSTER_SUMMARIES)
    )
    return summaries.select("report", "cid", "base", "hr", "pickups")


@dataclass(frozen=True)
class TableReport:
    """A preview of the trip table and the counts for its standard reports."""

    preview: DataFrame
    counts: DataFrame


def report_on_table(
    spark: SparkSession, table_path: str, view_name: str = "trips"
) -> TableReport:
    """Register the trip table as a temp view and return a preview and the standard reports."""
    trips = register_temp_view(load_trips(spark, table_path), view_name)
    return TableReport(
        evaluated(trips.limit(PREVIEW_ROWS)),
        sort_by_pickups_desc(build_table_reports(trips)),
    )


def register_hourly_windows(
    trips: DataFrame, view_name: str = "hourly_counts"
) -> DataFrame:
    """Register trip counts per cluster and hourly window as a temp view."""
    return register_temp_view(count_by_hourly_window(trips), view_name)


def write_cube(trips: DataFrame, folder: str) -> DataFrame:
    """Write the subtotal cube, partitioned by rollup level so that dashboards can prune other levels."""
    return VersionedOutput(trips.sparkSession, folder).write(
        build_subtotal_cube(trips), ["rolled_up"]
    )


def upsert_daily_summaries(labelled: DataFrame, folder: str) -> DataFrame:
    """Upsert daily summaries from ``labelled``, which must contain all pickups for each of its dates.

    Returns all stored summaries, so a daily run only needs to pass the new day's pickups.
    """
    table = KeyedTable(
        labelled.sparkSession, folder, DAILY_SUMMARY, key=("cid", "pickup_date")
    )
    table.create_if_missing().upsert(daily_summaries(labelled))
    return table.read()


def report_during_stream(
    spark: SparkSession, table_path: str, query: StreamingQuery, folder: str
) -> DataFrame:
    """Report on the trip table from a separate session while ``query`` writes to it.

    Polls the table independently of the stream and appends a report to ``folder`` whenever it has
    changed, with a final poll after the stream terminates. The ``batches`` column in the result is
    the number of the stream's micro-batches included in each report.
    """
    table = open_trip_table(spark.newSession(), table_path)
    report_log = BatchLog(spark, folder, INTERIM_REPORT_SCHEMA)
    last_batch_count = None
    is_terminated = False
    while not is_terminated:
        is_terminated = query.awaitTermination(_POLL_SECONDS)
        revision = table.revision()
        batch_count = revision.streams.get(str(query.id), -1) + 1
        if batch_count != last_batch_count:
            counts = build_table_reports(
                enforce_schema(table.read(revision), TRIP_SCHEMA)
            )
            report_log.append(counts.withColumn("batches", lit(batch_count)))
            last_batch_count = batch_count
    return report_log.read()
