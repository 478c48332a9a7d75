"""Small keyed summary tables maintained by streaming queries.

Each is a streaming aggregation in update mode: a micro-batch upserts only the rows it changed.
There is no watermark, so a message that arrives days late still updates its window. State size is
bounded by the number of time windows or bases, not by the number of pickups.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    element_at,
    expr,
    hour,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.functions.clock import HOUR, period_start
from kerbside.model import ClusterModel
from kerbside.operators.assign import label, with_nearest
from kerbside.operators.demand import baseline_shares
from kerbside.operators.messages import parse_messages
from kerbside.operators.reports import count_by_hourly_window
from kerbside.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from kerbside.sources.keyed_table import DELETED_COLUMN, KeyedTable
from kerbside.sources.topics import Topic
from kerbside.streaming.runs import StreamRunConfig, foreach_batch_writer
from kerbside.workspace import evaluated

HOURLY_COUNT_SCHEMA = build_schema(
    cid=LONG, window_start=TIMESTAMP_NTZ, window_end=TIMESTAMP_NTZ, pickups=LONG
)
LATEST_PICKUP_SCHEMA = build_schema(
    base=STRING, dt=TIMESTAMP_NTZ, lat=DOUBLE, lon=DOUBLE, cid=LONG, records=LONG
)
BUSIEST_CLUSTER_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    cid=LONG,
    pickups=LONG,
    all_pickups=LONG,
)
SURGE_ALERT_SCHEMA = build_schema(
    cid=LONG,
    hour_start=TIMESTAMP_NTZ,
    pickups=LONG,
    all_pickups=LONG,
    usual_share=DOUBLE,
)

_MAX_COUNTERS = 32


def _upsert_writer(updates_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    table.create_if_missing()
    return foreach_batch_writer(updates_df, table.upsert, table.has_batch)


def parse_timestamped_messages(records_df: DataFrame) -> DataFrame:
    """Parse topic records and return the valid messages with a non-null pickup time."""
    return parse_messages(records_df).filter(col("dt").isNotNull())


def _count_by_period_and_cluster(
    labelled_df: DataFrame, period: Column, model: ClusterModel
) -> DataFrame:
    """Return ``all_pickups`` and arrays of ascending ``cids`` and their ``counts`` per period.

    Update mode allows only one streaming aggregation, so clusters that must be compared share a
    row. Small models use one counter per cluster. Large models use a single frequent-items sketch,
    which is exact because its capacity covers every cluster.
    """
    grouped = labelled_df.groupBy(period)
    total_count = count("*").alias("all_pickups")
    if len(model) <= _MAX_COUNTERS:
        counts = array(*(count_if(col("cid") == cid) for cid in model.cids))
        counts_df = grouped.agg(counts.alias("counts"), total_count)
        return counts_df.withColumn("cids", lit(model.cids).cast("array<bigint>"))
    cluster_counts = sort_array(
        expr(f"approx_top_k(cid, {len(model)}, {2 * len(model)})")
    )
    counts_df = grouped.agg(cluster_counts.alias("tallies"), total_count)
    return counts_df.withColumns(
        {"cids": col("tallies.item"), "counts": col("tallies.count")}
    )


def hourly_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_hourly_counts`."""
    return KeyedTable(spark, path, HOURLY_COUNT_SCHEMA, key=("cid", "window_start"))


def start_hourly_counts(
    spark: SparkSession,
    topic: Topic,
    model: ClusterModel,
    path: str,
    config: StreamRunConfig,
) -> StreamingQuery:
    """Start a query that upserts pickup counts per cluster and clock hour."""
    records_df, config = config.reading(spark, topic)
    counts_df = count_by_hourly_window(
        with_nearest(parse_timestamped_messages(records_df), model)
    )
    return config.start(
        spark,
        _upsert_writer(counts_df, hourly_counts_table(spark, path)),
        "hourly_counts",
    )


def latest_pickups_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_latest_pickups`."""
    return KeyedTable(spark, path, LATEST_PICKUP_SCHEMA, key=("base",))


def start_latest_pickups(
    spark: SparkSession,
    topic: Topic,
    model: ClusterModel,
    path: str,
    config: StreamRunConfig,
) -> StreamingQuery:
    """Start a query that upserts each base's message count, latest pickup by ``dt`` and its cluster."""
    pickup = struct("dt", "msg_partition", "msg_offset", "lat", "lon")
    records_df, config = config.reading(spark, topic)
    latest_df = (
        parse_timestamped_messages(records_df)
        .groupBy("base")
        .agg(F.max(pickup).alias("latest"), count("*").alias("records"))
        .select("base", "latest.*", "records")
    )
    writer = _upsert_writer(
        with_nearest(latest_df, model), latest_pickups_table(spark, path)
    )
    return config.start(spark, writer, "latest_pickups")


def busiest_cluster_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_busiest_cluster`."""
    return KeyedTable(spark, path, BUSIEST_CLUSTER_SCHEMA, key=("window_start",))


def start_busiest_cluster(
    pickups_df: DataFrame,
    model: ClusterModel,
    path: str,
    config: StreamRunConfig,
    window_duration: timedelta = timedelta(minutes=30),
    slide_duration: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Start a query that upserts the busiest cluster per sliding window (lowest ID on ties)."""
    spark = pickups_df.sparkSession
    window_start = period_start("dt", window_duration, slide_duration).alias(
        "window_start"
    )
    max_count = array_max("counts")
    busiest_df = _count_by_period_and_cluster(
        label(pickups_df, model), window_start, model
    ).select(
        "window_start",
        (col("window_start") + window_duration).alias("window_end"),
        element_at("cids", array_position("counts", max_count).cast("int")).alias(
            "cid"
        ),
        max_count.alias("pickups"),
        "all_pickups",
    )
    writer = _upsert_writer(busiest_df, busiest_cluster_table(spark, path))
    return config.start(spark, writer, "busiest_cluster")


def surge_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_surge_alerts`."""
    return KeyedTable(spark, path, SURGE_ALERT_SCHEMA, key=("cid", "hour_start"))


def start_surge_alerts(
    spark: SparkSession,
    topic: Topic,
    history_df: DataFrame,
    model: ClusterModel,
    path: str,
    config: StreamRunConfig,
    surge_factor: float = 2,
    min_pickups: int = 3,
) -> StreamingQuery:
    """Start a query that maintains surge alerts per cluster and hour.

    A surge needs at least ``min_pickups`` and a pickup share above ``surge_factor`` times the
    cluster's baseline, its share in ``history_df`` for the same hour of day. When an hour receives
    new records, all its clusters are re-evaluated and alerts that no longer apply are deleted.
    """
    # The baseline has at most 24 rows per centre; compute it once instead of in every batch.
    baseline_df = broadcast(evaluated(baseline_shares(label(history_df, model))))
    records_df, config = config.reading(spark, topic)
    labelled_df = with_nearest(parse_timestamped_messages(records_df), model)
    pickups = col("pickups")
    is_surge = (pickups >= min_pickups) & (
        pickups / col("all_pickups") > surge_factor * col("usual_share")
    )
    updates_df = (
        _count_by_period_and_cluster(
            labelled_df, period_start("dt", HOUR).alias("hour_start"), model
        )
        .select("*", inline(arrays_zip("cids", "counts")).alias("cid", "pickups"))
        .withColumn("hr", hour("hour_start"))
        .join(baseline_df, ["cid", "hr"], "left")
        .fillna(0, ["usual_share"])
        .select(*SURGE_ALERT_SCHEMA.names, (~is_surge).alias(DELETED_COLUMN))
    )
    return config.start(
        spark,
        _upsert_writer(updates_df, surge_alerts_table(spark, path)),
        "surge_alerts",
    )
