"""Trip table queries by cluster, base and row key, with filters pushed down to the Parquet scan."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from kerbside.functions.clock import (
    HOUR,
    MILLISECOND,
    timestamp_ntz_literal,
    epoch_millis,
)
from kerbside.functions.keys import (
    is_timestamped_key,
    format_row_key,
    sent_at,
    sent_millis,
)
from kerbside.operators.quantiles import compute_exact_percentiles
from kerbside.operators.skew import get_top_n_per_group
from kerbside.schemas import PICKUP_SCHEMA


def find_trips(
    trips: DataFrame,
    *,
    cid: int | None = None,
    base: str | None = None,
    key_prefix: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the first ``limit`` trips, in row key order, that match all given filters."""
    if cid is not None:
        trips = trips.filter(col("cid") == cid)
    if base is not None:
        trips = trips.filter(col("base") == base)
    if key_prefix is not None:
        trips = trips.filter(col("_id").startswith(key_prefix))
    return trips.orderBy("_id").limit(limit)


def find_trips_sent_between(
    trips: DataFrame, cid: int, start: datetime, end: datetime, key_digits: int = 1
) -> DataFrame:
    """Return trips keyed under ``cid`` and sent in ``[start, end)``, with a ``sent_at`` column.

    Row keys use reverse timestamps, so the key range runs from ``end`` to ``start``.
    ``key_digits`` must match the model that labelled the trips.
    """
    send_time = col("sent_at")
    key_range = (format_row_key(cid, time, key_digits) for time in (end, start))
    return (
        trips.filter(col("_id").between(*key_range))
        .select("_id", sent_at().alias("sent_at"), *PICKUP_SCHEMA.names, "cid")
        .filter(
            (send_time >= timestamp_ntz_literal(start))
            & (send_time < timestamp_ntz_literal(end))
        )
    )


def get_latest_trips_per_cluster(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each cluster's ``top_n`` most recently sent trips, by row key reverse timestamp."""
    timestamped_df = trips.filter(
        col("cid").isNotNull() & is_timestamped_key()
    ).withColumn("sent", sent_millis())
    latest_df = get_top_n_per_group(
        timestamped_df, ["cid"], [desc("sent"), "_id"], top_n
    )
    return latest_df.select(
        "cid", "place", "_id", sent_at().alias("sent_at"), *PICKUP_SCHEMA.names
    )


def compute_reporting_delays(
    trips: DataFrame, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Compute exact pickup-to-send latency statistics per base, in milliseconds."""
    delay_counts = (
        trips.filter(col("dt").isNotNull() & is_timestamped_key())
        .groupBy("base", (sent_millis() - epoch_millis(col("dt"))).alias("value"))
        .agg(count("*").alias("rows"))
    )
    late_rows = when(
        col("value") > late_threshold // MILLISECOND, col("rows")
    ).otherwise(0)
    totals_df = delay_counts.groupBy(col("base").alias("totals_base")).agg(
        F.sum("rows").alias("trips"),
        F.max("value").alias("max_ms"),
        F.sum(late_rows).alias("late_trips"),
    )
    return (
        compute_exact_percentiles(delay_counts, "base", {"median_ms": 50, "p95_ms": 95})
        .join(totals_df, col("base").eqNullSafe(col("totals_base")))
        .select("base", "trips", "median_ms", "p95_ms", "max_ms", "late_trips")
    )
