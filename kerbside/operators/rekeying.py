"""Compute changes to the trip table: relabel existing trips and backfill missing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    when,
)

from kerbside.functions.clock import MICROSECOND, epoch_millis, periods_since_epoch
from kerbside.functions.geo import is_valid_location
from kerbside.functions.keys import key_suffix, reverse_timestamp, row_key
from kerbside.model import ClusterModel
from kerbside.operators.assign import with_nearest
from kerbside.operators.skew import skew_aware_join, repeat_rows
from kerbside.schemas import CENTER_SCHEMA, PICKUP_SCHEMA
from kerbside.workspace import materialize


def relabelled(trips: DataFrame, model: ClusterModel) -> DataFrame:
    """Recompute each trip's cluster, centre and key with ``model``, keeping the old key as ``old_id``.

    Trips with an invalid location or no underscore in their key are unchanged. The new keys may
    collide; see :func:`find_superseded_trips`.
    """
    can_relabel = is_valid_location() & col("old_id").contains("_")
    labels = {
        name: when(can_relabel, col(name)).otherwise(col(f"_stored.{name}"))
        for name in CENTER_SCHEMA.names
    }
    new_key = row_key(col("cid"), key_suffix("old_id"), model.key_digits)
    key = when(can_relabel, new_key).otherwise(col("old_id"))
    with_originals = trips.withColumns(
        {"old_id": col("_id"), "_stored": struct(*CENTER_SCHEMA.names)}
    )
    return (
        with_nearest(with_originals, model)
        .withColumns({"_id": key, **labels})
        .drop("_stored")
    )


def find_superseded_trips(trips: DataFrame) -> DataFrame:
    """Return relabelled trips that share their new key with a trip that has a smaller ``old_id``.

    ``trips`` is read more than once, so it should be materialized.
    """
    key_counts = trips.groupBy("_id").agg(
        F.min("old_id").alias("winner"), count("*").alias("claims")
    )
    duplicate_keys = materialize(
        key_counts.filter("claims > 1").drop("claims"), "contested-keys"
    )
    colliding_trips = skew_aware_join(trips, duplicate_keys, "_id", spread_by="old_id")
    return colliding_trips.filter(col("old_id") != col("winner")).drop("winner")


def can_be_backfilled() -> Column:
    """Return whether a parsed row has the timestamp and valid location a stored trip requires."""
    return col("dt").isNotNull() & is_valid_location()


def build_backfill_trips(
    source: DataFrame, trips: DataFrame, model: ClusterModel, run_id: int
) -> DataFrame:
    """Build new trips for the pickups that occur more often in ``source`` than in ``trips``.

    Null and empty bases are treated as equal. These trips were never published, so their key uses
    the pickup's reverse timestamp, followed by a hash of the pickup, its copy number and ``run_id``.
    The keys do not collide with existing ones as long as no earlier backfill used ``run_id``.
    """

    def select_with_sign(pickups: DataFrame, sign: int) -> DataFrame:
        base = nullif("base", lit("")).alias("base")
        eligible = pickups.filter(can_be_backfilled())
        return eligible.select("dt", "lat", "lon", base, lit(sign).alias("sign"))

    signed_pickups = select_with_sign(source, 1).union(select_with_sign(trips, -1))
    count_diffs = signed_pickups.groupBy(*PICKUP_SCHEMA.names).agg(
        F.sum("sign").alias("surplus")
    )

    dt = col("dt")
    hash_inputs = (
        lit(run_id),
        "copy",
        periods_since_epoch(dt, MICROSECOND),
        "lat",
        "lon",
        "base",
    )
    digest = substring(sha2(concat_ws(",", *hash_inputs), 256), 1, 32)
    rdt = reverse_timestamp(greatest(epoch_millis(dt), lit(0)))
    key = row_key(col("cid"), concat_ws("_", rdt, digest), model.key_digits)
    missing_trips = with_nearest(repeat_rows(count_diffs, "surplus"), model)
    return missing_trips.select(
        key.alias("_id"), *PICKUP_SCHEMA.names, *CENTER_SCHEMA.names
    )
