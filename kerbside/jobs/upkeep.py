"""Maintenance jobs for the trip table. Run them while no stream is writing to it.

Each job persists the rows it removes before committing the table's new revision, and the old
revision stays current until then. A job that is interrupted, or fails on a concurrent write
conflict, loses no data and is safe to rerun.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.functions.general import null_as_false
from kerbside.model import ClusterModel
from kerbside.operators import rekeying
from kerbside.operators.lines import with_rejected_fields, get_rejected_rows
from kerbside.schemas import REJECTED_ROW_SCHEMA, TRIP_SCHEMA, enforce_schema
from kerbside.sources.folders import BatchLog
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.trip_table import STORED_TRIP_SCHEMA
from kerbside.workspace import cached, materialize


def backfill(
    table: KeyedTable, rows: DataFrame, model: ClusterModel, quarantine_path: str
) -> DataFrame:
    """Insert and return the pickups in the parsed file ``rows`` that are missing from the table.

    Rows without a timestamp or a valid location are quarantined. A second run inserts nothing.
    """
    revision = table.revision()
    with cached(with_rejected_fields(rows, rekeying.can_be_backfilled())) as parsed:
        BatchLog(table.spark, quarantine_path, REJECTED_ROW_SCHEMA).append(
            get_rejected_rows(parsed)
        )
        missing_trips = rekeying.build_backfill_trips(
            parsed, table.read(revision), model, revision.number
        )
        return enforce_schema(table.upsert_unique(missing_trips, revision), TRIP_SCHEMA)


def relabel(table: KeyedTable, model: ClusterModel, superseded_path: str) -> DataFrame:
    """Recompute each trip's cluster, centre and row key using ``model``.

    Returns the trips superseded in a key collision, which are saved to ``superseded_path``.
    """
    revision = table.revision()
    trips = materialize(rekeying.relabelled(table.read(revision), model), "relabelled")
    superseded_log = BatchLog(table.spark, superseded_path, STORED_TRIP_SCHEMA)
    superseded_trips = superseded_log.append(rekeying.find_superseded_trips(trips))
    table.replace(
        trips.join(superseded_trips.select("old_id"), "old_id", "anti"), revision
    )
    return superseded_trips


def expire(table: KeyedTable, archive: KeyedTable, cutoff: datetime) -> None:
    """Move trips picked up before ``cutoff`` to ``archive``, and compact the rest in key order."""
    revision = table.revision()
    trips = table.read(revision)
    is_expired = col("dt") < timestamp_ntz_literal(cutoff)
    archive.create_if_missing().upsert_unique(trips.filter(is_expired))
    table.replace(trips.filter(~null_as_false(is_expired)), revision)


def summarize_trip_stores(**stores: KeyedTable) -> DataFrame:
    """Return the trip count and key range for each named store and cluster."""
    store_dfs = [
        table.read().withColumn("store", lit(name)) for name, table in stores.items()
    ]
    return (
        reduce(DataFrame.unionByName, store_dfs)
        .groupBy("store", "cid")
        .agg(
            count("*").alias("trips"),
            F.min("_id").alias("first_id"),
            F.max("_id").alias("last_id"),
        )
    )
