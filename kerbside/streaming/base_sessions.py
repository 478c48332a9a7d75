"""Streaming sessionization of pickups per base, to identify shifts and outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.sessions import (
    SESSION_SCHEMA,
    compute_session_changes,
    build_partial_sessions,
    build_session_overlap_filter,
)
from kerbside.sources.folders import BatchId
from kerbside.sources.keyed_table import DELETED_COLUMN, KeyedTable
from kerbside.streaming.runs import StreamRunConfig, foreach_batch_writer
from kerbside.workspace import cached


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the session table maintained by :func:`start_base_sessions`."""
    return KeyedTable(spark, path, SESSION_SCHEMA, key=("base", "first_dt"))


def start_base_sessions(
    pickups: DataFrame,
    path: str,
    run: StreamRunConfig,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain one row per session, open or closed. Inactivity longer than ``gap`` ends a session.

    Spark's session windows can only emit sessions closed by a watermark, or all sessions in every
    batch. This job uses the table as its state instead: each batch reads and rewrites only the
    sessions it could affect. A late pickup that merges two sessions deletes the later one's row.
    """
    table = sessions_table(pickups.sparkSession, path).create_if_missing()

    def upsert_sessions(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(build_partial_sessions(batch, gap)) as partial_sessions:
            changes = compute_session_changes(
                table.read(narrow=build_session_overlap_filter(partial_sessions, gap)),
                partial_sessions,
                gap,
            )
            table.upsert(
                changes.withColumnRenamed("absorbed", DELETED_COLUMN), batch_id
            )

    writer = foreach_batch_writer(
        pickups.select("base", "dt"), upsert_sessions, table.has_batch
    )
    return run.start(pickups.sparkSession, writer, "base_sessions")
