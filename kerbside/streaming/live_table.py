"""A named table of enriched trips that can be queried with SQL while its stream is running."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.messages import enrich, validate_messages
from kerbside.schemas import (
    POSITION_SCHEMA,
    STRING,
    TRIP_SCHEMA,
    enforce_schema,
    build_schema,
)
from kerbside.sources.folders import BatchId, AppendOnlyFolder
from kerbside.sources.model_store import load_model
from kerbside.sources.topics import KafkaTopic, Topic
from kerbside.streaming.runs import StreamRunConfig, foreach_batch_writer

# Read small batches from a broker, since latency matters more than throughput for a dashboard.
BROKER_BATCH_RECORDS = 100

# Coalesce each batch to a single file when its record limit is at or below this threshold.
_MAX_SINGLE_FILE_RECORDS = 100_000

_RECORD_SCHEMA = build_schema(TRIP_SCHEMA, POSITION_SCHEMA, reason=STRING)

_PANELS_SQL = """
WITH counts AS (
    SELECT day(dt) AS dom, hour(dt) AS hr, base, cid, count(*) AS pickups
    FROM IDENTIFIER(:table)
    GROUP BY ALL
)
SELECT
    concat_ws('_',
        IF(grouping(dom) = 0, 'day', NULL),
        IF(grouping(hr) = 0, 'hour', NULL),
        IF(grouping(base) = 0, 'base', NULL),
        IF(grouping(cid) = 0, 'cluster', NULL)) AS report,
    dom, hr, base, cid, sum(pickups) AS pickups
FROM counts
GROUP BY GROUPING SETS ((hr, cid), (cid), (hr), (dom, cid), (base, cid))
"""

_PROGRESS_SQL = """
SELECT msg_partition, cid, max(max(msg_offset)) OVER (PARTITION BY msg_partition) AS read_to,
    count(*) AS records
FROM (
    SELECT msg_partition, msg_offset, cid FROM IDENTIFIER(:table)
    UNION ALL
    SELECT msg_partition, msg_offset, NULL FROM IDENTIFIER(:table || '_invalid'))
GROUP BY msg_partition, cid
"""


def query_dashboard_panels(spark: SparkSession, name: str) -> DataFrame:
    """Count pickups by (hour, cluster), cluster, hour, (day, cluster) and (base, cluster).

    All five panels come from a single scan of one live table snapshot, so their totals agree.
    """
    return spark.sql(_PANELS_SQL, {"table": name})


def progress(spark: SparkSession, name: str) -> DataFrame:
    """Count records by partition and cluster (null if invalid), with each partition's max offset."""
    return spark.sql(_PROGRESS_SQL, {"table": name})


@dataclass(frozen=True)
class LiveTable:
    """An append-only table and its streaming query. As a context manager, stops the query on exit."""

    spark: SparkSession
    name: str
    query: StreamingQuery

    def preview(self, num_rows: int = 10) -> list[Row]:
        """Return up to ``num_rows`` rows, in no particular order."""
        return self.spark.table(self.name).take(num_rows)

    def dashboard(self) -> DataFrame:
        """Run :func:`query_dashboard_panels` on the table's current contents."""
        return query_dashboard_panels(self.spark, self.name)

    def catch_up(self) -> None:
        """Block until all records published so far have been written to the table."""
        self.query.processAllAvailable()

    def __enter__(self) -> LiveTable:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.query.stop()


def start_live_table(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    name: str,
    path: str,
    run: StreamRunConfig,
    after_batch: Callable[[], object] = lambda: None,
) -> LiveTable:
    """Append every valid message, with its key, centre, partition and offset, to table ``name``.

    Queries against the table in this session see all batches committed so far. ``<name>_invalid``
    holds the partition, offset and ``reason`` of invalid records. Rows are stored in files at
    ``path`` rather than the memory sink, so the table is not limited by driver memory.
    ``after_batch`` is called after each commit and blocks the next batch until it returns.
    """
    if isinstance(topic, KafkaTopic) and run.max_records is None:
        run = replace(run, max_records=BROKER_BATCH_RECORDS)
    records, run = run.reading(spark, topic)
    model = load_model(spark, model_folder)
    enriched_df = enforce_schema(
        enrich(validate_messages(records), model, most_rows=run.max_records),
        _RECORD_SCHEMA,
    )
    if run.max_records and run.max_records <= _MAX_SINGLE_FILE_RECORDS:
        enriched_df = enriched_df.coalesce(1)

    folder = AppendOnlyFolder(spark, path, _RECORD_SCHEMA).create_if_missing()
    folder.offer_as(
        name, [*TRIP_SCHEMA.names, *POSITION_SCHEMA.names], "reason IS NULL"
    )
    folder.offer_as(
        f"{name}_invalid", [*POSITION_SCHEMA.names, "reason"], "reason IS NOT NULL"
    )

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        folder.append(batch, batch_id)
        after_batch()

    return LiveTable(
        spark,
        name,
        run.start(
            spark,
            foreach_batch_writer(enriched_df, write_batch, folder.has_batch),
            name,
        ),
    )
