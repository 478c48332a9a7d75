"""Batch queries over the pickup topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.audits import (
    find_key_collisions,
    find_offset_gaps,
    summarize_topic_partitions,
)
from kerbside.operators.messages import (
    summarize_message_quality,
    parse_messages,
    register_parser,
)
from kerbside.operators.reconcile import compare_topic_with_table
from kerbside.plans.shared_sql import ENRICHED_MESSAGES, VALID_MESSAGES, PARSED_RECORDS
from kerbside.schemas import MESSAGE_SCHEMA, POSITION_SCHEMA
from kerbside.sources.dataset import Dataset


def parse_topic_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid messages into typed columns and register the ``parse_pickup`` SQL function.

    Rows keep their partition and offset, and resent messages are not deduplicated. See
    :func:`topic_message_quality` for counts of rejected messages and unparseable timestamps.
    """
    register_parser(spark)
    messages = parse_messages(Dataset(spark, folder).records())
    return messages.selectExpr(*POSITION_SCHEMA.names, *MESSAGE_SCHEMA.names)


PARSED_MESSAGES_SQL = (
    f"SELECT msg_partition, msg_offset, dt, lat, lon, base, rdt FROM {VALID_MESSAGES}"
)


def topic_message_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count each partition's valid messages, unparseable timestamps and rejections by reason."""
    return summarize_message_quality(Dataset(spark, folder).records())


MESSAGE_QUALITY_SQL = f"""
SELECT msg_partition,
    count(*) AS records,
    count(*) FILTER (reason IS NULL) AS valid,
    count(*) FILTER (reason IS NULL AND dt IS NULL) AS unreadable_times,
    count(*) FILTER (reason = 'empty') AS bad_empty,
    count(*) FILTER (reason = 'encoding') AS bad_encoding,
    count(*) FILTER (reason = 'fields') AS bad_fields,
    count(*) FILTER (reason = 'number') AS bad_number,
    count(*) FILTER (reason = 'range') AS bad_range
FROM {PARSED_RECORDS}
GROUP BY msg_partition
"""


def topic_partition_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each partition's size, offsets and send times to check for partition skew."""
    return summarize_topic_partitions(Dataset(spark, folder).records())


PARTITION_EXTENTS_SQL = """
SELECT msg_partition, count(*) AS records,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - records AS lost,
    min(msg_timestamp) AS oldest, max(msg_timestamp) AS newest
FROM topic_records
GROUP BY msg_partition
"""


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find row keys shared by distinct pickups, where an upsert would silently keep only one.

    Keys collide when two pickups in the same cluster are sent in the same millisecond. For each
    key, ``trips`` counts distinct pickups and ``records`` counts all messages.
    """
    data = Dataset(spark, folder)
    return find_key_collisions(data.records(), data.model())


KEY_COLLISIONS_SQL = f"""
SELECT _id, count(DISTINCT (dt, lat, lon, base)) AS trips, count(*) AS records
FROM {ENRICHED_MESSAGES}
GROUP BY _id
HAVING trips > 1
"""


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset ranges missing from the topic, which streams skip without failing.

    Each row gives a gap's first and last offset and the send times of the adjacent records, which
    bound the period to backfill.
    """
    return find_offset_gaps(Dataset(spark, folder).records())


OFFSET_GAPS_SQL = """
SELECT msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS lost,
    lag(msg_timestamp) OVER in_order AS before_time,
    msg_timestamp AS after_time
FROM topic_records
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY lost > 0
"""


def reconcile_topic_with_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored, mismatched, missing and invalid messages per partition.

    The reverse timestamp is the only join key, so the check remains valid after a model change.
    Each status includes its offset range, which gives the starting point for a replay.
    """
    data = Dataset(spark, folder)
    return compare_topic_with_table(data.records(), data.trips())


TOPIC_TABLE_RECONCILIATION_SQL = f"""
WITH partners AS (
    SELECT *, _id[instr(_id, '_') + 1:] AS rdt FROM stored_trips WHERE contains(_id, '_')),
judged AS (
    SELECT msg_partition, msg_offset, CASE
        WHEN reason IS NOT NULL THEN 'invalid'
        WHEN NOT EXISTS (FROM partners p WHERE p.rdt = m.rdt) THEN 'missing'
        WHEN EXISTS (
            FROM partners p
            WHERE p.rdt = m.rdt AND p.dt IS NOT DISTINCT FROM m.dt
                AND p.lat = m.lat AND p.lon = m.lon AND p.base = m.base) THEN 'stored'
        ELSE 'differs' END AS status
    FROM {PARSED_RECORDS} m)
SELECT msg_partition, status,
    count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM judged
GROUP BY ALL
"""
