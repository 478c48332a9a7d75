"""Reading, validating, publishing and ingesting the delivered pickup files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.jobs.publishing import publish_lines, publish_unsent
from kerbside.operators.audits import audit_file_quality
from kerbside.operators.publishing import split_reverse_timestamp
from kerbside.operators.reconcile import compare_files_with_topic
from kerbside.plans.shared_sql import (
    FILE_ROWS,
    HAS_VALID_COORDINATES,
    build_nearest_center_sql,
)
from kerbside.sources.dataset import Dataset
from kerbside.sources.pickup_files import repack_files, restore_files
from kerbside.sources.topics import FolderTopic
from kerbside.streaming.file_ingest import count_ingested_pickups, start_file_ingest
from kerbside.streaming.runs import StreamRunConfig, finish
from kerbside.workspace import create_scratch_dir


def read_pickup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived lines as CSV files with headers, keeping rows but nulling malformed fields.

    Headers and blank lines are skipped. Coordinates are not range-checked here, so downstream
    steps can distinguish unparseable values from out-of-range ones.
    """
    files = repack_files(
        Dataset(spark, folder).lines(), f"{create_scratch_dir(spark, 'files')}/csv"
    )
    return files.pickups(spark)


FILE_PICKUPS_SQL = f"SELECT dt, lat, lon, base FROM {FILE_ROWS}"


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per file with an invalid time, invalid location or no base, as a pre-training check.

    A row can fail several checks. ``first_dt`` and ``last_dt`` help detect incorrect clocks.
    """
    return audit_file_quality(Dataset(spark, folder).lines())


FILE_QUALITY_SQL = f"""
SELECT file_name,
    count(present) AS data_rows,
    count(present) FILTER (dt IS NULL) AS bad_time,
    count(present) FILTER (({HAS_VALID_COORDINATES}) IS NOT TRUE) AS bad_location,
    count(present) FILTER (base IS NULL) AS no_base,
    min(dt) AS first_dt,
    max(dt) AS last_dt
FROM (SELECT DISTINCT file_name FROM pickup_lines)
LEFT JOIN (SELECT *, true AS present FROM {FILE_ROWS}) USING (file_name)
GROUP BY file_name
"""


def publish_files_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every non-header line with a reverse timestamp, and read the topic back.

    Lines are sent unchanged; validation is left to the consumer. Each result row is a message,
    split into the line (``body``) and its reverse timestamp (``rdt``).
    """
    topic = FolderTopic(f"{create_scratch_dir(spark, 'publish')}/pickups")
    publish_lines(Dataset(spark, folder).lines(), topic)
    return split_reverse_timestamp(topic.read(spark))


def resend_missing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the lines missing from a copy of the topic, and read back only the new messages.

    A line is sent until its count in the topic reaches its count in the files. Each message gets
    a unique reverse timestamp (``rdt``), so it cannot overwrite a stored trip.
    """
    dataset = Dataset(spark, folder)
    topic = FolderTopic(f"{create_scratch_dir(spark, 'resend')}/pickups")
    topic.publish(dataset.records())
    is_new_message = col("msg_offset") >= topic.next_offset(spark)
    publish_unsent(dataset.lines(), topic)
    return split_reverse_timestamp(topic.read(spark).filter(is_new_message))


def reconcile_files_with_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines per file that were never published, or published too few or too many times.

    Messages don't include their source file, so lines are matched by text, comparing the count
    across all files with the count in the topic.
    """
    dataset = Dataset(spark, folder)
    return compare_files_with_topic(dataset.lines(), dataset.records())


FILE_TOPIC_RECONCILIATION_SQL = """
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY line_text) AS due FROM pickup_lines WHERE line_no <> 1),
bodies AS (
    SELECT regexp_replace(text, ',[^,]*$', '') AS line_text, count(*) AS sent
    FROM (SELECT try(decode(msg_value)) AS text FROM topic_records)
    WHERE contains(text, ',')
    GROUP BY ALL)
SELECT file_name,
    count(due) AS data_lines,
    count(due) FILTER (sent IS NULL) AS never_sent,
    count(due) FILTER (sent < due) AS under_sent,
    count(due) FILTER (sent > due) AS over_sent
FROM (SELECT DISTINCT file_name FROM pickup_lines)
LEFT JOIN lines USING (file_name)
LEFT JOIN bodies USING (line_text)
GROUP BY file_name
"""


def stream_ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived files to a watched folder, ingest them and count the resulting rows.

    The table is partitioned by pickup date. The result has one row per date and cluster, with its
    pickup and source file counts; a high file count indicates a lot of late-arriving data.
    """
    dataset = Dataset(spark, folder)
    work_dir = create_scratch_dir(spark, "ingest")
    files = restore_files(dataset.lines(), f"{work_dir}/inbox")
    run_config = StreamRunConfig(f"{work_dir}/checkpoint")
    finish(
        start_file_ingest(
            spark, files, dataset.model(), f"{work_dir}/pickups", run_config
        )
    )
    return count_ingested_pickups(spark, f"{work_dir}/pickups")


INGESTED_COUNTS_SQL = f"""
SELECT dt::DATE AS pickup_date, cid, count(*) AS pickups, count(DISTINCT file_name) AS files
FROM {build_nearest_center_sql(f"(SELECT * FROM {FILE_ROWS} WHERE {HAS_VALID_COORDINATES})")}
GROUP BY ALL
"""
