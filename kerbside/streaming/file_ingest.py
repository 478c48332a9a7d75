"""Streaming ingestion of pickup files from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, to_date
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.geo import is_valid_location
from kerbside.model import ClusterModel
from kerbside.operators.assign import with_nearest
from kerbside.schemas import (
    DATE,
    LABELLED_PICKUP_SCHEMA,
    REJECTED_ROW_SCHEMA,
    STRING,
    build_schema,
)
from kerbside.sources.pickup_files import PickupFiles
from kerbside.streaming.outputs import SplitOutput
from kerbside.streaming.runs import StreamRunConfig


def open_ingest_output(path: str) -> SplitOutput:
    """Return the output written by :func:`start_file_ingest`."""
    return SplitOutput(
        path,
        accepted_schema=build_schema(
            LABELLED_PICKUP_SCHEMA, file_name=STRING, pickup_date=DATE
        ),
        quarantined_schema=REJECTED_ROW_SCHEMA,
        partition_by=("pickup_date",),
    )


def start_file_ingest(
    spark: SparkSession,
    files: PickupFiles,
    model: ClusterModel,
    path: str,
    run: StreamRunConfig,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each new file's labelled rows exactly once to a table partitioned by pickup date.

    Rows without a valid location are quarantined with their raw field values.
    """
    labelled_df = with_nearest(files.stream(spark, max_files), model)
    pickups = labelled_df.withColumn("pickup_date", to_date("dt"))
    return run.start(
        spark,
        open_ingest_output(path).writer(pickups, is_valid_location()),
        "file_ingest",
    )


def count_ingested_pickups(spark: SparkSession, path: str) -> DataFrame:
    """Count ingested pickups and distinct source files per pickup date and cluster."""
    counts = count("*").alias("pickups"), count_distinct("file_name").alias("files")
    return (
        open_ingest_output(path)
        .accepted(spark)
        .groupBy("pickup_date", "cid")
        .agg(*counts)
    )
