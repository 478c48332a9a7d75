"""JSON output for consumers outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.skew import salted_sort
from kerbside.schemas import LABELLED_PICKUP_SCHEMA, enforce_schema

# Spark's defaults would truncate timestamps to milliseconds and omit null fields.
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
JSON_READ_OPTIONS = {"mode": "FAILFAST"}


def export_json(labelled_df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write labelled pickups as JSON Lines to a new directory, by ascending ``dt``, nulls first.

    Reading the files in name order yields the whole export in time order. ``single_file`` writes
    all rows in one task, so use it only for exports that fit on one machine.
    """
    export_df = enforce_schema(labelled_df, LABELLED_PICKUP_SCHEMA)
    if single_file:
        sorted_df = export_df.repartition(1).sortWithinPartitions("dt")
    else:
        sorted_df = salted_sort(export_df, "dt")
    sorted_df.write.options(maxRecordsPerFile=0, **JSON_WRITE_OPTIONS).json(folder)


def read_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled pickups from a JSON export, failing on malformed records."""
    return (
        spark.read.schema(LABELLED_PICKUP_SCHEMA)
        .options(**JSON_READ_OPTIONS)
        .json(folder)
    )
