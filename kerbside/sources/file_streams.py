"""File sources for Structured Streaming."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbside.sources import filesystem

# Maximum bytes per micro-batch, so that a large backlog is processed in checkpointed increments.
FOLDER_BATCH_BYTES = 256 * 2**30


def limit_batch_size(
    reader: DataStreamReader,
    max_files: int | None,
    max_bytes: int | None = FOLDER_BATCH_BYTES,
) -> DataStreamReader:
    """Limit each micro-batch by file count if ``max_files`` is set, otherwise by bytes."""
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    max_bytes: int | None = FOLDER_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = limit_batch_size(spark.readStream.schema(schema), max_files, max_bytes)
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so match the single file with a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.parquet(path)
