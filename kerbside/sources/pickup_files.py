"""Headed CSV files of pickups: ``dt,lat,lon,base``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    substr,
    trim,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from kerbside.functions.general import integer_divide
from kerbside.operators.lines import CSV_OPTIONS, data_lines, with_typed_fields
from kerbside.schemas import (
    PICKUP_SCHEMA,
    RAW_PICKUP_SCHEMA,
    STRING,
    enforce_schema,
    build_schema,
)
from kerbside.sources import filesystem
from kerbside.sources.file_streams import limit_batch_size
from kerbside.workspace import materialize

HEADER = ",".join(PICKUP_SCHEMA.names)

# Maximum encoded file name length that fits in a partition directory name after Spark escapes it.
_MAX_ENCODED_NAME = 120
# Lookup table for longer names. The leading underscore excludes it from scans of the CSV files.
_LONG_NAMES_PATH = "_long/names"
_LONG_NAME_SCHEMA = build_schema(piece=STRING, file_name=STRING)
# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class PickupFiles:
    """A file, directory or glob pattern of CSV files with headers.

    Any standard line ending is accepted unless ``line_end`` is set. ``named_by_folder`` selects
    the partitioned layout written by :func:`restore_files`.
    """

    path: str
    line_end: str | None = None
    named_by_folder: bool = False

    def pickups(self, spark: SparkSession) -> DataFrame:
        """Read one row per data line, with only the four typed pickup columns."""
        return enforce_schema(self.read(spark), PICKUP_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read one row per data line: ``file_name``, the raw fields and the four typed columns."""
        return self._rows(spark, spark.read)

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        """Stream files as they arrive, with the same columns as :meth:`read`."""
        return self._rows(spark, limit_batch_size(spark.readStream, max_files))

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all lines, including headers and blank lines, in the line archive schema.

        Lines get sequential IDs within each file split. The IDs are materialized before use so
        that a task retry cannot change the line numbers.
        """
        lines_df = spark.read.text(self.path, lineSep=self.line_end).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
        lines_df = materialize(lines_df, "lines")
        running_count = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split")
        )
        offsets_df = (
            lines_df.groupBy("file_name", "split")
            .agg(F.max("serial").alias("last_serial"), count("*").alias("lines"))
            .select(
                "file_name",
                "split",
                (running_count - col("last_serial")).alias("shift"),
            )
        )
        return lines_df.join(offsets_df, ["file_name", "split"]).select(
            "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
        )

    def _rows(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        schema = (
            build_schema(RAW_PICKUP_SCHEMA, piece=STRING)
            if self.named_by_folder
            else RAW_PICKUP_SCHEMA
        )
        if self.line_end:
            reader = reader.option("lineSep", self.line_end)
        raw_df = (
            reader.schema(schema).options(header=True, **CSV_OPTIONS).csv(self.path)
        )
        file_name = col("_metadata.file_name")
        if self.named_by_folder:
            file_name = url_decode(substr("piece", instr("piece", "-") + 1))
            if filesystem.exists(
                spark, lookup_path := f"{self.path}/{_LONG_NAMES_PATH}"
            ):
                raw_df = raw_df.join(
                    spark.read.schema(_LONG_NAME_SCHEMA).parquet(lookup_path),
                    "piece",
                    "left",
                )
                file_name = coalesce("file_name", file_name)
        return with_typed_fields(
            raw_df.select(file_name.alias("file_name"), *RAW_PICKUP_SCHEMA.names)
        )


def restore_files(
    lines_df: DataFrame, folder: str, piece_lines: int = 200_000
) -> PickupFiles:
    """Restore archived lines to CSV files with headers, in directories named after the originals.

    Large files are split into chunks of ``piece_lines``, each with a header, to spread the write
    across tasks. Names too long for a directory are hashed and recorded in a lookup table.
    """
    encoded_name = url_encode("file_name")
    is_long_name = length(encoded_name) > _MAX_ENCODED_NAME
    safe_name = when(is_long_name, sha2(encoded_name, 256)).otherwise(encoded_name)
    partition_key = concat_ws("-", integer_divide("line_no", piece_lines), safe_name)
    is_first_line = (
        row_number().over(Window.partitionBy("piece").orderBy("line_no")) == 1
    )
    output_df = (
        data_lines(lines_df)
        .withColumn("piece", partition_key)
        .withColumn("line_text", _format_output_line(is_first_line))
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "line_text")
    )
    output_df.write.option("maxRecordsPerFile", 0).partitionBy("piece").text(folder)
    long_names_df = (
        data_lines(lines_df)
        .filter(is_long_name)
        .select(partition_key.alias("piece"), "file_name")
    )
    if not long_names_df.isEmpty():
        long_names_df.distinct().write.parquet(f"{folder}/{_LONG_NAMES_PATH}")
    return PickupFiles(folder, line_end="\n", named_by_folder=True)


def repack_files(lines_df: DataFrame, folder: str) -> PickupFiles:
    """Write archived lines as large CSV files with headers, one per task, without a shuffle."""
    is_first_line = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    output_df = data_lines(lines_df).select(
        _format_output_line(is_first_line).alias("line_text")
    )
    output_df.write.option("maxRecordsPerFile", 0).text(folder)
    return PickupFiles(folder, line_end="\n")


def _format_output_line(is_first_line: Column) -> Column:
    """Format an archived line for output, prepending the header to the first line of a file."""
    line = col("line_text")
    # Spark's reader would treat a line of only tabs or other control characters as blank and skip it.
    looks_blank = (line < "!") & (trim(line) != "") & ~line.rlike(r"[^\x00-\x20]")
    line = when(looks_blank, concat(line, lit(","))).otherwise(line)
    return when(is_first_line, concat(lit(f"{HEADER}\n"), line)).otherwise(line)
