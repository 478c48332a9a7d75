"""Rewrite a folder topic into segments to support size-limited batches in offset order.

Spark's file source reads whole files, oldest first. A topic's files can have any size and order,
so streams that need a record limit or offset ordering read this copy instead::

    size                       maximum number of records per segment
    lots/<batch_id>/*.parquet  segments for one batch of new files, ordered by modification time
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit

from kerbside.functions.general import integer_divide
from kerbside.operators.skew import with_running_aggregate
from kerbside.schemas import ENVELOPE_SCHEMA, POSITION_SCHEMA
from kerbside.sources import filesystem
from kerbside.sources.file_streams import stream_parquet
from kerbside.sources.folders import BatchId
from kerbside.sources.topics import FolderTopic
from kerbside.workspace import evaluated

# Approximate number of records per block when assigning sequence numbers.
_BLOCK_RECORDS = 1_000_000


@dataclass(frozen=True)
class SegmentStore:
    """A copy of ``topic`` stored in ``folder``, with at most ``size`` records per file."""

    spark: SparkSession
    topic: FolderTopic
    folder: str
    size: int

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        topic: FolderTopic,
        folder: str,
        max_records: int | None,
    ) -> SegmentStore:
        """Open the store in ``folder``, or create it with segments sized to fit the batch limit."""
        batch_limit = max_records or topic.segment_records
        if not filesystem.exists(spark, f"{folder}/size"):
            filesystem.make_folder(spark, f"{folder}/lots")
            files_per_batch = -(-batch_limit // topic.segment_records)
            filesystem.create_text_file(
                spark, f"{folder}/size", str(batch_limit // files_per_batch)
            )
        size = int(filesystem.read_text(spark, f"{folder}/size"))
        if max_records and max_records < size:
            raise ValueError(f"a cap below {size} records needs a new checkpoint")
        return cls(spark, topic, folder, size)

    def arrivals(self) -> DataFrame:
        """Stream all new topic files in one batch, since any of them may hold the lowest offsets."""
        return stream_parquet(
            self.spark, self.topic.path, ENVELOPE_SCHEMA, max_bytes=None
        )

    def stream(self, max_records: int | None) -> DataFrame:
        """Stream segments in order, limiting batches by ``max_records`` if set, otherwise by bytes."""
        max_files = max_records and max_records // self.size
        path_glob = f"{self.folder}/lots/*"
        return stream_parquet(
            self.spark, path_glob, ENVELOPE_SCHEMA, max_files, self.topic.batch_bytes
        )

    def has_lot(self, batch_id: BatchId) -> bool:
        """Return whether this batch from :meth:`arrivals` has already been written."""
        return filesystem.exists(self.spark, f"{self.folder}/lots/{batch_id}")

    def add_lot(self, records: DataFrame, batch_id: BatchId) -> None:
        """Split records into segments and commit them atomically, ordered after existing ones."""
        staging_path = f"{self.folder}/drafts/{filesystem.generate_unique_name()}"
        (
            _with_sequence_number(records)
            .repartitionByRange(integer_divide("number", self.size))
            .sortWithinPartitions("number")
            .select(*ENVELOPE_SCHEMA.names)
            .write.option("maxRecordsPerFile", self.size)
            .parquet(staging_path)
        )
        files = sorted(
            filesystem.matching(self.spark, f"{staging_path}/part-*"),
            key=_get_file_sort_key,
        )
        now = time.time_ns() // 1_000_000
        for millis, file in enumerate(files, start=now + 1):
            filesystem.set_modification_time(self.spark, file, millis)
        time.sleep(max(0.0, (now + len(files)) / 1000 - time.time()))
        filesystem.move(self.spark, staging_path, f"{self.folder}/lots/{batch_id}")


def _get_file_sort_key(file: str) -> tuple[int, ...]:
    """Parse the task number and per-task file counter from a part file's name."""
    return tuple(
        map(int, re.search(r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$", file).groups())
    )


def _with_sequence_number(records: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``number`` that interleaves topic partitions proportionally."""
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    agg_exprs = (
        min_offset.alias("first"),
        (max_offset - min_offset + 1).alias("span"),
        count("*").alias("records"),
    )
    # One row per topic partition.
    offset_ranges = evaluated(records.groupBy("msg_partition").agg(*agg_exprs))
    num_blocks = (
        1
        + sum(partition.records for partition in offset_ranges.collect())
        // _BLOCK_RECORDS
    )
    progress = (col("msg_offset") - col("first")) / col("span")
    progress_df = records.join(broadcast(offset_ranges), "msg_partition").select(
        *ENVELOPE_SCHEMA.names, progress.alias("progress"), lit(1).alias("one")
    )
    order = ["progress", *POSITION_SCHEMA.names]
    block = floor(col("progress") * num_blocks)
    numbered_df = with_running_aggregate(
        progress_df, "number", "sum", "one", keys=[], order=order, block=block
    )
    return numbered_df.fillna(0, "number")
