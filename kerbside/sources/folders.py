"""Atomic Parquet outputs.

Each write goes to its own directory and is committed by Spark's ``_SUCCESS`` marker or by a rename
to its final path. Nothing is overwritten or deleted, so partial writes are never visible and
long-running readers keep a consistent snapshot.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.schemas import enforce_schema
from kerbside.sources import filesystem
from kerbside.workspace import create_local_df

_SUCCESS_MARKER = "_SUCCESS"


class BatchId(NamedTuple):
    """A micro-batch identifier, stable across retries and scoped to one checkpoint."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:010d}"


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def _write_with_marker(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    # Some clusters disable the success marker or use a committer that does not write one.
    if not filesystem.exists(df.sparkSession, f"{folder}/{_SUCCESS_MARKER}"):
        filesystem.create_text_file(df.sparkSession, f"{folder}/{_SUCCESS_MARKER}", "")


@dataclass(frozen=True)
class VersionedOutput:
    """An output replaced on each run, with versions in ``v<number>-<attempt>`` directories."""

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the latest committed version's path, if any. Earlier versions are obsolete."""
        marker = filesystem.last_matching(
            self.spark, f"{self.path}/v[0-9]*-*/{_SUCCESS_MARKER}"
        )
        return posixpath.dirname(marker) if marker else None

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the new current version and read it back."""
        current_name = posixpath.basename(self.current() or "v0")
        next_version = int(current_name.removeprefix("v").partition("-")[0]) + 1
        version_dir = (
            f"{self.path}/v{next_version:010d}-{filesystem.generate_unique_name()}"
        )
        _write_with_marker(df, version_dir, partition_by)
        return enforce_schema(
            read_folders(self.spark, [version_dir], df.schema), df.schema
        )


@dataclass(frozen=True)
class BatchLog:
    """An output that each run or micro-batch appends to, in ``<batch>/<attempt>`` directories."""

    spark: SparkSession
    path: str
    schema: StructType

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether any write attempt for this micro-batch has been committed."""
        return bool(
            filesystem.matching(self.spark, f"{self.path}/{batch}/*/{_SUCCESS_MARKER}")
        )

    def append(self, df: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append ``df`` and read it back. Appends with the same batch ID are idempotent."""
        attempt_dir = f"{self.path}/{batch or filesystem.generate_unique_name()}/{filesystem.generate_unique_name()}"
        _write_with_marker(enforce_schema(df, self.schema), attempt_dir)
        return read_folders(self.spark, [attempt_dir], self.schema)

    def read(self) -> DataFrame:
        """Read all batches committed so far, using one attempt per batch."""
        markers = filesystem.matching(self.spark, f"{self.path}/*/*/{_SUCCESS_MARKER}")
        attempt_dirs = map(posixpath.dirname, markers)
        attempt_by_batch = {posixpath.dirname(path): path for path in attempt_dirs}
        return read_folders(self.spark, list(attempt_by_batch.values()), self.schema)


@dataclass(frozen=True)
class AppendOnlyFolder:
    """An append-only micro-batch sink that can be read as a plain Parquet directory.

    Each batch is staged under ``drafts`` and renamed into ``rows``, as a file if it has only one
    part. Where renames are atomic, readers see only complete batches and need no marker or log.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def create_if_missing(self) -> AppendOnlyFolder:
        """Initialize the directory with an empty batch so that readers can discover its schema."""
        if not self.has_batch(schema_batch := BatchId("columns", 0)):
            filesystem.make_folder(self.spark, f"{self.path}/rows")
            self.append(create_local_df(self.spark, [], self.schema), schema_batch)
        return self

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether this micro-batch has been appended."""
        return filesystem.exists(self.spark, f"{self.path}/rows/{batch}.parquet")

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Append ``df``, which must match the declared schema exactly."""
        staging_dir = f"{self.path}/drafts/{filesystem.generate_unique_name()}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(staging_dir)
        first_part, *other_parts = filesystem.matching(
            self.spark, f"{staging_dir}/part-*"
        )
        filesystem.move(
            self.spark,
            staging_dir if other_parts else first_part,
            f"{self.path}/rows/{batch}.parquet",
        )

    def offer_as(self, view_name: str, columns: Sequence[str], condition: str) -> None:
        """Register a filtered temp view. It is stored as SQL text, so each query relists files."""
        data_dir = filesystem.qualify_path(self.spark, f"{self.path}/rows")
        view_name, data_dir = (
            "`" + name.replace("`", "``") + "`" for name in (view_name, data_dir)
        )
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS SELECT {', '.join(columns)} "
            f"FROM parquet.{data_dir} WITH (recursiveFileLookup = true) WHERE {condition}"
        )
