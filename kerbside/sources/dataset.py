"""Access to the six Parquet tables that the built-in queries read from a data directory."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside.model import ClusterModel
from kerbside.operators.sampling import with_archive_random
from kerbside.schemas import PICKUP_SCHEMA, PICKUP_LINE_SCHEMA
from kerbside.sources.file_streams import stream_parquet
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.model_store import load_model
from kerbside.sources.topics import FolderTopic
from kerbside.sources.trip_table import load_trips, open_trip_table

_MAX_BATCH_RECORDS = 10**9


@dataclass(frozen=True)
class Dataset:
    """Tables stored at ``<folder>/<name>.parquet``, each as a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def pickups(self) -> DataFrame:
        """Read the typed pickup archive."""
        return self.spark.read.schema(PICKUP_SCHEMA).parquet(self.path("pickups"))

    def drawn_pickups(self) -> DataFrame:
        """Read the pickup archive and add a reproducible random ``draw`` column."""
        return with_archive_random(self.pickups(), self.path("pickups"))

    def pickup_stream(self) -> DataFrame:
        """Read the pickup archive as a file stream."""
        return stream_parquet(self.spark, self.path("pickups"), PICKUP_SCHEMA)

    def lines(self) -> DataFrame:
        """Read the line archive, which has one row per line of the source CSV files."""
        return self.spark.read.schema(PICKUP_LINE_SCHEMA).parquet(
            self.path("pickup_lines")
        )

    def topic(self) -> FolderTopic:
        """Open the dump of the pickup topic."""
        return FolderTopic(self.path("topic_records"))

    def records(self) -> DataFrame:
        """Read the pickup topic's records as a batch DataFrame."""
        return self.topic().read(self.spark)

    def cap_for(self, batches: int) -> int:
        """Return the batch size that splits the topic into ``batches``, capped at the maximum."""
        return min(
            max(1, math.ceil(self.records().count() / batches)), _MAX_BATCH_RECORDS
        )

    def trips(self) -> DataFrame:
        """Read the keyed table of enriched trips."""
        return load_trips(self.spark, self.path("stored_trips"))

    def writable_trips(self, path: str) -> KeyedTable:
        """Create a writable clone of the stored trips at ``path``. The source is never modified."""
        table = open_trip_table(self.spark, path)
        source_path = self.path("stored_trips")
        if open_trip_table(self.spark, source_path).exists():
            return table.create(self.trips())
        return table.create_over(source_path)

    def model(self) -> ClusterModel:
        """Load the current cluster model."""
        return load_model(self.spark, self.path("centers"))

    def fine_model(self) -> ClusterModel:
        """Load the fine-grained model, which has many small zones."""
        return load_model(self.spark, self.path("fine_centers"))
