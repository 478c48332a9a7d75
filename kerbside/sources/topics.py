"""Message topics backed by Kafka or by a folder of Parquet files.

Both use the same seven-column envelope schema, so jobs can use them interchangeably.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.clock import from_epoch_millis
from kerbside.schemas import ENVELOPE_SCHEMA, enforce_schema
from kerbside.sources import filesystem
from kerbside.sources.file_streams import FOLDER_BATCH_BYTES, stream_parquet

# Default maximum number of records per micro-batch when reading from a broker.
BROKER_BATCH_RECORDS = 1000


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. The Spark ``connector`` must be on the classpath."""

    servers: str
    name: str
    group_id: str | None = None
    connector: str = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently retained in the topic."""
        return _from_kafka(
            spark.read.load(format=self.connector, **self._source_options())
        )

    def stream(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        """Stream the topic from its earliest offsets, without failing on data loss."""
        batch_limit = max_records or BROKER_BATCH_RECORDS
        reader = spark.readStream.option("maxOffsetsPerTrigger", batch_limit)
        return _from_kafka(reader.load(format=self.connector, **self._source_options()))

    def create(self, spark: SparkSession) -> KafkaTopic:
        """Do nothing, since Kafka topics are created by the broker or its administrator."""
        return self

    def next_offset(self, spark: SparkSession) -> int:
        """Return 0, since the broker assigns offsets and ignores any set by the producer."""
        return 0

    def publish(self, records: DataFrame) -> None:
        """Publish the records' keys and values to the topic."""
        _to_kafka(records).write.save(
            format=self.connector, mode="append", **self._sink_options()
        )

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return an at-least-once stream writer. A retried batch may produce duplicates."""
        return (
            _to_kafka(records)
            .writeStream.format(self.connector)
            .options(**self._sink_options())
        )

    def _source_options(self) -> dict[str, str]:
        group_options = {"kafka.group.id": self.group_id} if self.group_id else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        } | group_options

    def _sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


def _from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("topic"),
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        from_epoch_millis(unix_millis("timestamp")).alias("msg_timestamp"),
        col("timestampType").alias("msg_timestamp_type"),
    )


def _to_kafka(records: DataFrame) -> DataFrame:
    return records.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of at most ``segment_records`` envelopes each.

    Records retain the partition, offset and timestamp they were published with. Files are streamed
    whole, oldest first; see :mod:`~kerbside.sources.segments` for record limits and offset order.
    """

    path: str
    segment_records: int = 1_000_000
    batch_bytes: int | None = FOLDER_BATCH_BYTES

    @property
    def name(self) -> str:
        """The topic name, taken from the folder name."""
        return posixpath.basename(self.path.rstrip("/"))

    def create(self, spark: SparkSession) -> FolderTopic:
        """Create the folder so that a stream can start before anything is published."""
        filesystem.make_folder(spark, self.path)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the folder."""
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its oldest file, limiting each micro-batch to ``batch_bytes``."""
        return stream_parquet(
            spark, self.path, ENVELOPE_SCHEMA, max_bytes=self.batch_bytes
        )

    def next_offset(self, spark: SparkSession) -> int:
        """Return the maximum offset across all partitions plus one, or 0 if the topic is empty."""
        return (
            self.read(spark)
            .select(coalesce(F.max("msg_offset") + 1, lit(0)))
            .first()[0]
        )

    def publish(self, records: DataFrame) -> None:
        """Append the records as new segments."""
        writer = self._envelopes(records).write.option(
            "maxRecordsPerFile", self.segment_records
        )
        writer.parquet(self.path, mode="append")

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return an exactly-once stream writer. It must be the folder's only writer."""
        writer = self._envelopes(records).writeStream.format("parquet")
        return writer.options(path=self.path, maxRecordsPerFile=self.segment_records)

    def _envelopes(self, records: DataFrame) -> DataFrame:
        return enforce_schema(
            records.withColumn("topic", lit(self.name)), ENVELOPE_SCHEMA
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/topic[?group=id]``; treat other addresses as folders."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FolderTopic(address)
    name = parts.path.removeprefix("/")
    if not parts.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(parts.netloc, name, parse_qs(parts.query).get("group", [None])[0])
