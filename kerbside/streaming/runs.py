"""Streaming query lifecycle helpers and exactly-once micro-batch writes."""

from __future__ import annotations

import hashlib
import math
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.sources import filesystem
from kerbside.sources.folders import BatchId
from kerbside.sources.segments import SegmentStore
from kerbside.sources.topics import KafkaTopic, Topic

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Keep state that grows with the data off-heap, and checkpoint only its changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.02

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRunConfig:
    """Configuration for running a streaming query.

    ``checkpoint`` is a directory unique to the query; a new one starts at the earliest record.
    With a trigger ``interval`` such as ``"10 seconds"`` the query runs until stopped; otherwise it
    processes the available data and terminates. ``max_records`` limits the micro-batch size.
    ``segments`` is set by :meth:`reading`.
    """

    checkpoint: str
    interval: str | None = None
    max_records: int | None = None
    name: str | None = None
    segments: SegmentStore | None = None

    def __post_init__(self) -> None:
        if self.max_records is not None and self.max_records < 1:
            raise ValueError("a batch must be allowed at least one record")

    def reading(
        self, spark: SparkSession, topic: Topic, in_order: bool = False
    ) -> tuple[DataFrame, StreamRunConfig]:
        """Return the topic as a stream limited by ``max_records``, and the config to start it with.

        With ``max_records`` or ``in_order``, each partition is read in offset order. A file-based
        topic is then read from a segmented copy stored alongside the checkpoint data.
        """
        if isinstance(topic, KafkaTopic):
            return topic.stream(spark, self.max_records), self
        segments_dir = f"{self.checkpoint}/segments"
        if not filesystem.exists(spark, segments_dir):
            if not (self.max_records or in_order):
                return topic.stream(spark), self
            if filesystem.exists(spark, f"{self.checkpoint}/offsets"):
                raise ValueError(
                    "this stream began with whole files; a cap needs a new checkpoint"
                )
        segments = SegmentStore.open(spark, topic, segments_dir, self.max_records)
        return segments.stream(self.max_records), replace(self, segments=segments)

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        job_name: str,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start ``writer``. The query name defaults to ``job_name`` plus a checkpoint path hash."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        name = (
            self.name
            or f"{job_name}_{hashlib.sha256(self.checkpoint.encode()).hexdigest()[:8]}"
        )
        writer = writer.queryName(name).option("checkpointLocation", self.checkpoint)

        if self.segments:
            finish(_start_segment_stream(self.segments, None))
        with _temporary_conf(spark, _ROCKSDB_STATE_CONF if large_state else {}):
            query = writer.trigger(**trigger).start()
        if self.segments and self.interval:
            return _ChainedQuery(
                query, _start_segment_stream(self.segments, self.interval)
            )
        return query


def _start_segment_stream(
    segments: SegmentStore, interval: str | None
) -> StreamingQuery:
    writer = foreach_batch_writer(
        segments.arrivals(), segments.add_lot, segments.has_lot
    )
    config = StreamRunConfig(f"{segments.folder}/checkpoint", interval)
    return config.start(segments.spark, writer, "segments")


class _ChainedQuery(StreamingQuery):
    """A streaming query and its upstream query, which catch up, fail and stop together."""

    def __init__(self, query: StreamingQuery, upstream_query: StreamingQuery) -> None:
        super().__init__(query._jsq)
        self._feeder = upstream_query

    def processAllAvailable(self) -> None:
        self._feeder.processAllAvailable()
        # Wait twice: the first call may return on a trigger that listed files just too early.
        super().processAllAvailable()
        super().processAllAvailable()

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        deadline = time.monotonic() + (math.inf if timeout is None else timeout)
        while not super().awaitTermination(_POLL_SECONDS):
            if error := self._feeder.exception():
                raise error
            if time.monotonic() >= deadline:
                return False
        return None if timeout is None else True

    def exception(self) -> StreamingQueryException | None:
        return super().exception() or self._feeder.exception()

    def stop(self) -> None:
        self._feeder.stop()
        super().stop()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query started in the block keeps its own copy."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def foreach_batch_writer(
    df: DataFrame,
    write_batch: Callable[[DataFrame, BatchId], object],
    is_committed: Callable[[BatchId], bool],
) -> DataStreamWriter:
    """Return an update-mode writer that passes each micro-batch to ``write_batch`` exactly once.

    After a failure Spark replays the last batch, which may already have been written.
    ``is_committed`` must detect this by checking whatever ``write_batch`` commits last.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "the stream's id is unknown; PYSPARK_PIN_THREAD must not be false"
            )
        if is_committed(BatchId(query_id, batch_number)):
            # A stateful query commits its state only if the batch is executed.
            batch_df.write.format("noop").save(mode="append")
        else:
            write_batch(batch_df, BatchId(query_id, batch_number))

    return df.writeStream.outputMode("update").foreachBatch(write_if_uncommitted)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield a running query and stop it on exit."""
    try:
        yield query
    finally:
        query.stop()


def finish(query: StreamingQuery) -> None:
    """Wait for a query to terminate, stopping it even if the wait is interrupted."""
    with running(query):
        query.awaitTermination()


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query as soon as it has completed one trigger."""
    with running(query):
        while query.isActive and query.lastProgress is None:
            time.sleep(_POLL_SECONDS)
        if error := query.exception():
            raise error
