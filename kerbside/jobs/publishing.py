"""Jobs that publish to a topic from pickup files or from a dump of another topic."""

from __future__ import annotations

import math
from collections.abc import Iterator
from time import monotonic, sleep, time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from kerbside.functions.general import integer_divide
from kerbside.operators.lines import data_lines
from kerbside.operators.publishing import (
    find_first_free_millis,
    assign_send_positions,
    build_topic_records,
)
from kerbside.operators.reconcile import find_unsent_lines
from kerbside.sources.pickup_files import PickupFiles
from kerbside.sources.topics import Topic
from kerbside.workspace import evaluated, materialize


def publish_files(
    spark: SparkSession, files: PickupFiles, topic: Topic, rate: float | None = None
) -> None:
    """Publish all non-header lines of the files; see :func:`publish_lines`."""
    publish_lines(files.lines(spark), topic, rate)


def publish_lines(
    lines: DataFrame,
    topic: Topic,
    rate: float | None = None,
    num_partitions: int = 8,
    burst_seconds: float = 5,
) -> None:
    """Publish each non-header line verbatim, with a reverse timestamp appended.

    ``rate`` limits the messages per second, sending them in bursts ``burst_seconds`` apart.
    Without it, all messages are sent at once. Send timestamps are at least a millisecond apart to
    keep row keys unique, so they run ahead of the wall clock above 1000 messages per second. They
    are chosen to avoid timestamps already in the topic, so concurrent publishers are not supported.
    """
    if rate is not None and rate <= 0:
        raise ValueError("the rate must be positive")
    spark = lines.sparkSession
    line_count = data_lines(lines).count()
    step_millis = max(1, int(1000 / rate)) if rate else 1
    indexed_lines = assign_send_positions(data_lines(lines))
    existing_records = topic.create(spark).read(spark)
    first_offset = topic.next_offset(spark)
    first_millis = find_first_free_millis(
        existing_records, time_ns() // 1_000_000, line_count * step_millis
    )

    def publish_batch(batch_df: DataFrame) -> None:
        topic.publish(
            build_topic_records(
                batch_df, first_millis, step_millis, first_offset, num_partitions
            )
        )

    if rate is None:
        publish_batch(indexed_lines)
        return

    # Sort before materializing so that each burst reads only the row groups containing its lines.
    indexed_lines = materialize(indexed_lines.orderBy("position"), "outbox")
    burst_size = math.ceil(rate * burst_seconds)
    start_time = monotonic()
    for start_pos in range(0, line_count, burst_size):
        sleep(max(0.0, start_time + start_pos / rate - monotonic()))
        publish_batch(
            indexed_lines.filter(
                col("position").between(start_pos, start_pos + burst_size - 1)
            )
        )


def publish_unsent(lines: DataFrame, topic: Topic, rate: float | None = None) -> int:
    """Publish only the lines missing from the topic and return how many were sent.

    Recovers from an interrupted publish or message loss. Idempotent: a second run sends nothing.
    """
    spark = lines.sparkSession
    unsent = materialize(
        find_unsent_lines(lines, topic.create(spark).read(spark)), "unsent"
    )
    if unsent_count := unsent.count():
        publish_lines(unsent, topic, rate)
    return unsent_count


def replay(records: DataFrame, topic: Topic, num_batches: int) -> Iterator[int]:
    """Replay dumped records in batches, each covering one offset range per partition.

    Yields the 1-based batch number after publishing each batch, so the caller controls the pace.
    """
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    range_size = integer_divide(max_offset - min_offset, num_batches) + 1
    # One row per topic partition, so this is small enough to broadcast.
    offset_ranges = records.groupBy("msg_partition").agg(
        min_offset.alias("first"), range_size.alias("stretch")
    )
    records_with_ranges = records.join(
        broadcast(evaluated(offset_ranges)), "msg_partition"
    )
    batch_index_col = integer_divide(col("msg_offset") - col("first"), col("stretch"))
    for batch_index in range(num_batches):
        topic.publish(records_with_ranges.filter(batch_index_col == batch_index))
        yield batch_index + 1
