"""Convert pickup file lines into topic messages with a reverse timestamp appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    is_valid_utf8,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    substr,
    substring_index,
    try_subtract,
)

from kerbside.functions.clock import HOUR, MILLISECOND, from_epoch_millis
from kerbside.functions.general import lookup, integer_divide
from kerbside.functions.keys import MAX_KEY_MILLIS, LONG_MAX, reverse_timestamp
from kerbside.workspace import materialize

_CHUNK_KEYS = ["file_name", "chunk"]


def assign_send_positions(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Return ``position, line_text``, numbered consecutively from 0 by file name and line number.

    Files are split into bounded chunks, and only the chunk sizes are sorted and summed. Positions
    within a chunk come from the line numbers, so the lines are only sorted if those have gaps.
    """
    chunked_df = lines.withColumn("chunk", integer_divide("line_no", chunk_lines))
    chunks, has_gaps = _compute_chunk_offsets(chunked_df)
    if has_gaps:
        index_in_chunk = (
            row_number().over(Window.partitionBy(*_CHUNK_KEYS).orderBy("line_no")) - 1
        )
    else:
        index_in_chunk = col("line_no") - col("first_line")
    position = (col("start") + index_in_chunk).alias("position")
    # Every line matches a chunk. The left join only prevents Spark from broadcasting the lines.
    return chunked_df.join(chunks, _CHUNK_KEYS, "left").select(position, "line_text")


def _compute_chunk_offsets(chunked_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return each chunk's ``first_line`` and ``start`` offset, and whether any chunk has gaps."""
    first = F.min("line_no")
    last = F.max("line_no")
    size = count("*")
    chunks = materialize(
        chunked_df.groupBy(*_CHUNK_KEYS)
        .agg(
            first.alias("first_line"),
            size.alias("size"),
            (last - first >= size).alias("holes"),
        )
        .repartitionByRange(*_CHUNK_KEYS)
        .withColumn("stretch", spark_partition_id()),
        "chunks",
    )
    # Safe to collect: one row per shuffle partition.
    partition_stats = sorted(
        chunks.groupBy("stretch").agg(F.sum("size"), bool_or("holes")).collect()
    )
    partition_offsets, running_total = {0: 0}, 0
    for partition_id, line_count, _ in partition_stats:
        partition_offsets[partition_id] = running_total
        running_total += line_count

    local_offset = F.sum("size").over(
        Window.partitionBy("stretch").orderBy(*_CHUNK_KEYS)
    ) - col("size")
    offsets_df = chunks.withColumn(
        "start", lookup(col("stretch"), partition_offsets) + local_offset
    )
    return offsets_df, any(has_gaps for _, _, has_gaps in partition_stats)


def find_first_free_millis(
    records: DataFrame, start_millis: int, span_millis: int
) -> int:
    """Find a send time at or after ``start_millis`` that starts ``span_millis`` unused milliseconds.

    Used timestamps are read from the payloads in ``records``, so this works for any topic type or
    producer. Raises ``OverflowError`` if the range would end past ``MAX_KEY_MILLIS`` (2034), after
    which keys are no longer recognised as timestamped.
    """
    rdt = substring_index(col("msg_value").cast("string"), ",", -1).try_cast("bigint")
    send_times = records.select(try_subtract(lit(LONG_MAX), rdt).alias("sent"))
    in_range_df = send_times.filter(col("sent").between(start_millis, MAX_KEY_MILLIS))
    # Safe to collect: at most one row per hour until 2034.
    hourly_ranges = in_range_df.groupBy(
        integer_divide("sent", HOUR // MILLISECOND)
    ).agg(F.min("sent"), F.max("sent"))
    for _, first_used, last_used in sorted(hourly_ranges.collect()):
        if first_used < start_millis + span_millis:
            start_millis = last_used + 1
    if start_millis + span_millis - 1 > MAX_KEY_MILLIS:
        raise OverflowError(
            f"there are no {span_millis} unused milliseconds left for dated keys"
        )
    return start_millis


def build_topic_records(
    numbered_lines: DataFrame,
    first_millis: int,
    step_millis: int,
    first_offset: int,
    num_partitions: int,
) -> DataFrame:
    """Build keyless ``line,rdt`` topic records from numbered lines, partitioned round-robin.

    Each line gets a unique millisecond, because two pickups with the same cluster and send time
    would have the same row key, and the table would keep only one of them.
    """
    position = col("position")
    millis = first_millis + position * step_millis
    value = concat("line_text", lit(","), reverse_timestamp(millis))
    return numbered_lines.select(
        lit(None).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        (position % num_partitions).cast("int").alias("msg_partition"),
        (first_offset + integer_divide(position, num_partitions)).alias("msg_offset"),
        from_epoch_millis(millis).alias("msg_timestamp"),
        lit(0).alias("msg_timestamp_type"),
    )


def split_reverse_timestamp(records: DataFrame) -> DataFrame:
    """Split each valid UTF-8 value containing a comma into ``body, rdt`` at its last comma."""
    text = col("msg_value").cast("string")
    body_bytes = octet_length("msg_value") - octet_length("rdt") - 1
    return (
        records.filter(is_valid_utf8(text) & text.contains(","))
        .withColumn("rdt", substring_index(text, ",", -1))
        .select(
            substr("msg_value", lit(1), body_bytes).cast("string").alias("body"), "rdt"
        )
    )
