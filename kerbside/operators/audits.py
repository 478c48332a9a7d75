"""Data quality checks on individual stores: input files, the topic and the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    octet_length,
    when,
)

from kerbside.functions.general import null_as_false, integer_divide
from kerbside.functions.geo import is_invalid_location
from kerbside.functions.keys import row_key, sent_at
from kerbside.model import ClusterModel
from kerbside.operators.assign import filter_valid_locations
from kerbside.operators.lines import is_pickup_row, with_parsed_fields
from kerbside.operators.messages import enrich, parse_messages
from kerbside.schemas import PICKUP_SCHEMA


def audit_file_quality(lines: DataFrame) -> DataFrame:
    """Return the data row count, error counts by type and time range of each archived file.

    Headers and blank lines are kept but not counted, so files with no data rows are still reported.
    """
    is_data_row, dt = col("counted"), col("dt")
    return (
        with_parsed_fields(lines.withColumn("counted", is_pickup_row()))
        .groupBy("file_name")
        .agg(
            count_if(is_data_row).alias("data_rows"),
            count_if(is_data_row & dt.isNull()).alias("bad_time"),
            count_if(is_data_row & is_invalid_location()).alias("bad_location"),
            count_if(is_data_row & col("base").isNull()).alias("no_base"),
            F.min(when(is_data_row, dt)).alias("first_dt"),
            F.max(when(is_data_row, dt)).alias("last_dt"),
        )
    )


def find_trip_violations(trips: DataFrame, model: ClusterModel) -> DataFrame:
    """Return one ``_id, fault`` row for each table constraint that a stored trip violates."""
    cid = col("cid")
    dt = col("dt")
    send_time = col("sent_at")
    checks = {
        "key_form": send_time.isNull(),
        "key_cluster": ~null_as_false(col("_id").startswith(row_key(cid, lit("")))),
        "unknown_cluster": ~cid.isin(model.cids),
        "no_time": dt.isNull(),
        "sent_early": send_time < dt,
        "location": is_invalid_location(),
    }
    violations = array(*(when(condition, name) for name, condition in checks.items()))
    return (
        trips.withColumn("sent_at", sent_at())
        .select("_id", explode(violations).alias("fault"))
        .filter(col("fault").isNotNull())
    )


def find_duplicate_pickups(trips: DataFrame) -> DataFrame:
    """Find pickups stored under multiple row keys, with the count and range of those keys.

    ``clusters`` above 1 means that the duplicates were labeled by different models. Trips without a
    timestamp or valid location cannot be distinguished and are excluded.
    """
    return (
        filter_valid_locations(trips.filter(col("dt").isNotNull()))
        .groupBy(*PICKUP_SCHEMA.names, "cid")
        .agg(
            count("*").alias("keys"),
            F.min("_id").alias("first"),
            F.max("_id").alias("last"),
        )
        .groupBy(*PICKUP_SCHEMA.names)
        .agg(
            F.sum("keys").alias("keys"),
            count("cid").alias("clusters"),
            F.min("first").alias("first_id"),
            F.max("last").alias("last_id"),
        )
        .filter(col("keys") > 1)
    )


def summarize_topic_partitions(records: DataFrame) -> DataFrame:
    """Return each topic partition's record count, byte size, offset range and send time range."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return records.groupBy("msg_partition").agg(
        count("*").alias("records"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("lost"),
        F.min("msg_timestamp").alias("oldest"),
        F.max("msg_timestamp").alias("newest"),
    )


def find_key_collisions(records: DataFrame, model: ClusterModel) -> DataFrame:
    """Find row keys shared by distinct pickups in the topic. Resent messages are not collisions."""
    return (
        enrich(parse_messages(records), model)
        .groupBy("_id", *PICKUP_SCHEMA.names)
        .agg(count("*").alias("records"))
        .groupBy("_id")
        .agg(count("*").alias("trips"), F.sum("records").alias("records"))
        .filter(col("trips") > 1)
    )


def find_offset_gaps(records: DataFrame, offsets_per_block: int = 100_000) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the adjacent records.

    To avoid sorting a whole partition, gaps are first detected within blocks of offsets. Only the
    first and last record of each block are then used to detect gaps between blocks.
    """
    offset = col("msg_offset")
    prev_offset = col("previous_offset")

    def with_adjacent_records(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(offset)
        adjacent_cols = {
            "previous_offset": lag(offset).over(window),
            "previous_time": lag("msg_timestamp").over(window),
            "next_offset": lead(offset).over(window),
        }
        return df.withColumns(adjacent_cols)

    block = integer_divide(offset, offsets_per_block).alias("block")
    with_block = records.select("msg_partition", "msg_offset", "msg_timestamp", block)
    within_blocks = with_adjacent_records(with_block, "msg_partition", "block")
    block_edges = within_blocks.filter(
        prev_offset.isNull() | col("next_offset").isNull()
    )
    crosses_block = integer_divide(prev_offset, offsets_per_block) != col("block")
    between_blocks = with_adjacent_records(block_edges, "msg_partition").filter(
        crosses_block
    )
    return (
        within_blocks.unionByName(between_blocks)
        .filter(offset - prev_offset > 1)
        .select(
            "msg_partition",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("lost"),
            col("previous_time").alias("before_time"),
            col("msg_timestamp").alias("after_time"),
        )
    )
