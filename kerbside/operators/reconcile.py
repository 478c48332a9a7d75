"""Reconcile the source files with the topic, and the topic with the trip table.

Both sides are aggregated before each join, so a heavily duplicated line or reverse timestamp
causes neither join fan-out nor task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, struct, when

from kerbside.functions.keys import key_suffix
from kerbside.operators.lines import data_lines, is_header
from kerbside.operators.messages import validate_messages, is_valid
from kerbside.operators.publishing import split_reverse_timestamp
from kerbside.operators.skew import skew_aware_join, repeat_rows
from kerbside.schemas import PICKUP_SCHEMA
from kerbside.workspace import materialize


def _count_expected_and_sent(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count occurrences of each ``line_text`` in the files (``due``) and the topic (``sent``)."""
    return (
        data_lines(lines)
        .select("line_text", lit(False).alias("is_message"))
        .union(split_reverse_timestamp(records).select("body", lit(True)))
        .groupBy("line_text")
        .agg(
            count_if(~col("is_message")).alias("due"),
            count_if("is_message").alias("sent"),
        )
    )


def find_unsent_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per data line occurrence missing from the topic, in the line archive schema.

    Messages carry no source file name, so each distinct text gets a synthetic one, with line
    numbers starting after the header.
    """
    missing_df = _count_expected_and_sent(lines, records).selectExpr(
        "line_text", "due - sent AS times"
    )
    return repeat_rows(missing_df, "times").select(
        sha2("line_text", 256).alias("file_name"),
        (col("copy") + 1).alias("line_no"),
        "line_text",
    )


def compare_files_with_topic(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count the data lines per archived file whose text was never sent, under-sent or over-sent."""
    line_counts = (
        data_lines(lines)
        .groupBy("line_text", "file_name")
        .agg(count("*").alias("lines"))
    )
    expected, sent = col("due"), col("sent")
    mismatched_df = materialize(
        _count_expected_and_sent(lines, records).filter(sent != expected), "lines-amiss"
    )
    mismatch_conditions = {
        "never_sent": sent == 0,
        "under_sent": (sent > 0) & (sent < expected),
        "over_sent": sent > expected,
    }
    mismatch_aggs = (
        F.sum(when(condition, col("lines")).otherwise(0)).alias(name)
        for name, condition in mismatch_conditions.items()
    )
    # Include headers so that files with no data lines still appear in the result.
    headers = lines.filter(is_header()).select("file_name", lit(0).alias("lines"))
    return (
        skew_aware_join(
            line_counts, mismatched_df, "line_text", spread_by="file_name", how="left"
        )
        .unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.sum("lines").alias("data_lines"), *mismatch_aggs)
    )


def compare_topic_with_table(records: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the record count and offset range per topic partition and reconciliation status.

    Records are matched to trips on the ``rdt`` in the row key, regardless of cluster. The status is
    ``stored`` if a matching trip has the same pickup fields, ``differs`` if no matching trip does,
    ``missing`` if there is no matching trip, and ``invalid`` if the record cannot be parsed.
    """
    summary_aggs = [
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    ]
    pickup = struct(*PICKUP_SCHEMA.names)
    messages = validate_messages(records).select(
        "msg_partition",
        when(is_valid(), col("rdt")).alias("rdt"),
        when(is_valid(), pickup).alias("pickup"),
        lit(1).alias("records"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
    )
    keyed_trips = trips.select(key_suffix().alias("rdt"), pickup.alias("pickup"))
    stored_pickups = keyed_trips.distinct().withColumn("is_stored", lit(True))
    stored_rdts = (
        keyed_trips.select("rdt").distinct().withColumn("has_partner", lit(True))
    )
    status = (
        when(col("rdt").isNull(), "invalid")
        .when(col("is_stored"), "stored")
        .when(col("has_partner"), "differs")
        .otherwise("missing")
    )
    # Force sort-merge joins: keys compress so well that Spark, estimating from file sizes, would
    # otherwise broadcast millions of them.
    return (
        messages.groupBy("rdt", "pickup", "msg_partition")
        .agg(*summary_aggs)
        .join(stored_pickups.hint("merge"), ["rdt", "pickup"], "left")
        .groupBy("rdt", "is_stored", "msg_partition")
        .agg(*summary_aggs)
        .join(stored_rdts.hint("merge"), "rdt", "left")
        .groupBy("msg_partition", status.alias("status"))
        .agg(*summary_aggs)
    )
