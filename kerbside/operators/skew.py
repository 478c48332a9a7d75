"""Ranking, running aggregates, sorts and joins that stay parallel when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

# Number of salt buckets that a hot key is spread across.
SALT_BUCKETS = 128

# Number of salt buckets for :func:`skew_aware_join`, where unused buckets add no cost.
JOIN_SALT_BUCKETS = 4096

# Broadcast threshold for :func:`skew_aware_join`, measured as the table's size in JSON.
BROADCAST_BYTES = 4 << 20


def _with_salt(df: DataFrame) -> DataFrame:
    """Salt rows by input partition ID, which is cheap and keeps a partition's rows together."""
    return df.withColumn("_lane", spark_partition_id() % SALT_BUCKETS)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with a 1-based rank as ``place``.

    Each task shuffles only its local top rows. Rows are ranked within salt buckets first, so the
    final ranking sees at most ``SALT_BUCKETS * n`` rows per group.
    """

    def select_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("place", rank).filter(col("place") <= n)

    candidates = select_top_n(_with_salt(df), [*keys, "_lane"]).drop("_lane", "place")
    return select_top_n(candidates, keys)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Literal["sum", "max"],
    value_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``output_col``, aggregating ``value_col`` over the group's preceding rows (null if none).

    ``block`` splits a group into bounded blocks and must be non-decreasing in ``order``. Each block
    is processed independently, and the group-wide window sees only one total per block. ``keys``
    and ``block`` must not be null. ``df`` is evaluated twice.
    """
    prior_blocks = col("_carried")
    within_block = col("_within")
    if aggregate == "sum":
        agg_func, combined = F.sum, coalesce(
            prior_blocks + within_block, prior_blocks, within_block
        )
    else:
        agg_func, combined = F.max, greatest(prior_blocks, within_block)

    def aggregate_preceding(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    block_keys = [*keys, "_block"]
    with_block = df.withColumn("_block", block)
    prior_block_totals = (
        with_block.groupBy(*block_keys)
        .agg(agg_func(value_col).alias("_total"))
        .select(
            *block_keys,
            aggregate_preceding("_total", keys, ["_block"]).alias("_carried"),
        )
    )
    # The window has already partitioned the rows by the join keys.
    return (
        with_block.withColumn(
            "_within", aggregate_preceding(value_col, block_keys, order)
        )
        .join(prior_block_totals.hint("shuffle_hash"), block_keys)
        .select(*df.columns, combined.alias(output_col))
    )


def salted_sort(df: DataFrame, column: str) -> DataFrame:
    """Sort by ``column``, salting so that a hot value, such as null, spans several partitions."""
    salted = df.withColumn("_salt", spark_partition_id())
    return (
        salted.repartitionByRange(column, "_salt")
        .sortWithinPartitions(column)
        .drop("_salt")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key`` that is too large to broadcast.

    ``df`` is salted, and ``lookup_df`` is replicated for every salt bucket. Supports inner, left,
    semi and anti joins.
    """
    replicated = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return (
        _with_salt(df).join(replicated.hint("merge"), [key, "_lane"], how).drop("_lane")
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table with one row per ``key``.

    ``lookup_df`` is scanned first to measure its size, so it should be materialized. It is broadcast
    if small. Otherwise ``df`` is salted by a hash of ``spread_by``, and each lookup row is replicated
    only for the buckets its key uses, which evaluates ``df`` a second time. Null keys match only
    inside a struct.
    """
    size_bytes = lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, how)
    salted = df.withColumn("_lane", pmod(xxhash64(spread_by), lit(JOIN_SALT_BUCKETS)))
    replicated = salted.select(key, "_lane").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times with a 1-based ``copy``, splitting large counts across tasks."""
    chunk_start = col("_first")
    return (
        df.filter(col(count_col) > 0)
        .withColumn("_first", explode(sequence(lit(1), count_col, lit(chunk))))
        .repartition(*df.columns, "_first")
        .withColumn(
            "copy",
            explode(sequence(chunk_start, least(chunk_start + (chunk - 1), count_col))),
        )
        .drop("_first")
    )
