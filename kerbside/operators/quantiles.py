"""Exact percentiles per group, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, explode, lit, shiftright, when

from kerbside.functions.general import integer_divide


def compute_exact_percentiles(
    counts_df: DataFrame,
    key: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 14,
) -> DataFrame:
    """Compute percentiles per ``key`` (including null), one column per name in ``percentiles``.

    ``counts_df`` holds ``key, value, rows``: the frequency of each integer in a group. The p-th
    percentile is the value at rank ``ceil(p * n / 100)`` in ascending order. A histogram locates
    the bucket containing each rank, and only that bucket is sorted; it has at most
    ``2 ** bucket_bits`` distinct values.
    """
    percent, size = col("percent"), col("size")
    bucketed_df = counts_df.withColumn("bucket", shiftright("value", bucket_bits))

    group_window = Window.partitionBy(key)
    histogram = (
        bucketed_df.groupBy(key, "bucket")
        .agg(F.sum("rows").alias("size"))
        .withColumn("below", F.sum(size).over(group_window.orderBy("bucket")) - size)
        .withColumn("total", F.sum(size).over(group_window))
    )
    target_buckets = (
        histogram.withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "position", integer_divide(percent * col("total") + 99, 100) - col("below")
        )
        .filter(col("position").between(1, size))
        .withColumnsRenamed({key: "target_key", "bucket": "target_bucket"})
    )

    join_condition = equal_null(key, "target_key") & equal_null(
        "bucket", "target_bucket"
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(key, percent).orderBy("value")
    )
    percentile_aggs = (
        F.min(when(percent == percentile, col("value"))).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        bucketed_df.join(target_buckets, join_condition)
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("position"))
        .groupBy(key)
        .agg(*percentile_aggs)
    )
