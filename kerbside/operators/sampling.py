"""Reproducible random splits and samples. Duplicate rows are sampled independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, rand, substr, when

from kerbside.functions.draws import DEFAULT_SEED, uniform
from kerbside.operators.skew import get_top_n_per_group
from kerbside.sources import filesystem


def with_archive_random(
    archive: DataFrame, table_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniform random ``draw`` to rows read directly from a Parquet file or folder.

    The value is a hash of the row's columns, its file path relative to ``table_path`` and its row
    index in that file. It is therefore independent of table location and input partitioning,
    differs between copies of a file, and requires no shuffle.
    """
    root = filesystem.as_url(archive.sparkSession, table_path)
    relative_path = substr("_metadata.file_path", lit(len(root) + 1))
    hash_inputs = [relative_path, "_metadata.row_index", *archive.columns]
    return archive.withColumn("draw", uniform(seed, *hash_inputs))


def with_scan_random(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a uniform random ``draw`` to rows read from any file format. Apply before any shuffle.

    Values are reproducible as long as the input partitioning is the same, as in a retry.
    """
    return df.withColumn("draw", rand(seed))


def assign_train_test_split(df: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Replace each row's random ``draw`` with a ``side`` of ``train`` or ``test``."""
    split = when(col("draw") < train_fraction, "train").otherwise("test")
    return df.withColumn("side", split).drop("draw")


def is_training() -> Column:
    """Return whether :func:`assign_train_test_split` assigned a row to the training set."""
    return col("side") == "train"


def sample_per_cluster(df: DataFrame, size: int = 500) -> DataFrame:
    """Uniformly sample ``size`` labelled rows per cluster, keeping all rows of smaller clusters.

    Selects the rows with the smallest ``draw``. To avoid a full sort, rows are prefiltered by a
    threshold scaled to the cluster's size; the probability that too few pass is below 1e-40.
    """
    # Safe to broadcast: one row per cluster centre.
    cluster_sizes = broadcast(df.groupBy("cid").agg(count("*").alias("_rows")))
    candidates = df.join(cluster_sizes, "cid").filter(
        col("draw") * col("_rows") < 2 * size + 100
    )
    return get_top_n_per_group(candidates, ["cid"], ["draw"], size).select(
        *df.drop("draw").columns
    )
