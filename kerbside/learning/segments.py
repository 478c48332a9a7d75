"""Segmentation of bases by the geographic distribution of their pickups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.model import ClusterModel
from kerbside.operators.assign import label
from kerbside.operators.reports import count_by
from kerbside.workspace import materialize


def build_territory_profiles(
    pickups: DataFrame, model: ClusterModel, min_pickups: int
) -> DataFrame:
    """Compute ``profile``, the pickup share per cluster, for bases with at least ``min_pickups``."""
    cluster_counts = map_from_entries(collect_list(struct("cid", "pickups")))
    profile = transform(
        lit(model.cids),
        lambda cid: coalesce(try_element_at("per_cluster", cid), lit(0))
        / col("pickups"),
    )
    return (
        count_by(label(pickups.filter(col("base").isNotNull()), model), "base", "cid")
        .groupBy("base")
        .agg(F.sum("pickups").alias("pickups"), cluster_counts.alias("per_cluster"))
        .filter(col("pickups") >= min_pickups)
        .select("base", "pickups", profile.alias("profile"))
    )


def segment_bases(
    pickups: DataFrame,
    model: ClusterModel,
    num_segments: int = 5,
    min_pickups: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each base a ``segment`` by k-means on the profiles, weighting all bases equally."""
    profiles = materialize(
        build_territory_profiles(pickups, model, min_pickups), "profiles"
    )
    if profiles.isEmpty():
        return profiles.select("base", "pickups", lit(0).alias("segment"))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    estimator = KMeans(k=num_segments, seed=seed, initSteps=3, predictionCol="segment")
    return (
        estimator.fit(features_df)
        .transform(features_df)
        .select("base", "pickups", "segment")
    )
