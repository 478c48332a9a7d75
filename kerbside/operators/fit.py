"""Metrics for evaluating how well a cluster model fits the pickups."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    hypot,
    lit,
    to_date,
    transform,
    trunc,
    try_divide,
    var_pop,
    when,
)

from kerbside.functions.geo import km_to_center, squared_degrees_to_center
from kerbside.model import ClusterModel
from kerbside.operators.assign import label, filter_valid_locations, with_nearest
from kerbside.operators.reports import share_of_group
from kerbside.operators.skew import get_top_n_per_group
from kerbside.schemas import DOUBLE, LONG, build_schema
from kerbside.workspace import create_local_df

SILHOUETTE_SCHEMA = build_schema(cid=LONG, pickups=LONG, silhouette=DOUBLE)


def aggregate_weighted_locations(pickups: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct valid locations per ``keys``, with their pickup count as ``weight``.

    Pickup locations in a city are limited, so the output grows much more slowly than the input.
    Iterative fitting runs on it and gives the same result as on the unaggregated pickups.
    """
    return (
        filter_valid_locations(pickups)
        .groupBy(*keys, "lat", "lon")
        .agg(count("*").alias("weight"))
    )


def join_metrics_to_centers(
    metrics_df: DataFrame, model: ClusterModel, *zero_fill_cols: str
) -> DataFrame:
    """Left join metrics to the model's centres, filling nulls in ``zero_fill_cols`` with 0."""
    centers = model.to_frame(metrics_df.sparkSession)
    return centers.join(metrics_df, "cid", "left").fillna(0, list(zero_fill_cols))


def compute_center_loads(
    df: DataFrame,
    model: ClusterModel,
    weight_col: str | None = None,
    subsets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``pickups`` and ``cost`` (sum of squared distances) per centre, or 0 if it is empty.

    Rows are weighted by ``weight_col`` if given, and count once otherwise. Each named condition in
    ``subsets`` adds ``<name>_pickups`` and ``<name>_cost`` for the rows that match it.
    """
    row_weight = col(weight_col) if weight_col else lit(1)
    weights = {"": row_weight}
    weights |= {
        f"{name}_": when(condition, row_weight)
        for name, condition in (subsets or {}).items()
    }
    aggs = {}
    for prefix, weight in weights.items():
        aggs[f"{prefix}pickups"] = F.sum(weight)
        aggs[f"{prefix}cost"] = F.sum(weight * squared_degrees_to_center())
    loads_df = (
        label(df, model).groupBy("cid").agg(*(aggs[name].alias(name) for name in aggs))
    )
    return join_metrics_to_centers(loads_df, model, *aggs)


def compute_cluster_spread(pickups: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute each cluster's size, mean location, k-means cost, and mean and max km to centre."""
    metrics_df = (
        label(pickups, model)
        .withColumn("km", km_to_center())
        .groupBy("cid")
        .agg(
            count("*").alias("pickups"),
            avg("lat").alias("mean_lat"),
            avg("lon").alias("mean_lon"),
            F.sum(squared_degrees_to_center()).alias("cost"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )
    return join_metrics_to_centers(metrics_df, model, "pickups", "cost").drop(
        "clat", "clon"
    )


def compute_silhouette_scores(pickups: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute each non-empty cluster's exact mean silhouette using squared Euclidean distance.

    The mean squared distance from a point to a cluster's rows is its squared distance to their
    mean plus their variance. One pass computes those moments and a second scores every row
    against them, which avoids pairwise comparisons.
    """
    labelled_df = label(pickups, model)
    clusters = (
        labelled_df.groupBy("cid")
        .agg(
            count("*").alias("size"),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
            (var_pop("lat") + var_pop("lon")).alias("variance"),
        )
        .collect()
    )
    if len(clusters) < 2 or all(cluster.size == 1 for cluster in clusters):
        rows = [(cluster.cid, cluster.size, 0.0) for cluster in clusters]
        return create_local_df(pickups.sparkSession, rows, SILHOUETTE_SCHEMA)

    cids, sizes, lats, lons, variances = (
        lit(np.array(values)) for values in zip(*clusters)
    )
    moments = arrays_zip(
        lats.alias("lat"), lons.alias("lon"), variances.alias("variance")
    )

    def mean_sq_dist(cluster: Column) -> Column:
        dlat = col("lat") - cluster.lat
        dlon = col("lon") - cluster.lon
        return dlat * dlat + dlon * dlon + cluster.variance

    own_idx = col("own")
    intra_dist = col("inside")
    nearest_dist = col("outside")
    size = get(sizes, own_idx)
    inter_dists = transform(
        moments, lambda cluster, i: when(i != own_idx, mean_sq_dist(cluster))
    )
    dist_excluding_self = mean_sq_dist(get(moments, own_idx)) * try_divide(
        size, size - 1
    )
    score = coalesce(
        try_divide(nearest_dist - intra_dist, greatest(intra_dist, nearest_dist)),
        lit(0.0),
    )
    return (
        labelled_df.withColumn("own", array_position(cids, col("cid")).cast("int") - 1)
        .withColumns({"inside": dist_excluding_self, "outside": array_min(inter_dists)})
        .groupBy("cid")
        .agg(count("*").alias("pickups"), avg(score).alias("silhouette"))
    )


def find_farthest_locations(
    pickups: DataFrame, model: ClusterModel, top_n: int = 20
) -> DataFrame:
    """Return each cluster's ``top_n`` distinct locations by distance in km from its centre."""
    locations = with_nearest(aggregate_weighted_locations(pickups), model).select(
        "cid", "lat", "lon", km_to_center().alias("km"), col("weight").alias("pickups")
    )
    farthest_df = get_top_n_per_group(
        locations, ["cid"], [desc("km"), "lat", "lon"], top_n
    )
    return farthest_df.select("cid", "place", "lat", "lon", "km", "pickups")


def compute_cluster_transitions(trips: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute the distribution of each stored cluster's trips across the clusters of ``model``."""
    return (
        label(trips.withColumnRenamed("cid", "old_cid"), model)
        .groupBy("old_cid", col("cid").alias("new_cid"))
        .agg(count("*").alias("trips"))
        .withColumn("share", share_of_group("trips", "old_cid"))
    )


def compute_weekly_drift(pickups: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute each cluster's weekly pickup share, ratio to overall share, and centroid shift."""
    shift = hypot(avg(col("lat") - col("clat")), avg(col("lon") - col("clon")))
    weekly_df = (
        label(pickups.filter(col("dt").isNotNull()), model)
        .groupBy(trunc(to_date("dt"), "week").alias("week_start"), "cid")
        .agg(count("*").alias("pickups"), shift.alias("shift"))
    )
    # These windows stay small: their input has only one row per week and centre.
    share = share_of_group("pickups", "week_start")
    total = F.sum("pickups")
    overall_share = total.over(Window.partitionBy("cid")) / total.over(
        Window.partitionBy()
    )
    ratio = (share / overall_share).alias("share_ratio")
    return weekly_df.select(
        "week_start", "cid", "pickups", share.alias("share"), ratio, "shift"
    )
