"""Fit an independent k-means model per group, for heavily skewed group sizes.

The pickups are read once and aggregated into weighted locations per group. Each small group is then
shuffled to one task, which runs all its iterations in a single pass. Large groups stay distributed
across executors and are updated together, with one join and one aggregation per iteration. Both
strategies give the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    octet_length,
    sort_array,
    struct,
    try_element_at,
    zip_with,
)

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.functions.geo import squared_degrees_to_center
from kerbside.learning.kmeans import (
    CONVERGENCE_TOLERANCE_DEGREES,
    materialize_weighted_locations,
)
from kerbside.learning.points import (
    run_lloyd_iterations,
    nearest_centers,
    points_and_weights,
)
from kerbside.learning.seeding import choose_centers, sample_candidates_per_group
from kerbside.model import ClusterModel
from kerbside.operators.assign import with_nearest, with_nearest_candidate
from kerbside.operators.center_grid import CANDIDATE_COLUMNS
from kerbside.operators.fit import aggregate_weighted_locations
from kerbside.operators.skew import salted_join
from kerbside.schemas import CENTER_SCHEMA, DOUBLE, LONG, build_schema
from kerbside.workspace import cached, evaluated, create_local_df, materialize

_BYTES_PER_CENTER = 64


@dataclass(frozen=True)
class FitLimits:
    """Limits on distance computations (rows times centres) per task and on broadcast size."""

    task_distances: int = 5_000_000
    broadcast_bytes: int = 32 * 2**20


DEFAULT_LIMITS = FitLimits()


def refine_per_group(
    pickups: DataFrame,
    group_col: str,
    model: ClusterModel,
    min_pickups: int = 50,
    iterations: int = 10,
    limits: FitLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Refine ``model`` separately for each value of ``group_col``, using only that group's pickups.

    Null keys and groups with fewer than ``min_pickups`` get no model.
    """
    keyed_pickups = pickups.select(col(group_col).alias("owner"), "lat", "lon").filter(
        isnotnull("owner")
    )
    rows = materialize_weighted_locations(keyed_pickups, "owner")
    sizes = rows.groupBy("owner").agg(
        F.count("*").alias("count"), F.sum("weight").alias("pickups")
    )
    eligible_groups = materialize(sizes.filter(col("pickups") >= min_pickups), "sizes")
    initial_centers = arrays_zip(
        lit(model.cids).cast("array<bigint>"), *map(lit, model.points.T)
    )
    centers = eligible_groups.select(
        "owner", inline(initial_centers).alias(*CENTER_SCHEMA.names)
    )
    refined = _refine_group_centers(
        rows, eligible_groups, centers, len(model), iterations, limits
    )
    return refined.select(
        col("owner").alias(group_col), *CENTER_SCHEMA.names, "pickups"
    )


def fit_subzones(
    pickups: DataFrame,
    model: ClusterModel,
    count: int = 5,
    iterations: int = 100,
    seed: int = DEFAULT_SEED,
    limits: FitLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Fit ``count`` centres within each non-empty cluster, using only that cluster's pickups.

    Each fit runs until convergence, for at most ``iterations``.
    """
    labelled = with_nearest(aggregate_weighted_locations(pickups), model)
    rows = materialize(
        labelled.select(col("cid").alias("owner"), "lat", "lon", "weight"), "rows"
    )
    initial_centers = [
        (owner, sub_id, *point)
        for owner, candidates in sample_candidates_per_group(rows, count, seed).items()
        for sub_id, point in enumerate(choose_centers(candidates, count, seed).tolist())
    ]
    centers = create_local_df(
        pickups.sparkSession,
        initial_centers,
        build_schema(build_schema(owner=LONG), CENTER_SCHEMA),
    )
    sizes = rows.groupBy("owner").count()
    return _refine_group_centers(
        rows, sizes, centers, count, iterations, limits
    ).select(
        col("owner").alias("cid"),
        col("cid").cast("int").alias("sub_id"),
        col("clat").alias("slat"),
        col("clon").alias("slon"),
        "pickups",
        "cost",
    )


def _refine_group_centers(
    rows: DataFrame,
    sizes: DataFrame,
    centers: DataFrame,
    k: int,
    iterations: int,
    limits: FitLimits,
) -> DataFrame:
    """Run k-means on each ``owner`` group's ``rows``, starting from up to ``k`` ``centers`` each.

    ``rows`` has distinct ``owner, lat, lon`` with a ``weight``, ``sizes`` has the row ``count`` of
    each group with centres, and ``centers`` has ``owner, cid, clat, clon``. Returns the updated
    centres with the ``pickups`` and ``cost`` at their final positions.
    """
    is_large = col("count") * k > limits.task_distances
    model_size = octet_length(col("owner").cast("string")) + k * _BYTES_PER_CENTER
    (large_bytes,) = sizes.filter(is_large).agg(F.sum(model_size)).first()
    if large_bytes is None:
        return _refine_in_tasks(rows.join(sizes, "owner", "semi"), centers, iterations)

    strategy = _LargeGroupStrategy(
        fit_a_broadcast=large_bytes <= limits.broadcast_bytes
    )
    large_groups = strategy.keep(sizes.filter(is_large).select("owner"))
    small_rows = strategy.join(rows, large_groups, "anti").join(sizes, "owner", "semi")
    small_fits = _refine_in_tasks(
        small_rows, centers.join(large_groups, "owner", "anti"), iterations
    )
    with cached(strategy.join(rows, large_groups, "semi")) as large_rows:
        large_centers = centers.join(large_groups, "owner", "semi")
        large_fits = _refine_distributed(
            large_rows, large_centers, k, iterations, strategy
        )
    return small_fits.unionByName(large_fits)


@dataclass(frozen=True)
class _LargeGroupStrategy:
    """Size-based strategy for materializing and joining tables with one row per large group."""

    fit_a_broadcast: bool

    def keep(self, per_group_df: DataFrame) -> DataFrame:
        return (
            evaluated(per_group_df)
            if self.fit_a_broadcast
            else materialize(per_group_df, "owners")
        )

    def join(
        self, rows: DataFrame, per_group_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self.fit_a_broadcast:
            return rows.join(broadcast(per_group_df), "owner", how)
        return salted_join(rows, per_group_df, "owner", how)


def _refine_distributed(
    rows: DataFrame,
    centers: DataFrame,
    k: int,
    iterations: int,
    strategy: _LargeGroupStrategy,
) -> DataFrame:
    def group_by_cluster(models: DataFrame) -> GroupedData:
        joined = strategy.join(rows, models.select("owner", *CANDIDATE_COLUMNS))
        return with_nearest_candidate(joined, k).groupBy("owner", "cid")

    models = strategy.keep(_collect_candidates(centers))
    for _ in range(iterations):
        with_means = _means_per_group(group_by_cluster(models)).join(models, "owner")
        models = strategy.keep(_update_candidate_centers(with_means))
        if models.filter("moved").isEmpty():
            break

    weight = col("weight")
    cost = F.sum(weight * squared_degrees_to_center())
    loads = group_by_cluster(models).agg(
        F.sum(weight).alias("pickups"), cost.alias("cost")
    )
    centers = models.select(
        "owner", inline(arrays_zip(*CANDIDATE_COLUMNS)).alias(*CENTER_SCHEMA.names)
    )
    return centers.join(loads, ["owner", "cid"], "left").fillna(0, ["pickups", "cost"])


def _means_per_group(clusters: GroupedData) -> DataFrame:
    """Return ``owner, means``, where ``means`` maps non-empty clusters to their mean ``lat, lon``."""
    weight = col("weight")
    mean_exprs = (
        (F.sum(weight * col(axis)) / F.sum(weight)).alias(axis)
        for axis in ("lat", "lon")
    )
    return (
        clusters.agg(struct(*mean_exprs).alias("mean"))
        .groupBy("owner")
        .agg(map_from_entries(collect_list(struct("cid", "mean"))).alias("means"))
    )


def _update_candidate_centers(models: DataFrame) -> DataFrame:
    """Move centres to their ``means`` and flag whether any ``moved``. Empty clusters are unchanged."""

    def update_coords(array_col: str, axis: str) -> Column:
        def mean_or_previous(cid: Column, previous: Column) -> Column:
            return coalesce(try_element_at("means", cid)[axis], previous)

        return zip_with("_cids", array_col, mean_or_previous)

    lats = update_coords("_lats", "lat")
    lons = update_coords("_lons", "lon")
    shifts = zip_with(
        concat(lats, lons), concat("_lats", "_lons"), lambda new, old: new - old
    )
    any_moved = exists(
        shifts, lambda shift: F.abs(shift) > CONVERGENCE_TOLERANCE_DEGREES
    )
    return models.withColumns({"_lats": lats, "_lons": lons, "moved": any_moved}).drop(
        "means"
    )


def _collect_candidates(centers: DataFrame) -> DataFrame:
    """Return one row per group with its centres as arrays, sorted by cid."""
    sorted_centers = sort_array(collect_list(struct(*CENTER_SCHEMA.names)))
    column_pairs = zip(CENTER_SCHEMA.names, CANDIDATE_COLUMNS, strict=True)
    arrays = (
        sorted_centers[field].alias(array_col) for field, array_col in column_pairs
    )
    return centers.groupBy("owner").agg(*arrays)


def _refine_in_tasks(rows: DataFrame, centers: DataFrame, iterations: int) -> DataFrame:
    schema = build_schema(centers.schema.toNullable(), pickups=LONG, cost=DOUBLE)

    def refine_group(group_rows: pa.Table, group_centers: pa.Table) -> pa.Table:
        group_centers = group_centers.sort_by("cid")
        centroids = np.column_stack(
            [group_centers["clat"].to_numpy(), group_centers["clon"].to_numpy()]
        )
        pickups = cost = np.zeros(len(centroids))
        if len(centroids) and len(group_rows):
            points, weights = points_and_weights(group_rows)
            centroids = run_lloyd_iterations(points, weights, centroids, iterations)
            nearest = nearest_centers(points, centroids)
            sq_distances = ((points - centroids[nearest]) ** 2).sum(axis=1)
            pickups = np.bincount(nearest, weights, len(centroids))
            cost = np.bincount(nearest, weights * sq_distances, len(centroids))
        key_columns = group_centers["owner"], group_centers["cid"]
        return pa.table(
            [*key_columns, *centroids.T, pickups.astype("int64"), cost],
            names=schema.names,
        )

    # Both sides may derive from the same table, so rename one key to avoid an ambiguous column.
    locations = rows.withColumnRenamed("owner", "group").groupBy("group")
    return locations.cogroup(centers.groupBy("owner")).applyInArrow(
        refine_group, schema
    )
