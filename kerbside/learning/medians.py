"""Compute each cluster's geometric median: the point minimizing the mean distance to its pickups."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
)

from kerbside.functions.geo import squared_degrees_to_center
from kerbside.learning.points import points_and_weights
from kerbside.model import ClusterModel
from kerbside.operators.assign import label
from kerbside.schemas import DOUBLE, LONG, build_schema
from kerbside.workspace import create_local_df

MEDIAN_SCHEMA = build_schema(
    cid=LONG, pickups=LONG, mlat=DOUBLE, mlon=DOUBLE, mean_distance=DOUBLE
)

_SOLUTION_SCHEMA = build_schema(MEDIAN_SCHEMA, lower_bound=DOUBLE)
_MAX_PASSES = 12
_SOLVER_STEPS = 500
_RINGS_PER_DOUBLING = 4
_SECTORS_PER_RING = 128
# Distances below this many degrees are treated as zero.
_EPSILON = 1e-12


def geometric_medians(
    pickups: DataFrame, model: ClusterModel, tolerance: float = 5e-4
) -> DataFrame:
    """Return an approximate geometric median for each non-empty cluster.

    Its mean distance is guaranteed to be within a relative ``tolerance`` of the minimum.

    Each pass computes the exact mean distance from the current estimate and aggregates the cluster
    into a bounded number of polar bins around it. Replacing rows by their mean can only reduce the
    mean distance, so the optimum over the bins is a lower bound for the cluster. If the estimate is
    not close enough to that bound, the median of the bins becomes the next estimate. This usually
    takes two or three passes, where Weiszfeld's algorithm takes dozens.
    """
    spark = pickups.sparkSession
    labelled = label(pickups, model).select("cid", "lat", "lon")
    estimates, medians = model.points_by_cid(), []
    for pass_index in range(_MAX_PASSES):
        pending_centers = ClusterModel.of(
            (cid, *point) for cid, point in estimates.items()
        )
        joined = labelled.join(broadcast(pending_centers.to_frame(spark)), "cid")
        sectors = _aggregate_polar_bins(joined, fineness=1 + pass_index // 2)
        previous_estimates, estimates = estimates, {}
        for solution in (
            sectors.groupBy("cid")
            .applyInArrow(_solve_cluster_median, _SOLUTION_SCHEMA)
            .collect()
        ):
            if (
                solution.mean_distance
                <= (1 + tolerance) * solution.lower_bound + _EPSILON
            ):
                medians.append(
                    (
                        solution.cid,
                        solution.pickups,
                        *previous_estimates[solution.cid],
                        solution.mean_distance,
                    )
                )
            else:
                estimates[solution.cid] = (solution.mlat, solution.mlon)
        if not estimates:
            return create_local_df(spark, sorted(medians), MEDIAN_SCHEMA)
    raise RuntimeError(
        f"no median within {tolerance} was found for clusters {sorted(estimates)}"
    )


def _aggregate_polar_bins(rows: DataFrame, fineness: int) -> DataFrame:
    log2_distance = log2(greatest("distance", lit(_EPSILON)))
    angle_turns = atan2(col("lat") - col("clat"), col("lon") - col("clon")) / math.tau
    ring = floor(log2_distance * (_RINGS_PER_DOUBLING * fineness))
    sector = floor(angle_turns * (_SECTORS_PER_RING * fineness))

    def clamped_mean(axis: str) -> Column:
        # Clamping keeps the mean of identical values exact, for clusters with a single location.
        return greatest(F.min(axis), least(F.max(axis), avg(axis))).alias(axis)

    sums = count("*").alias("weight"), F.sum("distance").alias("distance")
    return (
        rows.withColumn("distance", sqrt(squared_degrees_to_center()))
        .groupBy("cid", ring.alias("ring"), sector.alias("sector"))
        .agg(clamped_mean("lat"), clamped_mean("lon"), *sums)
    )


def _solve_cluster_median(key: tuple[pa.Scalar], sectors: pa.Table) -> pa.Table:
    points, weights = points_and_weights(sectors)
    pickup_count = int(weights.sum())
    (lat, lon), lower_bound = _ellipsoid_median(points, weights / pickup_count)
    mean_distance = sectors["distance"].to_numpy().sum() / pickup_count
    values = (key[0].as_py(), pickup_count, lat, lon, mean_distance, lower_bound)
    return pa.table([[value] for value in values], names=_SOLUTION_SCHEMA.names)


def _ellipsoid_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the geometric median of weighted points and a lower bound on its mean distance.

    Each step of the ellipsoid method bisects a region known to contain the minimum. It is not slowed
    by the objective being non-smooth at popular locations, and it yields the bound at no extra cost.
    """
    center = points[weights.argmax()]
    axes = np.eye(2) * np.linalg.norm(points - center, axis=1).max()
    best_point = center
    upper_bound = np.inf
    lower_bound = 0.0
    for _ in range(_SOLVER_STEPS):
        distances = np.hypot(*(center - points).T)
        objective = weights @ distances
        gradient = axes.T @ (
            (weights / np.where(distances > 0, distances, np.inf)) @ (center - points)
        )
        gradient_norm = np.linalg.norm(gradient)
        if objective < upper_bound:
            best_point, upper_bound = center, objective
        lower_bound = max(lower_bound, objective - gradient_norm)
        if upper_bound - lower_bound <= 1e-6 * upper_bound:
            break
        direction = gradient / gradient_norm
        step = axes @ direction
        center = center - step / 3
        axes = math.sqrt(4 / 3) * axes + (2 / 3 - math.sqrt(4 / 3)) * np.outer(
            step, direction
        )
    return best_point, float(lower_bound)
