"""Cluster center initialization with k-means|| (Bahmani et al., 2012).

Each round scans all locations and samples a few candidates per center, favoring locations that have
many pickups and are far from existing candidates. A final pass weights each candidate by its
nearest pickups. Only the candidates are collected to the driver, which picks the initial centers.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    log,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from kerbside.functions.draws import uniform
from kerbside.functions.geo import squared_degrees_to_center
from kerbside.learning.points import run_lloyd_iterations, squared_distances
from kerbside.model import MAX_CENTERS, ClusterModel, Point
from kerbside.operators.assign import with_nearest, with_nearest_candidate
from kerbside.operators.center_grid import CANDIDATE_COLUMNS

_ROUNDS = 3
_OVERSAMPLING_FACTOR = 5
_RESTARTS = 6
_TRIALS_PER_CENTER = 4
_CANDIDATE_ITERATIONS = 15


class Candidates(NamedTuple):
    """The centroid and count of the pickups assigned to each candidate, and the total cost."""

    points: np.ndarray
    weights: np.ndarray
    cost: float


def sample_candidates(locations: DataFrame, k: int, seed: int) -> Candidates:
    """Sample about ``15 * k`` candidates; fewer than ``k`` only if there are fewer locations."""
    by_group = sample_candidates_per_group(
        locations.withColumn("owner", lit(0)), k, seed
    )
    return by_group.get(0, Candidates(np.empty((0, 2)), np.empty(0), 0.0))


def sample_candidates_per_group(
    locations: DataFrame, k: int, seed: int
) -> dict[int, Candidates]:
    """Like :func:`sample_candidates`, but per ``owner``, which must be a model's cluster ID."""
    weight = col("weight")
    num_buckets = min(_OVERSAMPLING_FACTOR * k, MAX_CENTERS // (2 * _ROUNDS))
    sampled: dict[int, list[Point]] = {}
    distances_df = locations.withColumn("gap", lit(1.0))
    for round_num in count(1):
        # Weighted sampling with exponential keys: P(smallest key) is proportional to weight * gap.
        sample_key = log(-log(uniform(seed + round_num, "lat", "lon")) / weight) - log(
            "gap"
        )
        bucket = pmod(xxhash64(lit(round_num), "lat", "lon"), lit(num_buckets))
        sample_df = distances_df.groupBy("owner", bucket).agg(
            min_by(struct("lat", "lon"), sample_key)
        )
        new_points = sorted(
            (group, tuple(point)) for group, _, point in sample_df.collect() if point
        )
        if not new_points:
            break
        for group, point in new_points:
            sampled.setdefault(group, []).append(point)
        distances_df = _with_nearest_sampled(locations, sampled)
        if round_num >= _ROUNDS and all(
            len(sampled[group]) >= k for group, _ in new_points
        ):
            break
    return _compute_candidate_weights(distances_df) if sampled else {}


def _with_nearest_sampled(
    locations: DataFrame, sampled: dict[int, list[Point]]
) -> DataFrame:
    """Add the nearest candidate in each row's group (``cid``) and its squared distance (``gap``)."""
    if len(sampled) == 1:
        (points,) = sampled.values()
        assigned = with_nearest(
            locations, ClusterModel.from_points(points), iterating=True
        )
    else:
        candidate_ids = [list(range(len(points))) for points in sampled.values()]
        lats, lons = zip(*(np.transpose(points) for points in sampled.values()))
        table = pa.table(
            [list(sampled), candidate_ids, lats, lons], ["owner", *CANDIDATE_COLUMNS]
        )
        joined = locations.join(
            broadcast(locations.sparkSession.createDataFrame(table)), "owner"
        )
        assigned = with_nearest_candidate(joined, max(map(len, sampled.values())))
    return assigned.withColumn("gap", squared_degrees_to_center())


def _compute_candidate_weights(distances_df: DataFrame) -> dict[int, Candidates]:
    weight = col("weight")
    means = (F.sum(weight * col(axis)) / F.sum(weight) for axis in ("lat", "lon"))
    cost = F.sum(weight * col("gap"))
    stats_df = distances_df.groupBy("owner", "cid").agg(*means, F.sum(weight), cost)
    stats_by_group: dict[int, list] = {}
    for group, _, *stats in sorted(stats_df.collect()):
        stats_by_group.setdefault(group, []).append(stats)
    arrays = {group: np.array(rows) for group, rows in stats_by_group.items()}
    return {
        group: Candidates(a[:, :2], a[:, 2], a[:, 3].sum())
        for group, a in arrays.items()
    }


def choose_centers(candidates: Candidates, k: int, seed: int) -> np.ndarray:
    """Return the lowest-cost centers from several k-means++ runs on the candidates.

    If there are at most ``k`` candidates, return all distinct candidates instead.
    """
    points, weights, _ = candidates
    if len(points) <= k:
        return np.unique(points, axis=0)
    rng = np.random.default_rng(seed)
    inits = (
        _greedy_kmeans_plus_plus(points, weights, k, rng) for _ in range(_RESTARTS)
    )
    return min(
        (
            run_lloyd_iterations(points, weights, init, _CANDIDATE_ITERATIONS)
            for init in inits
        ),
        key=lambda centers: (
            weights * squared_distances(points, centers).min(axis=1)
        ).sum(),
    )


def _greedy_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick each center by sampling a few points by cost and keeping the one that reduces it most."""
    centers = []
    min_distances = np.full((len(points), 1), np.inf)
    sample_weights = weights
    while len(centers) < k and sample_weights.sum() > 0:
        trials = points[
            rng.choice(
                len(points), _TRIALS_PER_CENTER, p=sample_weights / sample_weights.sum()
            )
        ]
        trial_distances = np.minimum(min_distances, squared_distances(points, trials))
        best = (weights[:, None] * trial_distances).sum(axis=0).argmin()
        centers.append(trials[best])
        min_distances = trial_distances[:, [best]]
        sample_weights = weights * min_distances[:, 0]
    return np.array(centers)
