"""Model overlapping elliptical zones as a two-dimensional Gaussian mixture, fitted by EM.

Popular pickup locations have identical coordinates, and an unregularized component that converges
on one collapses to a singular covariance. MLlib's estimator does not guard against this, so this
implementation applies a variance floor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.learning.points import points_and_weights, squared_distances
from kerbside.learning.seeding import Candidates, choose_centers, sample_candidates
from kerbside.schemas import DOUBLE, INT, build_schema
from kerbside.workspace import cached, create_local_df

ZONE_SCHEMA = build_schema(
    zone_id=INT,
    weight=DOUBLE,
    mean_lat=DOUBLE,
    mean_lon=DOUBLE,
    var_lat=DOUBLE,
    var_lon=DOUBLE,
    cov=DOUBLE,
)

# The square of 1e-4 degrees, the precision of the reported pickup coordinates.
VARIANCE_FLOOR = 1e-8

# Per zone: total responsibility, first and second moments about its mean, and weighted log density.
_SUFFICIENT_STATS = (
    "mass",
    "north",
    "east",
    "north_north",
    "east_east",
    "north_east",
    "log_density",
)


class GaussianMixture(NamedTuple):
    """Mixture parameters, each an array with one value per zone."""

    weight: np.ndarray
    mean_lat: np.ndarray
    mean_lon: np.ndarray
    var_lat: np.ndarray
    var_lon: np.ndarray
    cov: np.ndarray

    def sums(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the sufficient statistics (E-step). They are additive across batches."""
        dlat = points[:, :1] - self.mean_lat
        dlon = points[:, 1:] - self.mean_lon
        determinant = self.var_lat * self.var_lon - self.cov**2
        quadratic_form = (
            self.var_lon * dlat**2 - 2 * self.cov * dlat * dlon + self.var_lat * dlon**2
        )
        peak_density = np.maximum(self.weight, 1e-300) / (
            2 * np.pi * np.sqrt(determinant)
        )
        log_probs = np.log(peak_density) - quadratic_form / (2 * determinant)
        max_log_prob = log_probs.max(axis=1, keepdims=True)
        scaled_probs = np.exp(log_probs - max_log_prob)
        normalizer = scaled_probs.sum(axis=1, keepdims=True)
        weighted_responsibilities = scaled_probs / normalizer * weights[:, None]
        terms = (
            1,
            dlat,
            dlon,
            dlat**2,
            dlon**2,
            dlat * dlon,
            max_log_prob + np.log(normalizer),
        )
        return np.array(
            [(weighted_responsibilities * term).sum(axis=0) for term in terms]
        )

    def refitted(self, stats: np.ndarray) -> GaussianMixture:
        """Return the mixture re-estimated from the sufficient statistics (M-step)."""
        dlat, dlon, dlat_sq, dlon_sq, dlat_dlon = stats[1:6] / np.maximum(
            stats[0], 1e-300
        )
        return GaussianMixture(
            stats[0] / stats[0].sum(),
            self.mean_lat + dlat,
            self.mean_lon + dlon,
            dlat_sq - dlat**2 + VARIANCE_FLOOR,
            dlon_sq - dlon**2 + VARIANCE_FLOOR,
            dlat_dlon - dlat * dlon,
        )


def fit_zones(
    locations: DataFrame,
    num_zones: int = 10,
    max_iterations: int = 100,
    tolerance: float = 1e-4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``num_zones`` Gaussian components to weighted locations, scanning them once per iteration.

    EM starts from k-means|| centres and runs on all rows until an iteration improves the mean
    log-likelihood by less than ``tolerance``, for at most ``max_iterations``.
    """
    with cached(locations):
        candidates = sample_candidates(locations, num_zones, seed)
        if not len(candidates.points):
            return create_local_df(locations.sparkSession, [], ZONE_SCHEMA)
        mixture, log_likelihood = (
            _init_spherical_mixture(candidates, num_zones, seed),
            -np.inf,
        )
        for _ in range(max_iterations):
            stats = _compute_sufficient_stats(locations, mixture)
            mixture, previous_log_likelihood = mixture.refitted(stats), log_likelihood
            log_likelihood = stats[-1].sum() / stats[0].sum()
            if log_likelihood - previous_log_likelihood < tolerance:
                break
    zones = [
        (zone_id, *params)
        for zone_id, params in enumerate(np.column_stack(mixture).tolist())
    ]
    return create_local_df(locations.sparkSession, zones, ZONE_SCHEMA)


def _init_spherical_mixture(
    candidates: Candidates, num_zones: int, seed: int
) -> GaussianMixture:
    """Initialize equally weighted spherical components at k-means centres, with a pooled variance."""
    points, weights, cost = candidates
    means = np.resize(choose_centers(candidates, num_zones, seed), (num_zones, 2))
    mean_sq_distance = (
        cost + weights @ squared_distances(points, means).min(axis=1)
    ) / weights.sum()
    variance = np.full(num_zones, mean_sq_distance / 2 + VARIANCE_FLOOR)
    return GaussianMixture(
        np.full(num_zones, 1 / num_zones),
        *means.T,
        variance,
        variance,
        np.zeros(num_zones),
    )


def _compute_sufficient_stats(
    locations: DataFrame, mixture: GaussianMixture
) -> np.ndarray:
    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        zone_ids = np.arange(len(mixture.weight))
        for batch in batches:
            stats = mixture.sums(*points_and_weights(batch))
            yield pa.record_batch(
                [zone_ids, *stats], names=["zone", *_SUFFICIENT_STATS]
            )

    schema = ", ".join(
        ["zone bigint", *(f"{name} double" for name in _SUFFICIENT_STATS)]
    )
    totals = (
        locations.mapInArrow(compute_batch_stats, schema)
        .groupBy("zone")
        .sum(*_SUFFICIENT_STATS)
        .collect()
    )
    return np.array(sorted(totals))[:, 1:].T
