"""NumPy helpers for bounded sets of weighted locations, such as candidates or a single batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Sized to fit in the CPU cache, which makes computing distances more than twice as fast.
_DISTANCES_PER_BATCH = 40_000


def points_and_weights(
    locations: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``lat, lon`` as an (n, 2) array and ``weight`` as a 1-D array."""
    lat, lon, weight = (locations[name].to_numpy() for name in ("lat", "lon", "weight"))
    return np.array([lat, lon]).T, weight


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances, with shape (points, centers)."""
    lat_diff = points[:, 0] - centers[:, :1]
    lon_diff = points[:, 1] - centers[:, 1:]
    lat_diff *= lat_diff
    lon_diff *= lon_diff
    lat_diff += lon_diff
    return lat_diff.T


def nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index."""
    batches = np.array_split(
        points, 1 + len(points) * len(centers) // _DISTANCES_PER_BATCH
    )
    return np.concatenate(
        [squared_distances(batch, centers).argmin(axis=1) for batch in batches]
    )


def run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run weighted k-means and return the updated centers. Empty clusters keep their center."""
    centers = centers.copy()
    previous_assignments = None
    for _ in range(max_iterations):
        assignments = nearest_centers(points, centers)
        if np.array_equal(assignments, previous_assignments):
            break
        previous_assignments = assignments
        total_weights = np.bincount(assignments, weights, len(centers))
        for axis in (0, 1):
            weighted_sums = np.bincount(
                assignments, weights * points[:, axis], len(centers)
            )
            np.divide(
                weighted_sums,
                total_weights,
                out=centers[:, axis],
                where=total_weights > 0,
            )
    return centers
