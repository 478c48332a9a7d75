"""In-memory fixed-radius neighbour search over a single task's points, using NumPy."""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from kerbside.functions.geo import EARTH_RADIUS_KM

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Safety factor applied to distances to allow for rounding errors.
SEARCH_MARGIN = 1.001

POINT_COLUMNS = ("micros", "lat", "lon")

# Side length of a search box in multiples of the search radius; must be at least 2.
_BOX_SIZE_IN_RADII = 4
# Multipliers for hashing grid coordinates. A hash collision only costs a few extra comparisons.
_HASH_STRIDES = np.array(
    [1, 0x1E3779B97F4A7C15, 0x3F58476D1CE4E5B9, 0x14D049BB133111EB]
)
_PAIR_BATCH_SIZE = 50_000


class SearchRadius(NamedTuple):
    """Maximum distance and time difference for two points to count as neighbours."""

    km: float
    micros: int

    @property
    def degrees(self) -> float:
        """Upper bound on the latitude difference between neighbours."""
        return math.degrees(self.km / EARTH_RADIUS_KM) * SEARCH_MARGIN


def find_isolated_points(points: pa.Table, radius: SearchRadius) -> pa.Table:
    """Return the rows flagged ``own`` that have no neighbour in ``points`` within ``radius``."""
    micros, lat, lon = (points[name].to_numpy() for name in POINT_COLUMNS)
    is_isolated = points["own"].to_numpy().copy()
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    cos_lat = np.cos(lat_rad)
    xyz = np.array(
        [cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad)]
    )
    xyz *= EARTH_RADIUS_KM

    def compute_grid_coords(cell_km: float) -> np.ndarray:
        return np.array(
            [micros // radius.micros, *np.floor(xyz / cell_km).astype("int64")]
        )

    def mark_neighbours(left: np.ndarray, right: np.ndarray) -> None:
        is_candidate = (left != right) & (
            abs(micros[left] - micros[right]) <= radius.micros
        )
        is_candidate &= abs(lat[left] - lat[right]) <= radius.degrees
        left, right = left[is_candidate], right[is_candidate]
        hav_lat, hav_lon = (
            np.sin(np.radians(axis[left] - axis[right]) / 2) ** 2 for axis in (lat, lon)
        )
        haversine = np.minimum(hav_lat + cos_lat[left] * cos_lat[right] * hav_lon, 1)
        in_radius = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine)) <= radius.km
        is_isolated[left[in_radius]] = is_isolated[right[in_radius]] = False

    # Any two points in a cell are neighbours, so dense cells need only one comparison per point.
    cell_order = np.argsort(
        _HASH_STRIDES
        @ compute_grid_coords(radius.km / SEARCH_MARGIN / math.sqrt(len(xyz)))
    )
    mark_neighbours(cell_order[1:], cell_order[:-1])

    box_coords, box_offsets = np.divmod(
        compute_grid_coords(radius.km * SEARCH_MARGIN), _BOX_SIZE_IN_RADII
    )
    box_keys = _HASH_STRIDES @ box_coords
    box_order = np.argsort(box_keys)
    probes, candidate_keys = _find_candidate_boxes(
        box_order[is_isolated[box_order]], box_keys, box_offsets
    )
    start, stop = (
        np.searchsorted(box_keys[box_order], candidate_keys, side)
        for side in ("left", "right")
    )
    # Scan the candidate boxes in vectorised batches, dropping each probe after its first match.
    while (is_active := is_isolated[probes] & (start < stop)).any():
        probes = probes[is_active]
        start = start[is_active]
        stop = stop[is_active]
        batch_sizes = np.minimum(
            stop - start, math.ceil(_PAIR_BATCH_SIZE / len(probes))
        )
        start += batch_sizes
        candidates = np.arange(batch_sizes.sum()) + np.repeat(
            start - batch_sizes.cumsum(), batch_sizes
        )
        mark_neighbours(np.repeat(probes, batch_sizes), box_order[candidates])
    return points.select(POINT_COLUMNS).filter(is_isolated)


def _find_candidate_boxes(
    probes: np.ndarray, box_keys: np.ndarray, box_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each probe with the keys of its own box and every other box within the search radius."""
    keys = box_keys[probes]
    for offsets, stride in zip(box_offsets, _HASH_STRIDES, strict=True):
        at_low_edge = offsets[probes] == 0
        at_high_edge = offsets[probes] == _BOX_SIZE_IN_RADII - 1
        probes = np.concatenate([probes, probes[at_low_edge], probes[at_high_edge]])
        keys = np.concatenate(
            [keys, keys[at_low_edge] - stride, keys[at_high_edge] + stride]
        )
    return probes, keys
