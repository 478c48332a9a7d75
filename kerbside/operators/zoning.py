"""Load-balanced rectangular zones. Using the zone as a key prefix distributes writes evenly."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_percentile, col, get, lit

from kerbside.operators.assign import filter_valid_locations
from kerbside.schemas import DOUBLE, INT, LONG, build_schema
from kerbside.workspace import create_local_df

LOAD_ZONE_SCHEMA = build_schema(
    zone_id=INT,
    lat_from=DOUBLE,
    lat_to=DOUBLE,
    lon_from=DOUBLE,
    lon_to=DOUBLE,
    pickups=LONG,
)

# The relative rank error of a zone boundary is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def build_balanced_zones(
    pickups: DataFrame, num_bands: int = 4, zones_per_band: int = 4
) -> DataFrame:
    """Split the globe into latitude bands with equal pickup counts, then split each by longitude.

    Lower bounds are inclusive; upper bounds are exclusive except at the coordinate limits. Bounds
    come from mergeable quantile sketches, avoiding a sort; ``pickups`` is then counted exactly.
    Pickups with the same latitude or longitude cannot be split, so adjacent zones may get fewer.
    """
    valid = filter_valid_locations(pickups)
    lat_bounds = _compute_bucket_bounds(
        valid.agg(_approx_quantiles("lat", num_bands)).first()[0], num_bands, 90
    )
    banded = valid.withColumn("band", _bucket_index("lat", lit(lat_bounds), num_bands))
    quantiles = dict(
        banded.groupBy("band").agg(_approx_quantiles("lon", zones_per_band)).collect()
    )
    lon_bounds = [
        _compute_bucket_bounds(quantiles.get(band), zones_per_band, 180)
        for band in range(num_bands)
    ]
    lon_bucket = _bucket_index("lon", get(lit(lon_bounds), "band"), zones_per_band)
    zone_counts = dict(
        banded.groupBy(col("band") * zones_per_band + lon_bucket).count().collect()
    )
    zone_bounds = (
        (*lat_range, *lon_range)
        for lat_range, band_lon_bounds in zip(
            pairwise(lat_bounds), lon_bounds, strict=True
        )
        for lon_range in pairwise(band_lon_bounds)
    )
    zones = [
        (zone_id, *bounds, zone_counts.get(zone_id, 0))
        for zone_id, bounds in enumerate(zone_bounds)
    ]
    return create_local_df(pickups.sparkSession, zones, LOAD_ZONE_SCHEMA)


def _approx_quantiles(axis: str, num_buckets: int) -> Column:
    return approx_percentile(
        axis, [i / num_buckets for i in range(num_buckets + 1)], _PERCENTILE_ACCURACY
    )


def _compute_bucket_bounds(
    quantiles: Sequence[float] | None, num_buckets: int, limit: float
) -> list[float]:
    """Return bounds from ``-limit`` to ``limit``, separating duplicates by the smallest float step."""
    bounds = [
        -float(limit),
        *(quantiles or [0.0] * (num_buckets + 1))[1:-1],
        float(limit),
    ]
    for i in range(1, num_buckets):
        bounds[i] = max(bounds[i], math.nextafter(bounds[i - 1], math.inf))
    for i in range(num_buckets - 1, 0, -1):
        bounds[i] = min(bounds[i], math.nextafter(bounds[i + 1], -math.inf))
    return bounds


def _bucket_index(axis: str, bounds: Column, num_buckets: int) -> Column:
    """Return the 0-based index of the bucket in ``bounds`` that contains a row's coordinate."""
    return sum(
        ((col(axis) >= bounds[i]).cast("int") for i in range(1, num_buckets)), lit(0)
    )
