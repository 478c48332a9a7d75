"""Find pickups that have a neighbour in both space and time, at a cost linear in the input size.

Space and time are partitioned into large tiles, which are hashed into buckets (the ``lot`` column).
Each pickup is shuffled once to its tile's bucket and, if it is near a boundary, replicated to the
buckets of the adjacent tiles. Each bucket then holds every possible neighbour of its own pickups
and is searched in memory.

Buckets too large for memory are searched with a join instead. They are divided into cells small
enough that any two pickups in a cell are neighbours, so a count resolves any cell with several
pickups. Only a pickup that is alone in its cell becomes a probe, and with at most one probe per
cell, the number of probes near any point is bounded. Dense areas are never compared pairwise, each
probe stops at its first match, and skewed search blocks are split across tasks.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kerbside.functions.clock import HOUR, MICROSECOND, timestamp_ntz_literal
from kerbside.functions.general import null_as_false, integer_divide
from kerbside.functions.geo import great_circle_km, cartesian_coordinates
from kerbside.model import ClusterModel
from kerbside.operators.assign import filter_valid_locations, with_nearest
from kerbside.operators.neighbours import (
    SEARCH_MARGIN,
    POINT_COLUMNS,
    SearchRadius,
    find_isolated_points,
)
from kerbside.operators.skew import skew_aware_join
from kerbside.workspace import materialize

# Side length of a tile in multiples of the search radius. Larger tiles mean fewer replicas but more
# oversized buckets. At 32 there is about one replica per four pickups, regardless of density.
_TILE_SIZE_IN_RADII = 32
# Average bucket size and maximum size for an in-memory search, in multiples of ``block_points``.
_USUAL_LOT, _LARGEST_LOT = 0.2, 5
# Side length of a search block in multiples of the search radius. Larger blocks mean fewer blocks
# to search but more pickups to compare in each.
_BLOCK_SIZE_IN_RADII = 8

_SPATIAL_AXES = ("x", "y", "z")
_AXES = ("micros", *_SPATIAL_AXES)


def count_pickups_with_neighbours(
    pickups: DataFrame,
    model: ClusterModel,
    radius_km: float = 0.1,
    max_time_gap: timedelta = timedelta(seconds=120),
    block_points: int = 100_000,
) -> DataFrame:
    """Count all ``pickups`` and those with a neighbour (``accompanied``) per cluster and hour.

    A neighbour is another pickup within ``radius_km`` and ``max_time_gap``. The input is read once.
    A task searches at most five times ``block_points`` points in memory, and search blocks are
    split into parts of about ``block_points`` points.
    """
    radius = SearchRadius(radius_km, max_time_gap // MICROSECOND)
    micros = integer_divide(
        col("dt") - timestamp_ntz_literal(datetime.min), MICROSECOND
    ).alias("micros")
    valid_df = filter_valid_locations(pickups).filter(col("dt").isNotNull())
    points = materialize(valid_df.select(micros, "lat", "lon"), "points")

    # Count every pickup as having a neighbour, then subtract the isolated ones.
    counts_df = points.selectExpr(*POINT_COLUMNS, "1 AS pickups", "1 AS accompanied")
    adjustments_df = _find_isolated_rows(points, radius, block_points).selectExpr(
        *POINT_COLUMNS, "0", "-1"
    )
    hour = (integer_divide("micros", HOUR // MICROSECOND) % 24).cast("int").alias("hr")
    return (
        with_nearest(counts_df.union(adjustments_df), model)
        .groupBy("cid", hour)
        .agg(
            F.sum("pickups").alias("pickups"), F.sum("accompanied").alias("accompanied")
        )
    )


def _find_isolated_rows(
    points: DataFrame, radius: SearchRadius, block_points: int
) -> DataFrame:
    """Return the rows of ``points`` that have no neighbour within ``radius``."""
    num_buckets = math.ceil(points.count() / (_USUAL_LOT * block_points))
    bucketed_df = _assign_buckets(points, radius, max(num_buckets, 1))
    bucket_sizes = bucketed_df.groupBy("lot").agg(count("*").alias("crowd"))
    large_buckets = materialize(
        bucket_sizes.filter(col("crowd") > _LARGEST_LOT * block_points), "crowded-lots"
    )
    if large_buckets.isEmpty():
        return _find_isolated_in_small_buckets(bucketed_df, radius)

    joined_df = skew_aware_join(
        bucketed_df, large_buckets, "lot", spread_by=struct(*POINT_COLUMNS), how="left"
    )
    is_small = col("crowd").isNull()
    isolated_in_large = _find_isolated_in_large_buckets(
        joined_df.filter(~is_small), radius, block_points
    )
    return _find_isolated_in_small_buckets(
        joined_df.filter(is_small).drop("crowd"), radius
    ).union(isolated_in_large)


def _assign_buckets(
    points: DataFrame, radius: SearchRadius, num_buckets: int
) -> DataFrame:
    """Assign each point to its ``own`` bucket and replicate it to those of tiles in ``radius``."""
    tile, home_tile = col("block"), col("home")
    tiled_df = points.withColumns(cartesian_coordinates())
    tiled_df = tiled_df.withColumn("home", _home_block_key(radius, _TILE_SIZE_IN_RADII))
    return (
        _explode_to_nearby_blocks(tiled_df, radius, _TILE_SIZE_IN_RADII)
        # Drop replicas that hash to the point's own bucket, or the point would match itself.
        .filter(
            (tile == home_tile)
            | (pmod(tile, num_buckets) != pmod(home_tile, num_buckets))
        ).select(
            pmod(tile, num_buckets).alias("lot"),
            (tile == home_tile).alias("own"),
            *POINT_COLUMNS,
        )
    )


def _find_isolated_in_small_buckets(
    bucketed_df: DataFrame, radius: SearchRadius
) -> DataFrame:
    """Find isolated points, excluding replicas, in buckets that each fit in a task's memory."""
    schema = bucketed_df.select(*POINT_COLUMNS).schema.toNullable()
    return bucketed_df.groupBy("lot").applyInArrow(
        lambda bucket: find_isolated_points(bucket, radius), schema
    )


def _find_isolated_in_large_buckets(
    bucketed_df: DataFrame, radius: SearchRadius, block_points: int
) -> DataFrame:
    """Find isolated points, excluding replicas, in buckets of any size using joins."""
    distinct_df = bucketed_df.groupBy(*POINT_COLUMNS).agg(
        count_if("own").alias("count")
    )
    block_key = _home_block_key(radius, _BLOCK_SIZE_IN_RADII).alias("block")
    keyed_df = distinct_df.withColumns(cartesian_coordinates()).select(
        *POINT_COLUMNS, "count", block_key
    )
    points = materialize(keyed_df, "crowded-points")
    probes = (
        _aggregate_cells(points.filter("count > 0"), radius)
        .filter("crowd = 1")
        .select(*POINT_COLUMNS)
    )
    matched_probes = _find_probes_with_neighbours(probes, points, radius, block_points)
    return probes.join(matched_probes, list(POINT_COLUMNS), "anti")


def _aggregate_cells(points: DataFrame, radius: SearchRadius) -> DataFrame:
    """Count pickups per cell as ``crowd``; the point columns are only meaningful when it is 1."""
    cell_km = radius.km / SEARCH_MARGIN / math.sqrt(len(_SPATIAL_AXES))
    cell_keys = [
        integer_divide("micros", radius.micros),
        *(floor(col(axis) / cell_km) for axis in _SPATIAL_AXES),
    ]
    return (
        points.withColumns(cartesian_coordinates())
        .groupBy(*cell_keys)
        .agg(
            F.sum("count").alias("crowd"),
            *(F.min(name).alias(name) for name in POINT_COLUMNS),
        )
    )


def _block(axis: str, radius: SearchRadius, width: int, offset: int = 0) -> Column:
    """Return the block index along ``axis`` for a point shifted by ``offset`` search radii.

    Blocks are ``width`` radii wide, so this works for both tiles and search blocks.
    """
    if axis == "micros":
        return integer_divide(col(axis) + offset * radius.micros, width * radius.micros)
    return floor((col(axis) + offset * radius.km * SEARCH_MARGIN) / (width * radius.km))


def _home_block_key(radius: SearchRadius, width: int) -> Column:
    return xxhash64(*(_block(axis, radius, width) for axis in _AXES))


def _explode_to_nearby_blocks(
    df: DataFrame, radius: SearchRadius, width: int
) -> DataFrame:
    """Explode each row into one row per ``block`` within ``radius``."""
    for axis in _AXES:
        block_range = sequence(
            _block(axis, radius, width, -1), _block(axis, radius, width, 1)
        )
        df = df.withColumn(f"block_{axis}", explode(block_range))
    # A hash collision only costs a few extra comparisons, as the search checks the actual distance.
    return df.withColumn("block", xxhash64(*(f"block_{axis}" for axis in _AXES)))


def _find_probes_with_neighbours(
    probes: DataFrame, points: DataFrame, radius: SearchRadius, block_points: int
) -> DataFrame:
    """Return probes with a neighbour in ``points`` within ``radius``, excluding self-matches."""
    block_probes = _explode_to_nearby_blocks(
        probes.withColumns(cartesian_coordinates()), radius, _BLOCK_SIZE_IN_RADII
    )
    block_probes, points = split_blocks(
        block_probes.select(*probes.columns, "block"), points, block_points
    )

    candidates = points.selectExpr(
        *(f"{name} AS other_{name}" for name in (*POINT_COLUMNS, "block", "part"))
    )
    keys_match = (col("block") == col("other_block")) & (
        col("part") == col("other_part")
    )
    is_different_point = reduce(
        or_, (col(name) != col(f"other_{name}") for name in POINT_COLUMNS)
    )
    join_condition = keys_match & null_as_false(
        is_different_point & _is_within_radius(radius)
    )
    return (
        block_probes.join(candidates.hint("merge"), join_condition, "semi")
        .select(*probes.columns)
        .distinct()
    )


def split_blocks(
    probes: DataFrame, points: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``block`` into parts of about ``size`` points; copy its probes to each ``part``."""
    part_counts = points.groupBy("block").agg(ceil(count("*") / size).alias("parts"))
    skewed_blocks = materialize(part_counts.filter("parts > 1"), "crowded-blocks")
    point = struct(*POINT_COLUMNS)
    num_parts = coalesce("parts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = skew_aware_join(
            df, skewed_blocks, "block", spread_by=point, how="left"
        )
        return joined_df.withColumn("part", salt).drop("parts")

    all_salts = explode(sequence(lit(0), num_parts - 1))
    return with_salt(probes, all_salts), with_salt(
        points, pmod(xxhash64(point), num_parts)
    )


def _is_within_radius(radius: SearchRadius) -> Column:
    # Evaluate the cheap predicates first so that most pairs skip the great-circle calculation.
    return (
        (F.abs(col("micros") - col("other_micros")) <= radius.micros)
        & (F.abs(col("lat") - col("other_lat")) <= radius.degrees)
        & (great_circle_km("other_lat", "other_lon") <= radius.km)
    )
