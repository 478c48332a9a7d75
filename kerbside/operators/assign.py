"""Assign each pickup to its nearest center without a shuffle, in batch or streaming queries.

These expressions have dozens of terms and are rebuilt on every training iteration, so they are
passed to Spark as SQL strings, which takes one JVM call instead of one per operator.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from kerbside.functions.geo import is_valid_location, squared_degrees_sql
from kerbside.model import ClusterModel
from kerbside.operators.center_grid import CANDIDATE_COLUMNS, CenterGrid
from kerbside.schemas import CENTER_SCHEMA

# Whole-stage codegen fuses a stage into one method, and the JVM does not JIT-compile methods over
# 8000 bytes. This many distance expressions fit alongside a parser or a second model.
_FUSED_CENTERS = 12


def filter_valid_locations(pickups: DataFrame) -> DataFrame:
    """Return the rows with a valid latitude and longitude."""
    return pickups.filter(is_valid_location())


def label(pickups: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the rows with valid locations, adding ``cid, clat, clon`` of the nearest center.

    A model trained on empty input has no centers and produces an empty result.
    """
    if not model:
        return with_nearest(pickups.limit(0), ClusterModel.from_points([(0, 0)]))
    return with_nearest(filter_valid_locations(pickups), model)


def score(pickups: DataFrame, model: ClusterModel) -> DataFrame:
    """Like :func:`label`, but keep invalid rows and set their location and cluster to null."""
    masked_cols = {
        name: when(is_valid_location(), col(name))
        for name in ("lat", "lon", *CENTER_SCHEMA.names)
    }
    return with_nearest(pickups, model).withColumns(masked_cols)


def with_nearest(
    rows: DataFrame, model: ClusterModel, iterating: bool = False
) -> DataFrame:
    """Set ``cid, clat, clon`` to the center nearest to ``lat, lon`` in degrees, lowest cid on ties.

    No rows are dropped; the result for an invalid location is arbitrary. Small models use a
    brute-force search. Larger ones first narrow it to a few candidates with a broadcast join.

    ``iterating`` keeps center coordinates out of the generated code. Models of the same size then
    share that code, so each training iteration reuses it already compiled and JIT-warmed.
    """
    if not model:
        raise ValueError("the model has no centres")
    if len(model) > _FUSED_CENTERS:
        grid = CenterGrid(model)
        candidates = broadcast(grid.candidates(rows.sparkSession))
        joined = (
            grid.with_shortlist(rows).join(candidates, "_shortlist").drop("_shortlist")
        )
        return with_nearest_candidate(joined, grid.most_candidates)

    cids = _array_sql(f"{cid}L" for cid in model.cids)
    lats, lons = ([f"({value}D)" for value in axis] for axis in model.points.T.tolist())
    if iterating:
        # Depending on a column prevents constant folding, so Spark passes the array as an object.
        arrays = cids, *(
            f"IF(lat IS NULL, NULL, {_array_sql(axis)})" for axis in (lats, lons)
        )
        with_candidates = rows.withColumns(
            dict(zip(CANDIDATE_COLUMNS, map(expr, arrays), strict=True))
        )
        return with_nearest_candidate(with_candidates, len(model))
    with_argmin = _with_argmin_index(rows, list(map(squared_degrees_sql, lats, lons)))
    return _with_center_at_index(with_argmin, cids, _array_sql(lats), _array_sql(lons))


def with_nearest_briefly(rows: DataFrame, model: ClusterModel) -> DataFrame:
    """Like :func:`with_nearest`, but as one compact expression: slower per row, far faster to plan.

    Suited to streams with small micro-batches, since Spark replans the query for each one.
    """
    centers_json = json.dumps([center._asdict() for center in model.centers])
    centers = from_json(lit(centers_json), ArrayType(CENTER_SCHEMA))

    def pair_with_distance(center: Column) -> Column:
        dlat = col("lat") - center.clat
        dlon = col("lon") - center.clon
        return struct(dlat * dlat + dlon * dlon, center.alias("center"))

    nearest = array_min(transform(centers, pair_with_distance)).center
    return rows.select("*", inline(array(nearest)))


def with_nearest_candidate(rows: DataFrame, max_candidates: int) -> DataFrame:
    """Replace the ``_cids, _lats, _lons`` arrays with the nearest candidate (the first on ties)."""
    if max_candidates <= _FUSED_CENTERS:
        distances = [
            squared_degrees_sql(f"get(_lats, {index})", f"get(_lons, {index})")
            for index in range(max_candidates)
        ]
        with_argmin = _with_argmin_index(rows, distances)
    else:
        # A higher-order function handles arrays of any length, but runs several times slower.
        distance_array = expr(
            f"zip_with(_lats, _lons, (y, x) -> {squared_degrees_sql('y', 'x')})"
        )
        index = array_position("_distances", array_min("_distances")).cast("int") - 1
        with_argmin = rows.withColumn("_distances", distance_array).withColumn(
            "_slot", index
        )
    return _with_center_at_index(with_argmin, *CANDIDATE_COLUMNS).drop(
        "_distances", *CANDIDATE_COLUMNS
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _with_argmin_index(rows: DataFrame, distances: Sequence[str]) -> DataFrame:
    names = [f"_distance_{index}" for index in range(len(distances))]
    cases = " ".join(f"WHEN {name} THEN {index}" for index, name in enumerate(names))
    return rows.selectExpr(
        "*",
        *(
            f"{distance} AS {name}"
            for distance, name in zip(distances, names, strict=True)
        ),
        f"least({', '.join(names)}, double('Infinity')) AS _least",
        f"CASE _least {cases} ELSE 0 END AS _slot",
    ).drop(*names, "_least")


def _with_center_at_index(
    rows: DataFrame, cids: str, lats: str, lons: str
) -> DataFrame:
    center_cols = {
        # Keep cid non-nullable, or a later join on it adds a null filter that recomputes distances.
        "cid": expr(f"coalesce(get({cids}, _slot), -1L)"),
        "clat": expr(f"get({lats}, _slot)"),
        "clon": expr(f"get({lons}, _slot)"),
    }
    return rows.withColumns(center_cols).drop("_slot")
