"""Spatial density analysis of pickups, independent of any cluster model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from kerbside.functions.geo import grid_cell
from kerbside.operators.assign import filter_valid_locations
from kerbside.schemas import LONG, build_schema
from kerbside.workspace import create_local_df

HOTSPOT_CELL_SCHEMA = build_schema(
    cell_lat=LONG,
    cell_lon=LONG,
    pickups=LONG,
    hotspot_lat=LONG,
    hotspot_lon=LONG,
    hotspot_pickups=LONG,
)
MAX_DENSE_CELLS = 200_000

Cell = tuple[int, int]


def filter_bounding_box(
    pickups: DataFrame, south: float, north: float, west: float, east: float
) -> DataFrame:
    """Return the rows inside a bounding box, excluding points on its boundary."""
    lat, lon = col("lat"), col("lon")
    return pickups.filter((lat > south) & (lat < north) & (lon > west) & (lon < east))


def compute_density_tiles(
    pickups: DataFrame, zoom_levels: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Count pickups and distinct bases per non-empty cell at each zoom level (cells per degree)."""
    return (
        filter_valid_locations(pickups)
        .withColumn("per_degree", explode(lit(list(zoom_levels))))
        .groupBy("per_degree", *grid_cell(col("per_degree")))
        .agg(F.count("*").alias("pickups"), count_distinct("base").alias("bases"))
    )


def find_hotspots(
    pickups: DataFrame, per_degree: int = 500, min_pickups: int = 3, one_in: int = 5000
) -> DataFrame:
    """Group dense grid cells that share an edge or a corner into hotspots.

    A cell is dense if it has at least ``min_pickups`` pickups and at least ``1 / one_in`` of the
    total. This caps the number of dense cells at ``one_in`` regardless of input size, so connected
    components are computed on the driver. Each hotspot is identified by its minimum cell.
    """
    if one_in > MAX_DENSE_CELLS:
        raise ValueError(f"one_in may be at most {MAX_DENSE_CELLS}")
    counts_df = filter_valid_locations(pickups).groupBy(*grid_cell(per_degree)).count()
    total = counts_df.agg(F.sum("count")).scalar()
    dense_df = counts_df.filter(
        (col("count") >= min_pickups) & (col("count") * one_in >= total)
    )
    cell_counts = {(lat, lon): count for lat, lon, count in dense_df.collect()}

    rows = []
    for hotspot in _find_connected_components(cell_counts):
        summary = (*min(hotspot), sum(cell_counts[cell] for cell in hotspot))
        rows += [(*cell, cell_counts[cell], *summary) for cell in hotspot]
    return create_local_df(pickups.sparkSession, rows, HOTSPOT_CELL_SCHEMA)


def _find_connected_components(cells: Iterable[Cell]) -> Iterator[list[Cell]]:
    unvisited = set(cells)
    while unvisited:
        component, frontier = [], [unvisited.pop()]
        while frontier:
            lat, lon = cell = frontier.pop()
            component.append(cell)
            neighbours = unvisited & set(
                product(range(lat - 1, lat + 2), range(lon - 1, lon + 2))
            )
            unvisited -= neighbours
            frontier += neighbours
        yield component
