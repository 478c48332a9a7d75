"""Coordinate validation, distances and grid cells for rows with ``lat`` and ``lon`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371


def is_valid_location_sql(lat: str = "lat", lon: str = "lon") -> str:
    """Return the SQL expression for :func:`is_valid_location`."""
    return f"({lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180)"


def is_valid_location() -> Column:
    """Return true for valid coordinates, false if NaN or out of range, and null if missing."""
    return expr(is_valid_location_sql())


def is_invalid_location() -> Column:
    """Return true for invalid or missing coordinates. The result is never null."""
    return expr(f"{is_valid_location_sql()} IS NOT TRUE")


def squared_degrees_sql(to_lat: str, to_lon: str) -> str:
    """Return SQL for the squared Euclidean distance in degrees, which k-means minimises."""
    # Multiplication is twice as fast as pow(), and this is the hot path of most jobs.
    return f"(lat - {to_lat}) * (lat - {to_lat}) + (lon - {to_lon}) * (lon - {to_lon})"


def squared_degrees_to(lat: float, lon: float) -> Column:
    """Return the squared distance in degrees to a fixed point."""
    return expr(squared_degrees_sql(f"({float(lat)}D)", f"({float(lon)}D)"))


def squared_degrees_to_center() -> Column:
    """Return the squared distance in degrees to the row's centroid (``clat``, ``clon``)."""
    return expr(squared_degrees_sql("clat", "clon"))


def great_circle_km(to_lat: str, to_lon: str) -> Column:
    """Return the haversine distance in km to the given coordinate columns, accurate even at short range."""
    haversine = expr(
        f"""pow(sin(radians(lat - {to_lat}) / 2), 2)
        + cos(radians(lat)) * cos(radians({to_lat})) * pow(sin(radians(lon - {to_lon}) / 2), 2)"""
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def km_to_center() -> Column:
    """Return the great-circle distance in km to the row's centroid."""
    return great_circle_km("clat", "clon")


def cartesian_coordinates() -> dict[str, Column]:
    """Return geocentric ``x, y, z`` in km, which are continuous across the poles and the antimeridian."""
    lat, lon = radians("lat"), radians("lon")
    axis_distance_km = EARTH_RADIUS_KM * cos(lat)
    return {
        "x": axis_distance_km * cos(lon),
        "y": axis_distance_km * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return the row's grid cell indices, ``cell_lat`` and ``cell_lon``, at the given resolution."""
    return [
        floor(col(axis) * cells_per_degree).alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
