"""Map layers written as newline-delimited GeoJSON for GIS tools and web maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    lit,
    size,
    struct,
    to_json,
    when,
    zip_with,
)


def write_cluster_layer(outlines_df: DataFrame, folder: str) -> None:
    """Write each cluster outline to a new directory as a feature with its centre and pickup count.

    The geometry is a Point for one vertex, a LineString for two, and a Polygon otherwise.
    """
    vertices = zip_with("lons", "lats", lambda lon, lat: array(lon, lat))
    properties = struct("cid", "clat", "clon", "pickups", "area").alias("properties")

    def build_feature(geometry_type: str, coordinates: Column) -> Column:
        geometry = struct(
            lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        )
        fields = lit("Feature").alias("type"), geometry.alias("geometry"), properties
        return to_json(struct(*fields))

    ring = array_append(vertices, vertices[0])
    outlines_df.select(
        when(size("lons") == 1, build_feature("Point", vertices[0]))
        .when(size("lons") == 2, build_feature("LineString", vertices))
        .otherwise(build_feature("Polygon", array(ring)))
    ).write.text(folder)
