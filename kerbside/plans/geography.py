"""Geospatial queries on pickup density and cluster geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, posexplode

from kerbside.learning.medians import geometric_medians
from kerbside.learning.outlines import compute_cluster_hulls
from kerbside.operators.density import compute_density_tiles, find_hotspots
from kerbside.operators.proximity import count_pickups_with_neighbours
from kerbside.operators.zoning import build_balanced_zones
from kerbside.plans.shared_sql import HAVERSINE_KM, TIMESTAMPED_PICKUPS, VALID_PICKUPS
from kerbside.sources.dataset import Dataset
from kerbside.sources.folders import VersionedOutput
from kerbside.sources.map_layers import write_cluster_layer
from kerbside.workspace import materialize, create_scratch_dir


def pickup_density_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups and distinct bases per grid cell at three zoom levels, for a heat map.

    Cells are 0.1, 0.01 and 0.001 degrees wide. Empty cells are omitted.
    """
    return compute_density_tiles(Dataset(spark, folder).pickups())


DENSITY_TILES_SQL = f"""
SELECT per_degree,
    floor(lat * per_degree)::BIGINT AS cell_lat, floor(lon * per_degree)::BIGINT AS cell_lon,
    count(*) AS pickups, count(DISTINCT base) AS bases
FROM (SELECT *, unnest([10, 100, 1000]) AS per_degree FROM {VALID_PICKUPS})
GROUP BY ALL
"""


def density_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find hotspots of any shape as connected components of dense cells, with no preset cluster count.

    Returns one row per dense grid cell (0.002 degrees wide), with the identifier and total pickups
    of its hotspot.
    """
    return find_hotspots(Dataset(spark, folder).pickups())


HOTSPOTS_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT floor(lat * 500)::BIGINT AS cell_lat, floor(lon * 500)::BIGINT AS cell_lon,
        count(*) AS pickups
    FROM {VALID_PICKUPS}
    GROUP BY 1, 2
    QUALIFY pickups >= 3 AND pickups * 5000 >= sum(pickups) OVER ()),
reachable AS (
    SELECT cell_lat, cell_lon, [cell_lat, cell_lon] AS other FROM dense
    UNION
    SELECT d.cell_lat, d.cell_lon, r.other
    FROM reachable r
    JOIN dense d ON abs(d.cell_lat - r.cell_lat) <= 1 AND abs(d.cell_lon - r.cell_lon) <= 1)
SELECT cell_lat, cell_lon, pickups, min(other)[1] AS hotspot_lat, min(other)[2] AS hotspot_lon,
    sum(pickups) OVER (PARTITION BY min(other))::BIGINT AS hotspot_pickups
FROM dense JOIN reachable USING (cell_lat, cell_lon)
GROUP BY 1, 2, 3
"""


def nearby_pickups_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups per cluster and hour that have a neighbour within 100 metres and two minutes.

    These are rides that could have been shared. The neighbouring pickup may be in any cluster.
    """
    dataset = Dataset(spark, folder)
    return count_pickups_with_neighbours(dataset.pickups(), dataset.model())


NEARBY_PICKUPS_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, dt, lat, lon, cid FROM {TIMESTAMPED_PICKUPS}),
accompanied AS (
    SELECT id
    FROM numbered
    JOIN (SELECT id AS other, dt AS other_dt, lat AS clat, lon AS clon FROM numbered)
        ON other_dt BETWEEN dt - INTERVAL 120 SECOND AND dt + INTERVAL 120 SECOND
    WHERE other <> id AND {HAVERSINE_KM} <= 0.1)
SELECT cid, hour(dt)::INT AS hr,
    count(*) AS pickups, count(*) FILTER (id IN (FROM accompanied)) AS accompanied
FROM numbered
GROUP BY 1, 2
"""


def cluster_geometric_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's geometric median: the waiting point minimizing mean distance to pickups.

    Unlike a k-means centre, it is robust to outliers. ``mean_distance`` is in degrees and is
    guaranteed to be within 0.05% of the optimum.
    """
    dataset = Dataset(spark, folder)
    return geometric_medians(dataset.pickups(), dataset.model())


def equal_load_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and save sixteen rectangular zones that cover the globe with near-equal pickup counts.

    One cluster can hold a third of all pickups, so prefixing keys with the cluster causes
    hotspotting in the table. Prefixing them with the zone avoids this.
    """
    zones = build_balanced_zones(Dataset(spark, folder).pickups())
    return VersionedOutput(spark, create_scratch_dir(spark, "zones")).write(
        zones.coalesce(1)
    )


def export_cluster_map(spark: SparkSession, folder: str) -> DataFrame:
    """Write a GeoJSON layer of each cluster's service area, and return the polygon vertices.

    Each polygon is the convex hull of the cluster's pickups. ``corner_no`` runs counterclockwise from
    the westernmost vertex, and each row repeats its cluster's ``pickups`` and ``area``.
    """
    dataset = Dataset(spark, folder)
    hulls = materialize(
        compute_cluster_hulls(dataset.pickups(), dataset.model()), "outlines"
    )
    write_cluster_layer(hulls, f"{create_scratch_dir(spark, 'map')}/layer")
    vertices = hulls.select(
        "*", posexplode(arrays_zip("lats", "lons")).alias("at", "corner")
    )
    return vertices.selectExpr(
        "cid",
        "at + 1 AS corner_no",
        "corner.lats AS lat",
        "corner.lons AS lon",
        "pickups",
        "area",
    )
