"""Tests for load-balanced zones and cluster convex hulls."""

from __future__ import annotations

import json
from fractions import Fraction

import numpy as np
import pytest

from kerbside.learning.outlines import compute_cluster_hulls
from kerbside.model import ClusterModel
from kerbside.operators.zoning import build_balanced_zones
from kerbside.plans import geography
from kerbside.sources.map_layers import write_cluster_layer
from tests.support import create_pickups_df, get_coordinates, load_valid_pickups

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["medium_folder", "awkward_folder"], indirect=True
)


def assert_balanced_tiling(zones, points: np.ndarray) -> None:
    lat, lon = points.T
    max_ties = max(np.unique(axis, return_counts=True)[1].max() for axis in (lat, lon))
    zones_per_point = np.zeros(len(points))
    total_area = 0
    for _, south, north, west, east, pickup_count in zones:
        in_zone = (lat >= south) & ((lat < north) | (north == 90))
        in_zone &= (lon >= west) & ((lon < east) | (east == 180))
        assert south < north and west < east and pickup_count == in_zone.sum()
        assert abs(pickup_count - len(points) / 16) <= len(points) / 1000 + 2 * max_ties
        zones_per_point += in_zone
        total_area += (Fraction(north) - Fraction(south)) * (
            Fraction(east) - Fraction(west)
        )
    assert sorted(zone.zone_id for zone in zones) == list(range(16))
    assert (zones_per_point == 1).all() and total_area == 180 * 360


@parametrize_datasets
def test_zones_tile_the_globe_with_balanced_pickup_counts(spark, folder):
    zones = geography.equal_load_zones(spark, folder).collect()
    assert_balanced_tiling(zones, get_coordinates(load_valid_pickups(folder)))


@pytest.mark.parametrize("spot", [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0)])
def test_zones_have_positive_area_when_all_pickups_share_a_location(spark, spot):
    points = np.array([spot] * 9)
    assert_balanced_tiling(
        build_balanced_zones(create_pickups_df(spark, points)).collect(), points
    )


def reference_convex_hull(pickups) -> list[tuple[float, float]]:
    """Compute the convex hull with the monotone chain algorithm in exact decimal arithmetic."""
    points = sorted(
        {(Fraction(str(x)), Fraction(str(y))) for x, y in zip(pickups.lon, pickups.lat)}
    )

    def build_half_hull(sorted_points):
        vertices = []
        for x, y in sorted_points:
            while len(vertices) > 1:
                (x0, y0), (x1, y1) = vertices[-2:]
                if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                    break
                vertices.pop()
            vertices.append((x, y))
        return vertices[:-1]

    return [
        (float(x), float(y))
        for x, y in build_half_hull(points) + build_half_hull(points[::-1]) or points
    ]


@parametrize_datasets
def test_cluster_hulls_match_reference_convex_hulls(spark, folder):
    vertices = (
        geography.export_cluster_map(spark, folder).toPandas().sort_values("corner_no")
    )
    clusters = load_valid_pickups(folder).groupby("cid")
    assert set(vertices.cid) == set(clusters.groups)
    for cid, pickups in clusters:
        actual = vertices[vertices.cid == cid]
        expected = reference_convex_hull(pickups)
        x, y = (np.array(expected) - expected[0]).T
        assert list(zip(actual.lon, actual.lat)) == expected and set(
            actual.pickups
        ) == {len(pickups)}
        assert actual.corner_no.tolist() == list(range(1, len(expected) + 1))
        np.testing.assert_allclose(
            actual.area, (x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2
        )


def test_cluster_layer_writes_point_linestring_or_closed_polygon(spark, tmp_path):
    line = [(20 + step / 10, step * 0.3) for step in range(8)]
    square = [
        (40.0, 0.0),
        (40.0, 1.0),
        (41.0, 1.0),
        (41.0, 0.0),
        (40.5, 0.5),
        (40.5, -1e-12),
    ]
    pickups = create_pickups_df(spark, [(1.0, 2.0)] * 3 + line + square).repartition(3)
    model = ClusterModel.from_points([(0, 0), (20, 0), (40, 0)])
    write_cluster_layer(compute_cluster_hulls(pickups, model), f"{tmp_path}/layer")
    features = [
        json.loads(row.value) for row in spark.read.text(f"{tmp_path}/layer").collect()
    ]
    features.sort(key=lambda feature: feature["properties"]["cid"])
    assert [feature["geometry"] for feature in features] == [
        {"type": "Point", "coordinates": [2, 1]},
        {"type": "LineString", "coordinates": [[0, 20], [2.1, 20.7]]},
        {
            "type": "Polygon",
            "coordinates": [[[0, 40], [1, 40], [1, 41], [0, 41], [0, 40]]],
        },
    ]
    assert features[2]["properties"] == {
        "cid": 2,
        "clat": 40,
        "clon": 0,
        "pickups": 6,
        "area": 1,
    }
