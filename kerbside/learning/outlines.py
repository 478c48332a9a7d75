"""Compute the convex hull of each cluster's pickups, with longitude as x.

The hull of a union is the hull of its partial hulls' vertices. Each batch is therefore reduced to
its hull within its partition, the partial hulls are merged per salt bucket, and only the remaining
vertices are shuffled to one task per cluster. This handles skew, even when a single cluster holds
a third of all pickups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from kerbside.model import ClusterModel
from kerbside.operators.assign import label
from kerbside.operators.skew import SALT_BUCKETS

# A vertex within this many degrees of the edge between its neighbours is treated as collinear.
_COLLINEAR_TOLERANCE = 1e-10

_PARTIAL_HULL_SCHEMA = (
    "cid bigint, pickups bigint, lons array<double>, lats array<double>"
)


def compute_cluster_hulls(pickups: DataFrame, model: ClusterModel) -> DataFrame:
    """Return each non-empty cluster's centre, ``pickups``, hull and ``area`` in square degrees.

    ``lons`` and ``lats`` list the vertices counterclockwise from the lexicographically smallest.
    A single location gives one vertex, and collinear locations give two.
    """
    labelled = label(pickups, model).select("cid", "lon", "lat")
    partial_hulls = labelled.mapInArrow(_compute_partial_hulls, _PARTIAL_HULL_SCHEMA)
    salt = spark_partition_id() % SALT_BUCKETS
    merged = (
        partial_hulls.withColumn("lane", salt)
        .groupBy("cid", "lane")
        .applyInArrow(_merge_hulls, _PARTIAL_HULL_SCHEMA)
    )
    hulls = merged.groupBy("cid").applyInArrow(
        _finalize_hull, f"{_PARTIAL_HULL_SCHEMA}, area double"
    )
    return hulls.join(model.to_frame(pickups.sparkSession), "cid")


def _compute_partial_hulls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hulls, counts = {}, {}
    for batch in batches:
        cids = batch["cid"].to_numpy()
        points = batch["lon"].to_numpy() + 1j * batch["lat"].to_numpy()
        for cid in np.unique(cids).tolist():
            cluster_points = points[cids == cid]
            hulls[cid] = _convex_hull(
                np.append(hulls.get(cid, cluster_points[:0]), cluster_points)
            )
            counts[cid] = counts.get(cid, 0) + len(cluster_points)
    for cid, hull in hulls.items():
        yield from _hull_to_table(cid, counts[cid], hull).to_batches()


def _hull_to_table(cid: int, pickup_count: int, hull: np.ndarray) -> pa.Table:
    lons = hull.real.tolist()
    lats = hull.imag.tolist()
    return pa.table(
        {"cid": [cid], "pickups": [pickup_count], "lons": [lons], "lats": [lats]}
    )


def _points(parts: pa.Table) -> np.ndarray:
    return np.concatenate(parts["lons"].to_numpy()) + 1j * np.concatenate(
        parts["lats"].to_numpy()
    )


def _merge_hulls(parts: pa.Table) -> pa.Table:
    return _hull_to_table(
        parts["cid"][0].as_py(),
        parts["pickups"].to_numpy().sum(),
        _convex_hull(_points(parts)),
    )


def _finalize_hull(parts: pa.Table) -> pa.Table:
    merged = _merge_hulls(parts)
    hull = _drop_collinear_vertices(_points(merged))
    area = (
        _cross_product(np.roll(hull, -1), hull[0], hull).sum() / 2
        if len(hull) > 2
        else 0.0
    )
    hull_table = _hull_to_table(
        merged["cid"][0].as_py(), merged["pickups"][0].as_py(), hull
    )
    return hull_table.append_column("area", [[area]])


def _cross_product(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the 2D cross product, positive for points left of the edge. Inputs are complex numbers."""
    edge, offset = end - start, points - start
    return edge.real * offset.imag - edge.imag * offset.real


def _convex_hull(points: np.ndarray) -> np.ndarray:
    """Compute the hull with Quickhull, splitting each edge at the farthest point to its right."""
    leftmost, rightmost = points.min(), points.max()
    if leftmost == rightmost:
        return points[:1]
    vertices = []
    edges = [(rightmost, leftmost, points), (leftmost, rightmost, points)]
    while edges:
        start, end, candidates = edges.pop()
        cross = _cross_product(candidates, start, end)
        if (outside := candidates[cross < 0]).size:
            farthest = candidates[cross.argmin()]
            edges += [(farthest, end, outside), (start, farthest, outside)]
        else:
            vertices.append(start)
    return np.array(vertices)


def _drop_collinear_vertices(hull: np.ndarray) -> np.ndarray:
    """Repeatedly drop vertices that lie on the edge between their neighbours, closest first."""
    while len(hull) > 2:
        prev_vertices = np.roll(hull, 1)
        next_vertices = np.roll(hull, -1)
        projection = (
            (hull - prev_vertices) / (next_vertices - prev_vertices)
        ).real.clip(0, 1)
        distance = np.abs(
            hull - prev_vertices - projection * (next_vertices - prev_vertices)
        )
        if distance.min() > _COLLINEAR_TOLERANCE:
            break
        hull = np.delete(hull, distance.argmin())
    return np.roll(hull, -hull.argmin())
