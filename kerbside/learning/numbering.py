"""Keep cluster IDs stable when a model is retrained."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.model import ClusterModel
from kerbside.operators.assign import label, with_nearest
from kerbside.operators.fit import compute_center_loads


class _Overlap(NamedTuple):
    old_cid: int
    new_cid: int
    pickups: int


def align_cluster_ids(
    locations: DataFrame, old_model: ClusterModel, new_model: ClusterModel
) -> ClusterModel:
    """Give each cluster in ``new_model`` the ID of the old cluster it shares the most pickups with.

    Matching is greedy and one-to-one, largest overlap first. An unmatched cluster gets an ID that
    ``old_model`` never used, so an existing ID is never reassigned to an unrelated area.
    """
    overlaps = (
        label(_with_old_cid(locations, old_model), new_model)
        .groupBy("old_cid", "cid")
        .sum("weight")
    )
    # Safe to collect: one row per overlapping pair of clusters, bounded by the model sizes.
    id_mapping = _match_clusters([_Overlap(*row) for row in overlaps.collect()])
    unused_ids = count(max(old_model.cids) + 1)
    return ClusterModel.of(
        (id_mapping[cid] if cid in id_mapping else next(unused_ids), lat, lon)
        for cid, lat, lon in new_model.centers
    )


def measure_cluster_stability(
    locations: DataFrame, old_model: ClusterModel, new_model: ClusterModel
) -> DataFrame:
    """Return each new centre with its ``pickups`` and how many of them ``kept`` their cluster ID."""
    has_same_cid = col("cid") == col("old_cid")
    loads = compute_center_loads(
        _with_old_cid(locations, old_model), new_model, "weight", {"kept": has_same_cid}
    )
    return loads.drop("cost", "kept_cost")


def _with_old_cid(locations: DataFrame, old_model: ClusterModel) -> DataFrame:
    return with_nearest(locations, old_model).withColumnRenamed("cid", "old_cid")


def _match_clusters(overlaps: Sequence[_Overlap]) -> dict[int, int]:
    id_mapping, used_ids = {}, set()
    for old_cid, new_cid, _ in sorted(
        overlaps, key=lambda overlap: (-overlap.pickups, overlap)
    ):
        if new_cid not in id_mapping and old_cid not in used_ids:
            id_mapping[new_cid] = old_cid
            used_ids.add(old_cid)
    return id_mapping
