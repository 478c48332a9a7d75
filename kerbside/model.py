"""The cluster model: centers keyed by cluster id, small enough to embed in a query plan."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import CENTER_SCHEMA
from kerbside.workspace import create_local_df

MAX_CENTERS = 100_000

Point = tuple[float, float]


class Center(NamedTuple):
    """A cluster's id and the coordinates of its center."""

    cid: int
    clat: float
    clon: float


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centers sorted by ascending ``cid``, which is also the distance tie-breaker."""

    centers: tuple[Center, ...]

    @classmethod
    def of(cls, centers: Iterable[Sequence[float]]) -> ClusterModel:
        """Build a model from ``(cid, clat, clon)`` triples in any order."""
        ordered = sorted(
            Center(int(cid), float(lat), float(lon)) for cid, lat, lon in centers
        )
        if len(ordered) > MAX_CENTERS:
            raise ValueError(f"a model holds at most {MAX_CENTERS} centres")
        if len({center.cid for center in ordered}) != len(ordered):
            raise ValueError("cluster numbers must be unique")
        if not all(math.isfinite(center.clat + center.clon) for center in ordered):
            raise ValueError("centres must have finite coordinates")
        return cls(tuple(ordered))

    @classmethod
    def from_points(cls, points: Iterable[Sequence[float]]) -> ClusterModel:
        """Build a model from ``(lat, lon)`` points, assigning sequential cluster ids from zero."""
        return cls.of((cid, lat, lon) for cid, (lat, lon) in enumerate(points))

    @classmethod
    def from_frame(cls, centers: DataFrame) -> ClusterModel:
        """Build a model from a DataFrame of centers, raising if it exceeds ``MAX_CENTERS`` rows."""
        return cls.of(
            centers.selectExpr(*CENTER_SCHEMA.names).limit(MAX_CENTERS + 1).collect()
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centers as a DataFrame of ``cid, clat, clon``."""
        return create_local_df(spark, self.centers, CENTER_SCHEMA)

    @property
    def cids(self) -> list[int]:
        """The cluster ids in ascending order."""
        return [center.cid for center in self.centers]

    @property
    def points(self) -> np.ndarray:
        """An array with one ``clat, clon`` row per center."""
        return np.array([center[1:] for center in self.centers], dtype=float).reshape(
            -1, 2
        )

    @property
    def key_digits(self) -> int:
        """The padded width of cluster ids in row keys, so key ranges match cluster id ranges."""
        return len(str(max(self.cids))) if len(self) > 10 else 1

    def points_by_cid(self) -> dict[int, Point]:
        """Return a mapping from cluster id to ``(clat, clon)``."""
        return {cid: (lat, lon) for cid, lat, lon in self.centers}

    def __len__(self) -> int:
        return len(self.centers)
