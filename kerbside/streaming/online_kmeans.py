"""Streaming k-means that updates cluster centres from live demand without a full retraining."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from kerbside.model import ClusterModel, Point
from kerbside.operators.assign import with_nearest
from kerbside.operators.messages import parse_messages
from kerbside.schemas import CENTER_SCHEMA, DOUBLE, LONG, build_schema
from kerbside.sources.folders import BatchId
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.topics import Topic
from kerbside.streaming.runs import StreamRunConfig, foreach_batch_writer
from kerbside.workspace import create_local_df

LIVE_CENTER_SCHEMA = build_schema(
    CENTER_SCHEMA, weight=DOUBLE, pickups=LONG, shift=DOUBLE
)


class _ClusterTotals(NamedTuple):
    pickups: int = 0
    lat_sum: float = 0.0
    lon_sum: float = 0.0


class LiveCenter(NamedTuple):
    """An incrementally updated cluster centre.

    ``weight`` is its exponentially decayed demand, ``pickups`` its cumulative pickup count, and
    ``shift`` its distance in degrees from its initial position.
    """

    cid: int
    clat: float
    clon: float
    weight: float
    pickups: int = 0
    shift: float = 0.0

    def after(
        self, batch_totals: _ClusterTotals, decay: float, origin: Point
    ) -> LiveCenter:
        """Return the centre at the weighted mean of its decayed history and a batch's pickups."""
        decayed_weight = self.weight * decay
        weight = decayed_weight + batch_totals.pickups
        point = (self.clat, self.clon)
        if batch_totals.pickups:
            point = (
                (decayed_weight * self.clat + batch_totals.lat_sum) / weight,
                (decayed_weight * self.clon + batch_totals.lon_sum) / weight,
            )
        pickups = self.pickups + batch_totals.pickups
        return LiveCenter(self.cid, *point, weight, pickups, math.dist(point, origin))


def live_centers_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the :func:`start_online_kmeans` state table, with a :class:`LiveCenter` per cluster."""
    return KeyedTable(spark, path, LIVE_CENTER_SCHEMA, key=("cid",))


def start_online_kmeans(
    spark: SparkSession,
    topic: Topic,
    model: ClusterModel,
    path: str,
    run: StreamRunConfig,
    decay: float = 0.9,
    starting_weight: float = 1.0,
) -> StreamingQuery:
    """Update each centre per batch to the weighted mean of its previous position and new pickups.

    Each batch first multiplies the previous weight by ``decay``: 1 retains all history, and 0 uses
    only the latest batch. Unlike the other streaming jobs, this one depends on batch boundaries by
    design. A batch retried after a failure is still applied only once.
    """
    if not 0 <= decay <= 1:
        raise ValueError("decay must be between 0 and 1")
    table = live_centers_table(spark, path).create_if_missing()
    origins = model.points_by_cid()
    initial_centers = [LiveCenter(*center, starting_weight) for center in model.centers]

    def update_centers(batch: DataFrame, batch_id: BatchId) -> None:
        centers = [
            LiveCenter(*row) for row in table.read().collect()
        ] or initial_centers
        current_model = ClusterModel.of(
            (center.cid, center.clat, center.clon) for center in centers
        )
        clusters = with_nearest(batch, current_model).groupBy("cid")
        sums = clusters.agg(count("*"), F.sum("lat"), F.sum("lon")).collect()
        totals_by_cid = {cid: _ClusterTotals(*totals) for cid, *totals in sums}
        updated_centers = [
            center.after(
                totals_by_cid.get(center.cid, _ClusterTotals()),
                decay,
                origins[center.cid],
            )
            for center in centers
        ]
        table.upsert(
            create_local_df(spark, updated_centers, LIVE_CENTER_SCHEMA).coalesce(1),
            batch_id,
        )

    records, run = run.reading(spark, topic)
    locations = parse_messages(records).select("lat", "lon")
    return run.start(
        spark,
        foreach_batch_writer(locations, update_centers, table.has_batch),
        "online_kmeans",
    )
