"""K-means over weighted locations, with one aggregation per iteration.

MLlib's estimator cannot start from given centres, report per-iteration metrics, or use weights
during initialization. The jobs here need all three; use :func:`fit_with_mllib` when an MLlib
model is required.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.functions.geo import squared_degrees_to_center
from kerbside.learning.seeding import choose_centers, sample_candidates
from kerbside.model import ClusterModel
from kerbside.operators.assign import with_nearest
from kerbside.operators.fit import aggregate_weighted_locations
from kerbside.schemas import BOOLEAN, DOUBLE, INT, LONG, build_schema
from kerbside.workspace import cached, create_local_df, materialize

TRACE_SCHEMA = build_schema(round_no=INT, cost=DOUBLE, switched=LONG, settled=BOOLEAN)

# A centre shift this small is floating-point noise from summing the same rows in a different order.
CONVERGENCE_TOLERANCE_DEGREES = 1e-12


class Iteration(NamedTuple):
    """``cost`` and ``switched`` describe the assignment step; the other fields describe the update."""

    model: ClusterModel
    cost: float
    switched: int
    longest_move: float


def materialize_weighted_locations(pickups: DataFrame, *keys: str) -> DataFrame:
    """Write the weighted locations to scratch storage, so that a fit reads the pickups only once."""
    return materialize(aggregate_weighted_locations(pickups, *keys), "locations")


def run_iterations(
    locations: DataFrame, model: ClusterModel, count_switches: bool = False
) -> Iterator[Iteration]:
    """Yield Lloyd iterations indefinitely: assign every location, then move each centre to its mean.

    ``locations`` comes from :func:`materialize_weighted_locations`. Cluster IDs are preserved, and
    empty clusters keep their centres. Each iteration builds a new plan from the collected centres,
    so the lineage does not grow.
    """
    weight = col("weight")
    agg_exprs = [
        F.sum(weight).alias("weight"),
        (F.sum(weight * col("lat")) / F.sum(weight)).alias("lat"),
        (F.sum(weight * col("lon")) / F.sum(weight)).alias("lon"),
        F.sum(weight * squared_degrees_to_center()).alias("cost"),
        F.sum(when(col("cid") != col("previous"), weight).otherwise(0)).alias(
            "switched"
        ),
    ]
    rows = locations.withColumn("previous", lit(None).cast(LONG))
    while True:
        assignments = with_nearest(rows, model, iterating=True)
        step = _update_centers(
            model, assignments.groupBy("cid").agg(*agg_exprs).collect()
        )
        yield step
        if count_switches:
            previous_assignments = with_nearest(locations, model, iterating=True)
            rows = previous_assignments.withColumnRenamed("cid", "previous")
        model = step.model


def _update_centers(model: ClusterModel, clusters: list[Row]) -> Iteration:
    previous_centers = model.points_by_cid()
    means = {cluster.cid: (cluster.lat, cluster.lon) for cluster in clusters}
    shifts = {
        cid: math.dist(previous_centers[cid], mean) for cid, mean in means.items()
    }
    return Iteration(
        ClusterModel.of(
            (cid, *point) for cid, point in (previous_centers | means).items()
        ),
        cost=math.fsum(cluster.cost for cluster in clusters),
        switched=sum(cluster.switched for cluster in clusters),
        longest_move=max(shifts.values(), default=0.0),
    )


def refine(
    locations: DataFrame, model: ClusterModel, iterations: int = 10
) -> ClusterModel:
    """Refine ``model`` for at most ``iterations``, stopping early on convergence."""
    for step in islice(run_iterations(locations, model), iterations if model else 0):
        model = step.model
        if step.longest_move <= CONVERGENCE_TOLERANCE_DEGREES:
            break
    return model


def trace_convergence(
    locations: DataFrame,
    model: ClusterModel,
    max_iterations: int = 30,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return metrics per iteration, stopping once no centre moves more than ``tolerance`` degrees."""
    rows = []
    steps = islice(
        run_iterations(locations, model, count_switches=True), max_iterations
    )
    for iteration, step in enumerate(steps, start=1):
        converged = step.longest_move <= tolerance
        rows.append((iteration, step.cost, step.switched, converged))
        if converged:
            break
    return create_local_df(locations.sparkSession, rows, TRACE_SCHEMA)


def fit(
    locations: DataFrame,
    k: int = 10,
    max_iterations: int = 10,
    seed: int = DEFAULT_SEED,
) -> ClusterModel:
    """Fit ``k`` centres with IDs starting at 0, or fewer if there are fewer distinct locations.

    Seeding and every iteration use all locations. Stops on convergence or after ``max_iterations``.
    """
    with cached(locations):
        initial_centers = choose_centers(sample_candidates(locations, k, seed), k, seed)
        return refine(
            locations, ClusterModel.from_points(initial_centers), max_iterations
        )


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``lat, lon`` as the vector column ``features`` that MLlib models read."""
    return VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(
        rows
    )


def fit_with_mllib(
    locations: DataFrame,
    k: int = 10,
    max_iterations: int = 10,
    seed: int = DEFAULT_SEED,
) -> KMeansModel:
    """Fit weighted k-means with MLlib. Once saved, the model can be loaded by any job."""
    estimator = KMeans(k=k, maxIter=max_iterations, seed=seed, weightCol="weight")
    return estimator.fit(with_features(locations))
