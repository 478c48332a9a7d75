"""Model selection: compare cluster models on held-out pickups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.functions.draws import DEFAULT_SEED
from kerbside.learning import kmeans
from kerbside.learning.seeding import choose_centers, sample_candidates
from kerbside.model import ClusterModel
from kerbside.operators.fit import compute_center_loads
from kerbside.operators.sampling import is_training
from kerbside.schemas import BOOLEAN, CENTER_SCHEMA, DOUBLE, LONG, STRING, build_schema
from kerbside.workspace import cached, create_local_df, run_concurrently

SCORE_SCHEMA = build_schema(
    build_schema(model=STRING), CENTER_SCHEMA, pickups=LONG, cost=DOUBLE, chosen=BOOLEAN
)


def compare_cluster_counts(
    split_df: DataFrame,
    k_values: Sequence[int] = (5, 10, 20, 40),
    max_iterations: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a model for each ``k`` in ``k_values`` on the rows whose ``side`` is ``train``.

    Returns each center's load on all rows and on the test rows only. The fits run concurrently
    and share one scan of the pickups and one set of candidates.
    """
    locations = kmeans.materialize_weighted_locations(
        split_df.withColumn("training", is_training()), "training"
    )

    def fit_and_evaluate(k: int) -> DataFrame:
        initial_model = ClusterModel.from_points(choose_centers(candidates, k, seed))
        model = kmeans.refine(train_df, initial_model, max_iterations)
        loads = compute_center_loads(
            locations, model, "weight", {"test": ~col("training")}
        )
        return loads.select(lit(k).alias("k"), "*")

    with cached(locations.filter("training")) as train_df:
        candidates = sample_candidates(train_df, max(k_values), seed)
        results = run_concurrently(
            split_df.sparkSession, *(partial(fit_and_evaluate, k) for k in k_values)
        )
    return reduce(DataFrame.unionByName, results)


class ModelComparison(NamedTuple):
    """A candidate model, whether it beat the current one, and both models' held-out loads."""

    candidate: ClusterModel
    candidate_wins: bool
    scores: DataFrame


def evaluate_challenger(
    pickups: DataFrame,
    current: ClusterModel,
    holdout_start: datetime,
    k: int = 10,
    max_iterations: int = 10,
    seed: int = DEFAULT_SEED,
) -> ModelComparison:
    """Fit a candidate on pickups before ``holdout_start`` and compare it to ``current`` on the rest.

    The candidate is selected only if its holdout cost is strictly lower.
    """
    dt, held_out = col("dt"), col("held_out")
    split_df = pickups.filter(dt.isNotNull()).withColumn(
        "held_out", dt >= timestamp_ntz_literal(holdout_start)
    )
    locations = kmeans.materialize_weighted_locations(split_df, "held_out")
    candidate = kmeans.fit(locations.filter(~held_out), k, max_iterations, seed)

    loads = {
        name: compute_center_loads(
            locations.filter(held_out), model, "weight"
        ).collect()
        for name, model in {"current": current, "candidate": candidate}.items()
    }
    costs = {
        name: sum(center.cost for center in centers) for name, centers in loads.items()
    }
    winner = (
        "candidate"
        if candidate and costs["candidate"] < costs["current"]
        else "current"
    )
    scores = [
        (name, *center, name == winner) for name in loads for center in loads[name]
    ]
    scores_df = create_local_df(pickups.sparkSession, scores, SCORE_SCHEMA)
    return ModelComparison(candidate, winner == "candidate", scores_df)
