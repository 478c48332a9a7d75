"""Jobs that train and save a cluster model."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.functions.geo import is_valid_location, squared_degrees_to_center
from kerbside.learning import kmeans, numbering
from kerbside.learning.selection import evaluate_challenger
from kerbside.model import ClusterModel
from kerbside.operators.assign import label, filter_valid_locations
from kerbside.operators.fit import compute_center_loads, join_metrics_to_centers
from kerbside.operators.lines import with_rejected_fields, get_rejected_rows
from kerbside.operators.reports import (
    CLUSTER_SUMMARIES,
    sort_by_pickups_desc,
    count_by,
    roll_up_counts,
)
from kerbside.operators.sampling import (
    is_training,
    assign_train_test_split,
    with_scan_random,
)
from kerbside.operators.skew import salted_sort
from kerbside.schemas import LABELLED_PICKUP_SCHEMA, LONG, enforce_schema
from kerbside.sources.folders import VersionedOutput
from kerbside.sources.model_store import load_model, save_mllib_model, save_model
from kerbside.sources.pickup_files import PickupFiles
from kerbside.workspace import cached, evaluated, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitSettings:
    """Settings for fitting a new model. The seed controls both the split and the initial centres."""

    k: int = 10
    max_iterations: int = 10
    train_share: float = 0.7
    seed: int = DEFAULT_SEED


DEFAULT_FIT_SETTINGS = FitSettings()


@dataclass(frozen=True)
class TrainingResult:
    """Results of a training run. The DataFrames read from the output that the run wrote."""

    model: ClusterModel
    loads: DataFrame
    unusable: DataFrame
    unusable_count: int
    bases: DataFrame
    summaries: DataFrame
    labelled: DataFrame


def _training_locations(pickups: DataFrame, settings: FitSettings) -> DataFrame:
    return kmeans.materialize_weighted_locations(
        assign_train_test_split(pickups, settings.train_share).filter(is_training())
    )


def fit_and_save(
    rows: DataFrame, model_path: str, settings: FitSettings
) -> ClusterModel:
    """Fit a model to a random sample of freshly scanned rows, save it and verify that it reloads.

    If there are no valid training rows, return an empty model and leave any saved model in place.
    """
    rows_with_random = with_scan_random(rows.select("lat", "lon"), settings.seed)
    locations = _training_locations(rows_with_random, settings)
    model = kmeans.fit(locations, settings.k, settings.max_iterations, settings.seed)
    if not model:
        log.warning("no usable training rows; %s is left as it is", model_path)
        return model
    save_model(rows.sparkSession, model, model_path)
    if load_model(rows.sparkSession, model_path) != model:
        raise RuntimeError(
            f"the model in {model_path} is not the one that was just saved"
        )
    return model


def train_from_files(
    spark: SparkSession,
    files: PickupFiles,
    model_path: str,
    output_path: str,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
) -> TrainingResult:
    """Fit and save a model, label every pickup and report where and when pickups concentrate.

    Under ``output_path`` it writes ``unusable`` (raw rows without a valid location),
    ``bases``, ``summaries`` (by descending pickup count) and ``labelled`` (in time order).
    """

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return VersionedOutput(spark, f"{output_path}/{name}").write(df)

    def summarize_clusters(
        clustered: DataFrame, model: ClusterModel
    ) -> tuple[DataFrame, DataFrame]:
        """Compute the centre loads and write the summaries in a single pass over the pickups."""
        agg_exprs = count("*").alias("pickups"), F.sum(
            squared_degrees_to_center()
        ).alias("cost")
        groups = clustered.groupBy("cid", "base", hour("dt").alias("hr"))
        with cached(groups.agg(*agg_exprs)) as aggregates:
            sums = (F.sum(name).alias(name) for name in ("pickups", "cost"))
            loads = join_metrics_to_centers(
                aggregates.groupBy("cid").agg(*sums), model, "pickups", "cost"
            )
            counts = roll_up_counts(aggregates, CLUSTER_SUMMARIES)
            return evaluated(loads), write_output(
                "summaries", sort_by_pickups_desc(counts)
            )

    with cached(with_rejected_fields(files.read(spark), is_valid_location())) as rows:
        unusable = write_output("unusable", get_rejected_rows(rows))
        model, unusable_count, bases = run_concurrently(
            spark,
            lambda: fit_and_save(rows, model_path, settings),
            unusable.count,
            lambda: write_output("bases", rows.select("base").distinct()),
        )
        log.info("set aside %d rows without a usable location", unusable_count)

        clustered = label(rows, model)
        (loads, summaries), labelled = run_concurrently(
            spark,
            lambda: summarize_clusters(clustered, model),
            lambda: write_output(
                "labelled",
                salted_sort(enforce_schema(clustered, LABELLED_PICKUP_SCHEMA), "dt"),
            ),
        )
    return TrainingResult(
        model, loads, unusable, unusable_count, bases, summaries, labelled
    )


def train_with_mllib(
    pickups: DataFrame, model_path: str, settings: FitSettings = DEFAULT_FIT_SETTINGS
) -> DataFrame:
    """Fit and save a model for applications that use MLlib, overwriting any existing model.

    ``pickups`` must have a random ``draw`` column, which determines the train/test split. Returns
    each centre with the number of valid pickups that the reloaded model assigns to it.
    """
    locations = _training_locations(pickups, settings)
    if locations.isEmpty():
        return compute_center_loads(pickups, ClusterModel(())).drop("cost")
    fitted = kmeans.fit_with_mllib(
        locations, settings.k, settings.max_iterations, settings.seed
    )
    save_mllib_model(pickups.sparkSession, fitted, model_path)

    reloaded = KMeansModel.load(model_path)
    predictions = reloaded.transform(
        kmeans.with_features(filter_valid_locations(pickups))
    )
    counts = count_by(
        predictions.select(col("prediction").cast(LONG).alias("cid")), "cid"
    )
    return join_metrics_to_centers(
        counts, ClusterModel.from_points(reloaded.clusterCenters()), "pickups"
    )


def refine_model(
    pickups: DataFrame,
    initial_model: ClusterModel,
    model_path: str,
    iterations: int = 10,
) -> DataFrame:
    """Warm-start from existing centres, keeping their IDs; save the model and return its loads."""
    locations = kmeans.materialize_weighted_locations(pickups)
    model = kmeans.refine(locations, initial_model, iterations)
    save_model(pickups.sparkSession, model, model_path)
    return compute_center_loads(locations, model, "weight")


def retrain_with_stable_ids(
    pickups: DataFrame, model_path: str, settings: FitSettings = DEFAULT_FIT_SETTINGS
) -> DataFrame:
    """Retrain from scratch on all pickups and replace the saved model, reusing its cluster IDs.

    A fit assigns cluster IDs arbitrarily, which would change nearly every row key and the meaning
    of every chart. Returns each new centre with its pickup count and how many kept their cluster ID.
    """
    old_model = load_model(pickups.sparkSession, model_path)
    locations = kmeans.materialize_weighted_locations(pickups)
    fitted = kmeans.fit(locations, settings.k, settings.max_iterations, settings.seed)
    new_model = numbering.align_cluster_ids(locations, old_model, fitted)
    if new_model:
        save_model(pickups.sparkSession, new_model, model_path)
    return numbering.measure_cluster_stability(locations, old_model, new_model)


def retrain_and_promote(
    pickups: DataFrame,
    model_path: str,
    holdout_start: datetime,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
) -> DataFrame:
    """Replace the saved model if a challenger fitted to older pickups beats it on the holdout set."""
    current_model = load_model(pickups.sparkSession, model_path)
    evaluation = evaluate_challenger(
        pickups,
        current_model,
        holdout_start,
        settings.k,
        settings.max_iterations,
        settings.seed,
    )
    if evaluation.candidate_wins:
        save_model(pickups.sparkSession, evaluation.candidate, model_path)
    return evaluation.scores
