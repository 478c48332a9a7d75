"""Training, refinement and comparison of pickup location clustering models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from kerbside.jobs.runbook import run_all_stages
from kerbside.jobs.training import (
    refine_model,
    retrain_and_promote,
    retrain_with_stable_ids,
    train_from_files,
    train_with_mllib,
)
from kerbside.learning import kmeans
from kerbside.learning.grouped_kmeans import fit_subzones, refine_per_group
from kerbside.learning.mixture import fit_zones
from kerbside.learning.selection import compare_cluster_counts
from kerbside.operators.sampling import assign_train_test_split
from kerbside.sources.dataset import Dataset
from kerbside.sources.folders import VersionedOutput
from kerbside.sources.model_store import save_model
from kerbside.sources.pickup_files import repack_files
from kerbside.workspace import create_scratch_dir

# Candidate models are evaluated on pickups at or after this timestamp.
HOLDOUT_START = datetime(2025, 3, 17)


def train_cluster_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job on the pickup files and return each centre's pickup count and cost.

    The job fits ten clusters on a random 70% sample, saves the model, and writes the rejected rows,
    the bases, four summaries and all labelled pickups. Pickup counts cover all valid rows.
    """
    work_dir = create_scratch_dir(spark, "training")
    files = repack_files(Dataset(spark, folder).lines(), f"{work_dir}/csv")
    return train_from_files(
        spark, files, f"{work_dir}/model", f"{work_dir}/results"
    ).loads


def train_mllib_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an MLlib model on the archive, save and reload it, and return centres with counts."""
    model_dir = f"{create_scratch_dir(spark, 'mllib')}/model"
    return train_with_mllib(Dataset(spark, folder).drawn_pickups(), model_dir)


def files_to_report_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the files, publish them, store the enriched stream and count trips per cluster.

    Each valid line produces exactly one stored trip, so ``trips`` sums to the valid line count.
    Invalid lines are quarantined.
    """
    return run_all_stages(
        Dataset(spark, folder).lines(), create_scratch_dir(spark, "runbook")
    )


def refine_saved_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the saved centres with ten k-means iterations over the archive and save the result.

    Refinement is deterministic and preserves cluster IDs, so the same pickups always produce the
    same model and existing keys remain valid.
    """
    dataset = Dataset(spark, folder)
    return refine_model(
        dataset.pickups(), dataset.model(), create_scratch_dir(spark, "model")
    ).drop("cost")


def kmeans_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace k-means from the saved centres to show how many iterations it takes to converge.

    ``switched`` counts the pickups that changed cluster. The run stops once no centre moves more
    than 0.0001 degrees, or after at most 30 iterations.
    """
    dataset = Dataset(spark, folder)
    return kmeans.trace_convergence(
        kmeans.materialize_weighted_locations(dataset.pickups()), dataset.model()
    )


def refine_centers_per_base(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the model separately on each base's pickups.

    Each base with at least 50 pickups gets ten iterations starting from the saved centres. The
    result has one row per base and centre.
    """
    dataset = Dataset(spark, folder)
    return refine_per_group(dataset.pickups(), "base", dataset.model())


def refine_centers_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the model for each hour of the day, to show where to position cars by hour."""
    dataset = Dataset(spark, folder)
    return refine_per_group(
        dataset.pickups().withColumn("hr", hour("dt")), "hr", dataset.model()
    )


def split_clusters_into_subzones(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save five subzones per cluster, preserving existing cluster IDs and keys.

    This gives dispatchers finer areas without rewriting the table. Each row holds a subzone's
    centre (``slat, slon``), pickup count and cost.
    """
    dataset = Dataset(spark, folder)
    subzones_df = fit_subzones(dataset.pickups(), dataset.model())
    return VersionedOutput(spark, create_scratch_dir(spark, "subzones")).write(
        subzones_df
    )


def choose_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models with 5, 10, 20 and 40 centres, including their cost on the 30% test set.

    The result has one row per model and centre. The elbow in total ``test_cost`` marks the point
    of diminishing returns from adding clusters.
    """
    return compare_cluster_counts(
        assign_train_test_split(Dataset(spark, folder).drawn_pickups())
    )


def retrain_and_promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain a copy of the model on older pickups and promote it if it fits recent ones better.

    The result lists the ``current`` and ``candidate`` centres with their pickup counts for the
    holdout period, and flags the better model's centres as ``chosen``.
    """
    dataset = Dataset(spark, folder)
    model_dir = create_scratch_dir(spark, "model")
    save_model(spark, dataset.model(), model_dir)
    return retrain_and_promote(dataset.pickups(), model_dir, HOLDOUT_START)


def retrain_with_stable_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain a copy of the model from scratch, keeping cluster IDs stable for most pickups.

    ``kept_pickups`` counts a new cluster's pickups that had the same ID under the saved model.
    """
    dataset = Dataset(spark, folder)
    model_dir = create_scratch_dir(spark, "model")
    save_model(spark, dataset.model(), model_dir)
    return retrain_with_stable_ids(dataset.pickups(), model_dir)


def gaussian_mixture_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten overlapping elliptical zones, which suit both long streets and compact terminals.

    Each row is one Gaussian mixture component: its weight, and its mean and covariance in degrees.
    """
    return fit_zones(
        kmeans.materialize_weighted_locations(Dataset(spark, folder).pickups())
    )
