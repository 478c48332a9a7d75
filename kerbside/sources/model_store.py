"""Saving and loading cluster models."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import SparkSession

from kerbside.model import ClusterModel
from kerbside.schemas import CENTER_SCHEMA
from kerbside.sources import filesystem
from kerbside.sources.folders import VersionedOutput


def save_model(spark: SparkSession, model: ClusterModel, folder: str) -> None:
    """Save ``model`` as a new version in ``folder``. The old one stays current until the commit."""
    if not model:
        raise ValueError("refusing to save a model without centres")
    VersionedOutput(spark, folder).write(model.to_frame(spark).coalesce(1))


def save_mllib_model(spark: SparkSession, model: KMeansModel, folder: str) -> None:
    """Save ``model`` to ``folder`` for both :func:`load_model` and ``KMeansModel.load``.

    The switch is atomic for this library's jobs. MLlib's format requires swapping two directories,
    so its readers may briefly find no model. Previous models are archived under ``earlier``.
    """
    attempt_dir = f"{folder}/earlier/{filesystem.generate_unique_name()}"
    model.save(f"{attempt_dir}/successor")
    save_model(spark, ClusterModel.from_points(model.clusterCenters()), folder)
    for subdir in ("metadata", "data"):
        if filesystem.exists(spark, f"{folder}/{subdir}"):
            filesystem.move(spark, f"{folder}/{subdir}", f"{attempt_dir}/{subdir}")
    for subdir in ("data", "metadata"):
        filesystem.move(
            spark, f"{attempt_dir}/successor/{subdir}", f"{folder}/{subdir}"
        )


def load_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load a model from :func:`save_model` output, an MLlib k-means model or a centre table."""
    version_dir = VersionedOutput(spark, path).current()
    if version_dir is None and filesystem.exists(spark, f"{path}/metadata"):
        return ClusterModel.from_points(KMeansModel.load(path).clusterCenters())
    model = ClusterModel.from_frame(
        spark.read.schema(CENTER_SCHEMA).parquet(version_dir or path)
    )
    if not model:
        raise FileNotFoundError(f"there is no saved model at {path}")
    return model
