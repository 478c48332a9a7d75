"""Helpers for intermediate results: scratch directories, materialization, caching and local data."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.sources.filesystem import make_temporary_folder

Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the shared directory that lasts for the application's lifetime."""
    return make_temporary_folder(spark, get_shared_dir(spark), f"kerbside-{label}")


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a shared scratch directory and read it back.

    This truncates lineage, survives executor loss, and gives the planner size statistics.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that Spark knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluated(frame: DataFrame) -> DataFrame:
    """Eagerly collect a small DataFrame, such as one row per centre, into an in-memory copy."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
