"""Tests for sketches, samples and splits against exact results, within error tolerances."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from kerbside.operators.assign import label, filter_valid_locations
from kerbside.operators.sampling import sample_per_cluster
from kerbside.plans import archive
from kerbside.schemas import LABELLED_PICKUP_SCHEMA
from kerbside.sources.dataset import Dataset
from tests.support import collect_row_counts, get_query_plan, load_valid_pickups

pytestmark = pytest.mark.parametrize(
    "folder", ["medium_folder", "awkward_folder"], indirect=True
)


def assert_approx_counts(estimate, pickups) -> None:
    exact_locations = len(set(zip(pickups.lat, pickups.lon)))
    assert estimate.pickups == len(pickups)
    assert abs(estimate.locations - exact_locations) <= max(2, 0.05 * exact_locations)


def session_with_different_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


def test_train_test_split_is_complete_proportional_deterministic_and_shuffle_free(
    spark, folder
):
    split_df = archive.split_train_test(spark, folder)
    assert "Exchange" not in get_query_plan(split_df)
    assert collect_row_counts(split_df.drop("side")) == collect_row_counts(
        filter_valid_locations(Dataset(spark, folder).pickups())
    )
    assert collect_row_counts(split_df) == collect_row_counts(
        archive.split_train_test(session_with_different_splits(spark), folder)
    )
    rows = split_df.toPandas().assign(everything=1, day=lambda pdf: pdf.dt.dt.date)
    for group_col in ("everything", "base", "day"):
        counts = (rows.side == "train").groupby(rows[group_col]).agg(["sum", "size"])
        assert (
            abs(counts["sum"] - 0.7 * counts["size"]) <= 3 * np.sqrt(counts["size"]) + 5
        ).all()


def test_sample_is_uniform_per_cluster_and_deterministic(spark, folder):
    dataset = Dataset(spark, folder)
    sample_df = archive.sample_pickups_per_cluster(spark, folder)
    assert collect_row_counts(sample_df) <= collect_row_counts(
        label(dataset.pickups(), dataset.model()).select(*LABELLED_PICKUP_SCHEMA.names)
    )
    assert collect_row_counts(sample_df) == collect_row_counts(
        archive.sample_pickups_per_cluster(session_with_different_splits(spark), folder)
    )
    samples_by_cluster = sample_df.toPandas().groupby("cid")
    for cid, rows in load_valid_pickups(folder).groupby("cid"):
        assert len(samples_by_cluster.get_group(cid)) == min(500, len(rows))
        for column in ("lat", "lon", "dt"):
            population = rows[column].dropna()
            sampled = samples_by_cluster.get_group(cid)[column].dropna()
            assert (
                abs(
                    (sampled <= population.median()).mean()
                    - (population <= population.median()).mean()
                )
                <= 0.12
            )


def test_duplicate_files_are_sampled_independently_regardless_of_root_path(
    spark, folder, tmp_path
):
    rows = pq.read_table(f"{folder}/pickups.parquet")[:400]
    for root_dir in ("here", "with space/and%20more"):
        (tmp_path / root_dir / "pickups.parquet").mkdir(parents=True)
        for file_index in range(100):
            pq.write_table(
                rows, tmp_path / root_dir / "pickups.parquet" / f"{file_index}.parquet"
            )
    original_df = Dataset(spark, f"{tmp_path}/here").drawn_pickups()
    relocated_df = Dataset(
        session_with_different_splits(spark), f"{tmp_path}/with space/and%20more"
    ).drawn_pickups()
    draw_counts = collect_row_counts(original_df.select("draw"))
    assert len(draw_counts) == 100 * len(rows) and draw_counts == collect_row_counts(
        relocated_df.select("draw")
    )
    sample_df = sample_per_cluster(original_df.withColumn("cid", lit(0)), size=100)
    max_distinct = min(100, original_df.drop("draw").distinct().count())
    assert sample_df.distinct().count() > max_distinct / 3
