"""Scoring, filtering, splitting and exporting the pickup archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs.reporting import score_pickups, summarize_pickups
from kerbside.operators.assign import label, filter_valid_locations
from kerbside.operators.density import filter_bounding_box
from kerbside.operators.sampling import sample_per_cluster, assign_train_test_split
from kerbside.plans.shared_sql import LABELLED_PICKUPS, HAS_VALID_COORDINATES
from kerbside.schemas import LABELLED_PICKUP_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.json_export import export_json, read_json_export
from kerbside.sources.model_store import save_model
from kerbside.workspace import create_scratch_dir

# Bounding box of the standard area report, in degrees.
REPORT_BOUNDING_BOX = {
    "south": 40.699,
    "north": 40.720,
    "west": -74.747,
    "east": -73.969,
}


def assign_nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pickup its nearest cluster and centre, using a saved and reloaded model.

    No rows are dropped: a pickup with missing or out-of-range coordinates keeps its timestamp and
    base, and its other columns are null. The centres are registered as the view ``model_centers``.
    """
    dataset = Dataset(spark, folder)
    model_dir = create_scratch_dir(spark, "model")
    save_model(spark, dataset.model(), model_dir)
    return score_pickups(dataset.pickups(), model_dir)


SCORED_PICKUPS_SQL = f"""
SELECT * FROM {LABELLED_PICKUPS}
UNION ALL BY NAME
SELECT dt, base FROM pickups WHERE ({HAS_VALID_COORDINATES}) IS NOT TRUE
"""


def label_and_summarize_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups by cluster, by cluster and base, by hour and cluster, and by hour; busiest first.

    ``report`` identifies each row's summary, and each summary adds up to the number of valid
    pickups. The labelled rows are registered as the view ``labelled_pickups`` for ad hoc queries.
    """
    dataset = Dataset(spark, folder)
    return summarize_pickups(dataset.pickups(), dataset.path("centers"))


PICKUP_SUMMARIES_SQL = f"""
WITH labelled AS (SELECT *, hour(dt)::INT AS hr FROM {LABELLED_PICKUPS})
SELECT 'cluster' AS report, cid, NULL AS base, NULL AS hr, count(*) AS pickups
FROM labelled GROUP BY cid
UNION ALL SELECT 'cluster_base', cid, base, NULL, count(*) FROM labelled GROUP BY cid, base
UNION ALL SELECT 'hour_cluster', cid, NULL, hr, count(*) FROM labelled GROUP BY hr, cid
UNION ALL SELECT 'hour', NULL, NULL, hr, count(*) FROM labelled GROUP BY hr
"""


def export_labelled_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the labelled pickups as JSON in time order, and read the export back.

    The export is intended for external tools. Timestamps and coordinates keep full precision, and
    an empty base remains distinct from a null one.
    """
    dataset = Dataset(spark, folder)
    export_path = f"{create_scratch_dir(spark, 'export')}/json"
    export_json(label(dataset.pickups(), dataset.model()), export_path)
    return read_json_export(spark, export_path)


LABELLED_PICKUPS_SQL = f"SELECT dt, lat, lon, base, cid FROM {LABELLED_PICKUPS}"


def distinct_bases(spark: SparkSession, folder: str) -> DataFrame:
    """The dispatching bases that occur in the archive, compared verbatim."""
    return Dataset(spark, folder).pickups().select("base").distinct()


DISTINCT_BASES_SQL = "SELECT DISTINCT base FROM pickups"


def pickups_in_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickups strictly inside the report bounding box."""
    return filter_bounding_box(Dataset(spark, folder).pickups(), **REPORT_BOUNDING_BOX)


PICKUPS_IN_BOX_SQL = """
SELECT * FROM pickups WHERE lat > 40.699 AND lat < 40.720 AND lon > -74.747 AND lon < -73.969
"""


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly and reproducibly split the valid pickups into 70% training and 30% test rows.

    ``side`` holds each row's assignment. Duplicate rows are assigned independently.
    """
    return assign_train_test_split(
        filter_valid_locations(Dataset(spark, folder).drawn_pickups())
    )


def sample_pickups_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Uniformly sample 500 pickups per cluster, few enough to plot on a map.

    Equal sample sizes keep small clusters visible next to large ones. The seed is fixed.
    """
    dataset = Dataset(spark, folder)
    labelled = label(dataset.drawn_pickups(), dataset.model())
    return sample_per_cluster(labelled.select(*LABELLED_PICKUP_SCHEMA.names, "draw"))
