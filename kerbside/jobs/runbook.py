"""End-to-end pipeline from raw pickup files to a report on the stored trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbside.jobs.publishing import publish_lines
from kerbside.jobs.training import DEFAULT_FIT_SETTINGS, FitSettings, fit_and_save
from kerbside.operators.fit import join_metrics_to_centers
from kerbside.operators.lines import data_lines, validate_for_publishing
from kerbside.operators.reports import count_by
from kerbside.schemas import PICKUP_LINE_SCHEMA, enforce_schema
from kerbside.sources.folders import VersionedOutput
from kerbside.sources.topics import FolderTopic, Topic
from kerbside.sources.trip_table import open_trip_table
from kerbside.streaming.enrichment import start_enrichment
from kerbside.streaming.runs import StreamRunConfig, finish
from kerbside.workspace import cached, run_concurrently


def run_all_stages(
    lines: DataFrame,
    folder: str,
    topic: Topic | None = None,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
) -> DataFrame:
    """Train on the input lines, publish them, store the enriched stream and count trips per cluster.

    The model, trip table, quarantine directories and topic (unless one is provided) are created
    under ``folder``, which must not already contain a table.
    """
    spark = lines.sparkSession
    table = open_trip_table(spark, f"{folder}/trips").create()
    topic = topic or FolderTopic(f"{folder}/pickups")
    model_path = f"{folder}/model"
    quarantine_path = f"{folder}/bad_messages"

    with cached(validate_for_publishing(data_lines(lines))) as validated_lines:
        valid_lines = validated_lines.filter("is_good")
        invalid_lines = validated_lines.filter("NOT is_good")
        VersionedOutput(spark, f"{folder}/bad_lines").write(
            enforce_schema(invalid_lines, PICKUP_LINE_SCHEMA)
        )
        model, _ = run_concurrently(
            spark,
            lambda: fit_and_save(valid_lines, model_path, settings),
            lambda: publish_lines(valid_lines, topic),
        )
    if model:
        run_config = StreamRunConfig(f"{folder}/checkpoint")
        finish(
            start_enrichment(
                spark, topic, model_path, table.path, quarantine_path, run_config
            )
        )

    trip_counts = count_by(table.read(), "cid").withColumnRenamed("pickups", "trips")
    return join_metrics_to_centers(trip_counts, model, "trips")
