"""Commands for training cluster models and applying them to pickup files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kerbside.cli.command import Args, command, show, print_reports
from kerbside.jobs import runbook, training
from kerbside.learning.outlines import compute_cluster_hulls
from kerbside.operators.assign import label
from kerbside.operators.sampling import with_scan_random
from kerbside.sources.json_export import export_json
from kerbside.sources.map_layers import write_cluster_layer
from kerbside.sources.model_store import load_model
from kerbside.sources.pickup_files import PickupFiles
from kerbside.sources.topics import open_topic

_FIT_OPTIONS = ("--k", "--iterations", "--seed", "--rows")


def _fit_settings(args: Args) -> training.FitSettings:
    return training.FitSettings(
        k=args.k, max_iterations=args.iterations, seed=args.seed
    )


@command("--files", "--model", "--output", optional=_FIT_OPTIONS)
def train(spark: SparkSession, args: Args) -> None:
    """Fit and save a cluster model, label the pickups and summarise them."""
    files = PickupFiles(args.files)
    result = training.train_from_files(
        spark, files, args.model, args.output, _fit_settings(args)
    )
    print(f"Rows set aside: {result.unusable_count}")
    show("Bases", result.bases.orderBy("base"), args)
    show("Centres", result.loads.orderBy("cid"), args)
    print_reports(result.summaries, args)
    show("Labelled pickups", result.labelled.orderBy("dt"), args)


@command("--files", "--model", optional=_FIT_OPTIONS)
def train_mllib(spark: SparkSession, args: Args) -> None:
    """Fit a cluster model and save it in an MLlib-compatible format, overwriting any existing model."""
    pickups = with_scan_random(PickupFiles(args.files).pickups(spark), args.seed)
    cluster_stats = training.train_with_mllib(pickups, args.model, _fit_settings(args))
    show("Centres", cluster_stats.orderBy("cid"), args)


@command("--files", "--model", optional=("--iterations", "--rows"))
def refine(spark: SparkSession, args: Args) -> None:
    """Warm-start training from the saved model's centroids, preserving cluster IDs."""
    pickups = PickupFiles(args.files).pickups(spark)
    initial_model = load_model(spark, args.model)
    cluster_stats = training.refine_model(
        pickups, initial_model, args.model, args.iterations
    )
    show("Centres", cluster_stats.orderBy("cid"), args)


@command("--files", "--model", "--held-out-from", optional=_FIT_OPTIONS)
def retrain(spark: SparkSession, args: Args) -> None:
    """Fit a new model and promote it only if it outperforms the saved one on the holdout period."""
    pickups = PickupFiles(args.files).pickups(spark)
    scores = training.retrain_and_promote(
        pickups, args.model, args.held_out_from, _fit_settings(args)
    )
    show("Held-out loads", scores.orderBy("model", "cid"), args)


@command("--files", "--model", optional=_FIT_OPTIONS)
def refit(spark: SparkSession, args: Args) -> None:
    """Retrain from scratch and replace the saved model, keeping cluster IDs stable."""
    pickups = PickupFiles(args.files).pickups(spark)
    cluster_stats = training.retrain_with_stable_ids(
        pickups, args.model, _fit_settings(args)
    )
    show("Centres", cluster_stats.orderBy("cid"), args)


@command("--model", optional=("--rows",))
def centers(spark: SparkSession, args: Args) -> None:
    """Show the centroids of a saved model."""
    show("Centres", load_model(spark, args.model).to_frame(spark), args)


@command("--files", "--model", "--output", optional=("--single-file",))
def export(spark: SparkSession, args: Args) -> None:
    """Export the labelled pickups as JSON, sorted by time."""
    labelled = label(
        PickupFiles(args.files).pickups(spark), load_model(spark, args.model)
    )
    export_json(labelled, args.output, args.single_file)


@command("--files", "--model", "--output")
def export_map(spark: SparkSession, args: Args) -> None:
    """Export each cluster's hull, centroid and pickup count as a GeoJSON layer."""
    pickups = PickupFiles(args.files).pickups(spark)
    model = load_model(spark, args.model)
    write_cluster_layer(compute_cluster_hulls(pickups, model), args.output)


@command("--files", "--output", optional=("--topic", *_FIT_OPTIONS))
def run_all(spark: SparkSession, args: Args) -> None:
    """Run the pipeline end to end: train, publish, enrich, store and report."""
    lines = PickupFiles(args.files).lines(spark)
    topic = open_topic(args.topic) if args.topic else None
    counts = runbook.run_all_stages(lines, args.output, topic, _fit_settings(args))
    show("Stored trips per centre", counts.orderBy("cid"), args)


COMMANDS = (
    train,
    train_mllib,
    refine,
    retrain,
    refit,
    centers,
    export,
    export_map,
    run_all,
)
