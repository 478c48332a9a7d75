"""Commands that publish to or consume from a topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from kerbside.cli.command import Args, command, show, print_reports
from kerbside.jobs.publishing import publish_files, publish_unsent
from kerbside.operators.audits import summarize_topic_partitions
from kerbside.sources.model_store import load_model
from kerbside.sources.pickup_files import PickupFiles
from kerbside.sources.topics import open_topic
from kerbside.sources.trip_table import load_trips
from kerbside.streaming import enrichment, relays, summaries
from kerbside.streaming.base_sessions import start_base_sessions
from kerbside.streaming.file_ingest import start_file_ingest
from kerbside.streaming.late_arrivals import start_late_arrivals
from kerbside.streaming.live_table import query_dashboard_panels, start_live_table
from kerbside.streaming.model_switch import ScheduledModel, start_scheduled_enrichment
from kerbside.streaming.online_kmeans import start_online_kmeans
from kerbside.streaming.runs import StreamRunConfig, finish
from kerbside.workspace import create_scratch_dir

_TRIGGER_OPTIONS = ("--interval", "--max-records")
_FILE_SINK_OPTIONS = ("--topic", "--output", "--checkpoint")


def _stream_run_config(args: Args) -> StreamRunConfig:
    return StreamRunConfig(args.checkpoint, args.interval, args.max_records)


@command("--files", "--topic", optional=("--rate",))
def publish(spark: SparkSession, args: Args) -> None:
    """Publish pickup file lines to a topic, appending a reverse timestamp to each."""
    publish_files(spark, PickupFiles(args.files), open_topic(args.topic), args.rate)


@command("--files", "--topic", optional=("--rate",))
def resend(spark: SparkSession, args: Args) -> None:
    """Publish only the pickup file lines that are missing from a topic."""
    sent_count = publish_unsent(
        PickupFiles(args.files).lines(spark), open_topic(args.topic), args.rate
    )
    print(f"Lines sent: {sent_count}")


@command("--topic", optional=("--rows",))
def topic_info(spark: SparkSession, args: Args) -> None:
    """Show a topic's record schema and the offsets, timestamps and size of each partition."""
    records = open_topic(args.topic).read(spark)
    records.printSchema()
    show(
        "Partitions", summarize_topic_partitions(records).orderBy("msg_partition"), args
    )


@command("--topic", optional=("--output", "--checkpoint", *_TRIGGER_OPTIONS))
def tail(spark: SparkSession, args: Args) -> None:
    """Stream a topic's messages to the console or a directory, starting at the earliest offset."""
    args.checkpoint = args.checkpoint or create_scratch_dir(spark, "tail")
    finish(
        relays.start_tail(
            spark, open_topic(args.topic), args.output, _stream_run_config(args)
        )
    )


@command(
    "--topic",
    "--model",
    "--table",
    "--quarantine",
    "--checkpoint",
    optional=_TRIGGER_OPTIONS,
)
def enrich(spark: SparkSession, args: Args) -> None:
    """Assign a topic's messages to clusters and upsert them into the trip table."""
    paths = args.model, args.table, args.quarantine
    finish(
        enrichment.start_enrichment(
            spark, open_topic(args.topic), *paths, _stream_run_config(args)
        )
    )


@command(*_FILE_SINK_OPTIONS, "--model", optional=_TRIGGER_OPTIONS)
def log_trips(spark: SparkSession, args: Args) -> None:
    """Append a topic's records to an enriched trip log, quarantining invalid ones."""
    topic = open_topic(args.topic)
    finish(
        enrichment.start_enriched_log(
            spark, topic, args.model, args.output, _stream_run_config(args)
        )
    )


@command(
    *_FILE_SINK_OPTIONS,
    "--model",
    "--next-model",
    "--switch-at",
    optional=_TRIGGER_OPTIONS,
)
def switch_model(spark: SparkSession, args: Args) -> None:
    """Append enriched trips, switching to a new model and zero-padded keys at a given send time."""
    schedule = [
        ScheduledModel(args.model, args.model),
        ScheduledModel(
            args.next_model, args.next_model, args.switch_at, padded_keys=True
        ),
    ]
    topic = open_topic(args.topic)
    finish(
        start_scheduled_enrichment(
            spark, topic, schedule, args.output, _stream_run_config(args)
        )
    )


@command(*_FILE_SINK_OPTIONS, "--model", optional=(*_TRIGGER_OPTIONS, "--rows"))
def dashboard(spark: SparkSession, args: Args) -> None:
    """Show the live table's dashboard once caught up, or after each micro-batch with --interval."""

    def refresh() -> None:
        print_reports(query_dashboard_panels(spark, "live_trips"), args)

    start_stream = partial(
        start_live_table, spark, open_topic(args.topic), args.model, "live_trips"
    )
    if args.interval:
        finish(
            start_stream(
                args.output, _stream_run_config(args), after_batch=refresh
            ).query
        )
    else:
        finish(start_stream(args.output, _stream_run_config(args)).query)
        refresh()


@command("--topic", "--to-topic", "--model", "--checkpoint", optional=_TRIGGER_OPTIONS)
def relay_json(spark: SparkSession, args: Args) -> None:
    """Republish a topic's messages as enriched JSON trips."""
    topics = open_topic(args.topic), open_topic(args.to_topic)
    finish(
        relays.start_json_relay(spark, args.model, *topics, _stream_run_config(args))
    )


@command("--topic", "--to-topic", "--checkpoint", optional=_TRIGGER_OPTIONS)
def relay_latitudes(spark: SparkSession, args: Args) -> None:
    """Republish a topic's messages with the base as key and the latitude as value."""
    topics = open_topic(args.topic), open_topic(args.to_topic)
    finish(relays.start_latitude_relay(spark, *topics, _stream_run_config(args)))


@command(*_FILE_SINK_OPTIONS, optional=_TRIGGER_OPTIONS)
def validate(spark: SparkSession, args: Args) -> None:
    """Write a topic's valid messages as typed rows and quarantine the rest."""
    finish(
        enrichment.start_validation(
            spark, open_topic(args.topic), args.output, _stream_run_config(args)
        )
    )


@command(*_FILE_SINK_OPTIONS, optional=_TRIGGER_OPTIONS)
def deduplicate(spark: SparkSession, args: Args) -> None:
    """Deduplicate a topic's messages so that resent messages are written only once."""
    finish(
        relays.start_deduplication(
            spark, open_topic(args.topic), args.output, _stream_run_config(args)
        )
    )


@command(*_FILE_SINK_OPTIONS, optional=_TRIGGER_OPTIONS)
def divert_late(spark: SparkSession, args: Args) -> None:
    """Record late messages that arrive over an hour behind their partition's latest pickup time."""
    finish(
        start_late_arrivals(
            spark, open_topic(args.topic), args.output, _stream_run_config(args)
        )
    )


@command(*_FILE_SINK_OPTIONS, "--model", optional=_TRIGGER_OPTIONS)
def count_hourly(spark: SparkSession, args: Args) -> None:
    """Maintain a table of a topic's hourly pickup counts per cluster."""
    topic = open_topic(args.topic)
    model = load_model(spark, args.model)
    finish(
        summaries.start_hourly_counts(
            spark, topic, model, args.output, _stream_run_config(args)
        )
    )


@command(*_FILE_SINK_OPTIONS, "--model", optional=_TRIGGER_OPTIONS)
def track_latest(spark: SparkSession, args: Args) -> None:
    """Maintain a table of the latest pickup per base."""
    topic = open_topic(args.topic)
    model = load_model(spark, args.model)
    finish(
        summaries.start_latest_pickups(
            spark, topic, model, args.output, _stream_run_config(args)
        )
    )


@command(*_FILE_SINK_OPTIONS, "--model", optional=_TRIGGER_OPTIONS)
def track_busiest(spark: SparkSession, args: Args) -> None:
    """Maintain a table of the busiest cluster in each 30-minute sliding window."""
    records, run_config = _stream_run_config(args).reading(
        spark, open_topic(args.topic)
    )
    pickups = summaries.parse_timestamped_messages(records)
    model = load_model(spark, args.model)
    finish(summaries.start_busiest_cluster(pickups, model, args.output, run_config))


@command(*_FILE_SINK_OPTIONS, optional=_TRIGGER_OPTIONS)
def track_sessions(spark: SparkSession, args: Args) -> None:
    """Maintain a table of activity sessions per base."""
    records, run_config = _stream_run_config(args).reading(
        spark, open_topic(args.topic)
    )
    finish(
        start_base_sessions(
            summaries.parse_timestamped_messages(records), args.output, run_config
        )
    )


@command(*_FILE_SINK_OPTIONS, "--model", "--table", optional=_TRIGGER_OPTIONS)
def alert_surges(spark: SparkSession, args: Args) -> None:
    """Maintain a table of the hours in which a cluster's pickups far exceed its historical baseline."""
    topic = open_topic(args.topic)
    model = load_model(spark, args.model)
    history = load_trips(spark, args.table)
    finish(
        summaries.start_surge_alerts(
            spark, topic, history, model, args.output, _stream_run_config(args)
        )
    )


@command(*_FILE_SINK_OPTIONS, "--model", optional=("--decay", *_TRIGGER_OPTIONS))
def follow_centers(spark: SparkSession, args: Args) -> None:
    """Maintain a table of centroids with online k-means, initialized from the saved model."""
    topic = open_topic(args.topic)
    model = load_model(spark, args.model)
    finish(
        start_online_kmeans(
            spark, topic, model, args.output, _stream_run_config(args), args.decay
        )
    )


@command("--files", "--model", "--output", "--checkpoint", optional=("--interval",))
def ingest(spark: SparkSession, args: Args) -> None:
    """Watch a directory for pickup files and append their labelled rows to a date-partitioned table."""
    files = PickupFiles(args.files)
    model = load_model(spark, args.model)
    run_config = StreamRunConfig(args.checkpoint, args.interval)
    finish(start_file_ingest(spark, files, model, args.output, run_config))


COMMANDS = (
    publish,
    resend,
    topic_info,
    tail,
    enrich,
    log_trips,
    switch_model,
    dashboard,
    relay_json,
    relay_latitudes,
    validate,
    deduplicate,
    divert_late,
    count_hourly,
    track_latest,
    track_busiest,
    track_sessions,
    alert_surges,
    follow_centers,
    ingest,
)
