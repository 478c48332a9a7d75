"""Test streaming queries across micro-batches, restarts and failures, using synthetic messages."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from kerbside.functions.clock import datetime_to_millis
from kerbside.functions.keys import LONG_MAX
from kerbside.jobs.publishing import replay
from kerbside.jobs.reporting import report_during_stream
from kerbside.operators.lookups import find_trips_sent_between
from kerbside.operators.reports import build_table_reports
from kerbside.operators.sessions import (
    SESSION_SCHEMA,
    build_partial_sessions,
    build_session_overlap_filter,
)
from kerbside.plans import stream_summaries, streams
from kerbside.plans.topic import PARSED_MESSAGES_SQL
from kerbside.schemas import CENTER_SCHEMA, PICKUP_SCHEMA, POSITION_SCHEMA, TRIP_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.file_streams import stream_parquet
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.pickup_files import PickupFiles
from kerbside.sources.topics import FolderTopic
from kerbside.sources.trip_table import load_trips, open_trip_table
from kerbside.streaming import enrichment, relays, summaries
from kerbside.streaming.base_sessions import sessions_table, start_base_sessions
from kerbside.streaming.file_ingest import open_ingest_output, start_file_ingest
from kerbside.streaming.late_arrivals import late_output, start_late_arrivals
from kerbside.streaming.live_table import start_live_table
from kerbside.streaming.model_switch import (
    ScheduledModel,
    scheduled_output,
    filter_by_send_time,
    start_scheduled_enrichment,
)
from kerbside.streaming.online_kmeans import live_centers_table, start_online_kmeans
from kerbside.streaming.runs import StreamRunConfig, finish, stop_after_first_batch
from kerbside.workspace import create_local_df
from tests.support import (
    NOON,
    TWO_CENTERS,
    assert_same_rows,
    collect_row_counts,
    delete_last_commit,
    find_nearest_centers,
    create_pickups_df,
    get_query_plan,
    get_coordinates,
    create_records_df,
    run_sql,
    load_centers,
)


class StreamHarness:
    """Topic, output folder and checkpoint for running a stream against a test dataset."""

    def __init__(self, spark, folder, work_dir):
        self.data = Dataset(spark, folder)
        self.model_folder = self.data.path("centers")
        self.topic = FolderTopic(f"{work_dir}/topic").create(spark)
        self.inbox = f"{work_dir}/inbox"
        self.output = f"{work_dir}/output"
        self.run = StreamRunConfig(f"{work_dir}/checkpoint")

    def feed_with_a_crash(self, start_query, batches=None):
        """Run the query after each input batch, replaying the second by deleting the last commit."""
        for batch_number in batches or replay(self.data.records(), self.topic, 3):
            finish(start_query())
            if batch_number == 2:
                delete_last_commit(self.run.checkpoint)
                finish(start_query())

    def shuffled_pickups(self):
        for batch_number, batch_df in enumerate(
            self.data.pickups().randomSplit([1.0] * 3, seed=1), start=1
        ):
            batch_df.write.parquet(self.inbox, mode="append")
            yield batch_number

    def pickup_stream(self):
        return stream_parquet(self.data.spark, self.inbox, PICKUP_SCHEMA)

    def expect(self, actual_df, expected_sql):
        expected = run_sql(self.data.folder, expected_sql)
        assert expected.num_rows
        assert_same_rows(actual_df, expected)


@pytest.fixture
def rig(spark, awkward_folder, tmp_path):
    return StreamHarness(spark, awkward_folder, tmp_path)


def message(lat, minute=0):
    return f"{NOON + timedelta(minutes=minute)},{lat},-74,Z1,1"


def test_enrichment_is_idempotent_across_crash_compaction_and_replay(
    spark, rig, tmp_path
):
    table = open_trip_table(spark, rig.output).create(rig.data.trips())
    paths = rig.model_folder, table.path, f"{tmp_path}/quarantine"
    rig.feed_with_a_crash(
        lambda: enrichment.start_enrichment(spark, rig.topic, *paths, rig.run)
    )
    rig.expect(load_trips(spark, table.path), streams.UPSERTED_TRIPS_SQL)
    rig.expect(
        enrichment.open_message_quarantine(spark, paths[2]).read(),
        streams.BAD_MESSAGES_SQL,
    )

    table.compact()
    replay_topic = FolderTopic(f"{tmp_path}/part")
    replay_topic.publish(rig.data.records().where("msg_partition = 0"))
    finish(
        enrichment.start_enrichment(
            spark, replay_topic, *paths, StreamRunConfig(f"{tmp_path}/again")
        )
    )
    rig.expect(load_trips(spark, table.path), streams.UPSERTED_TRIPS_SQL)


def test_retry_after_failed_upsert_adds_no_duplicates_to_table_or_quarantine(
    spark, rig, tmp_path
):
    def failing_upsert(*_args):
        raise OSError("disk gone")

    table = open_trip_table(spark, rig.output).create(rig.data.trips())
    args = (
        spark,
        rig.data.topic(),
        rig.model_folder,
        table.path,
        f"{tmp_path}/bad",
        rig.run,
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        finish(enrichment.start_enrichment(*args))
    finish(enrichment.start_enrichment(*args))
    rig.expect(load_trips(spark, table.path), streams.UPSERTED_TRIPS_SQL)
    quarantine = enrichment.open_message_quarantine(spark, f"{tmp_path}/bad")
    rig.expect(quarantine.read(), streams.BAD_MESSAGES_SQL)


def test_enrichment_requires_table_limits_batch_size_and_reports_metrics(
    spark, rig, tmp_path
):
    topic = replace(rig.topic, segment_records=2)
    topic.publish(
        create_records_df(
            spark, [message(40), message(41), "x,40,-74,Z1,2", message(99), None]
        )
    )
    run_config = replace(rig.run, max_records=4)
    args = (
        spark,
        topic,
        rig.model_folder,
        rig.output,
        f"{tmp_path}/quarantine",
        run_config,
    )
    with pytest.raises(FileNotFoundError, match="create it first"):
        enrichment.start_enrichment(*args)

    open_trip_table(spark, rig.output).create()
    finish(query := enrichment.start_enrichment(*args))
    batch_metrics = (
        progress.observedMetrics["messages"] for progress in query.recentProgress
    )
    counts = pd.DataFrame(metrics.asDict() for metrics in batch_metrics)
    assert len(counts) == 2 and counts.records.max() <= 4
    totals = counts.sum()[["records", "valid", "unreadable_times", "bad_range"]]
    assert totals.tolist() == [5, 3, 1, 1]


def test_stream_resumes_from_checkpoint_and_reprocesses_with_new_checkpoint(
    spark, rig, tmp_path
):
    topic = replace(rig.topic, segment_records=50)
    total_count = rig.data.records().count()
    topic.publish(rig.data.records())

    def start_query(path, run_config):
        return enrichment.start_enriched_log(
            spark, topic, rig.model_folder, path, run_config
        )

    stop_after_first_batch(
        start_query(rig.output, replace(rig.run, interval="1 day", max_records=100))
    )
    processed_count = sum(
        row.records
        for row in enrichment.summarize_output_records(spark, rig.output).collect()
    )
    assert 0 < processed_count <= 100
    finish(resumed_query := start_query(rig.output, rig.run))
    assert (
        sum(progress.numInputRows for progress in resumed_query.recentProgress)
        == total_count - processed_count
    )

    delete_last_commit(rig.run.checkpoint)
    finish(start_query(rig.output, rig.run))
    finish(
        start_query(
            f"{tmp_path}/fresh", StreamRunConfig(f"{tmp_path}/fresh_checkpoint")
        )
    )
    for path in (rig.output, f"{tmp_path}/fresh"):
        rig.expect(
            enrichment.summarize_output_records(spark, path), streams.RECORD_COUNTS_SQL
        )


def test_uncommitted_batch_is_written_exactly_once_after_restart(spark, rig):
    args = spark, rig.data.topic(), rig.model_folder, rig.output, rig.run
    finish(enrichment.start_enriched_log(*args))
    delete_last_commit(rig.run.checkpoint)
    delete_last_commit(rig.output, log="_spark_metadata")
    assert enrichment.summarize_output_records(spark, rig.output).isEmpty()
    finish(enrichment.start_enriched_log(*args))
    rig.expect(
        enrichment.summarize_output_records(spark, rig.output),
        streams.RECORD_COUNTS_SQL,
    )


def test_validation_accepts_or_quarantines_each_record_exactly_once(spark, rig):
    args = spark, rig.topic, rig.output, rig.run
    rig.feed_with_a_crash(lambda: enrichment.start_validation(*args))
    output = enrichment.open_validated_output(rig.output)
    rig.expect(output.accepted(spark), PARSED_MESSAGES_SQL)
    rig.expect(output.quarantined(spark), streams.BAD_MESSAGES_SQL)


def test_model_can_be_added_to_schedule_on_restart(spark, rig):
    old_model = ScheduledModel("centers", rig.model_folder)
    new_model = ScheduledModel(
        "fine_centers",
        rig.data.path("fine_centers"),
        streams.FINE_MODEL_START,
        padded_keys=True,
    )
    before_cutoff = "msg_timestamp < TIMESTAMP_NTZ '2025-03-23 23:59:59.999'"
    for schedule, predicate in (
        ([old_model], before_cutoff),
        ([old_model, new_model], f"NOT {before_cutoff}"),
    ):
        rig.topic.publish(rig.data.records().where(predicate))
        finish(
            start_scheduled_enrichment(spark, rig.topic, schedule, rig.output, rig.run)
        )
    trips_df = scheduled_output(spark, rig.output).read()
    labels_df = trips_df.select(
        *POSITION_SCHEMA.names, "model", "_id", *CENTER_SCHEMA.names
    )
    rig.expect(labels_df, streams.SWITCHED_MODEL_SQL)
    with pytest.raises(ValueError, match="starting time"):
        start_scheduled_enrichment(
            spark, rig.topic, [new_model, old_model], rig.output, rig.run
        )


@pytest.mark.parametrize("days_late", [-1, 0, 1])
def test_model_switch_is_independent_of_restart_time(
    spark, small_folder, tmp_path, days_late
):
    harness = StreamHarness(spark, small_folder, tmp_path)
    switch_time = streams.FINE_MODEL_START
    fine_model = ScheduledModel(
        "fine_centers", harness.data.path("fine_centers"), switch_time, padded_keys=True
    )
    schedule = [ScheduledModel("centers", harness.model_folder), fine_model]
    restart_time = switch_time + timedelta(days_late)
    for time_range in ((None, restart_time), (restart_time, None)):
        harness.topic.publish(filter_by_send_time(harness.data.records(), *time_range))
        finish(
            start_scheduled_enrichment(
                spark, harness.topic, schedule, harness.output, harness.run
            )
        )
    trips_df = scheduled_output(spark, harness.output).read()
    labels_df = trips_df.select(
        *POSITION_SCHEMA.names, "model", "_id", *CENTER_SCHEMA.names
    )
    harness.expect(labels_df, streams.SWITCHED_MODEL_SQL)


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"], indirect=True)
def test_tail_outputs_every_record_as_text(spark, folder):
    records = pd.read_parquet(f"{folder}/topic_records.parquet")
    decoded_values = [
        None if raw is None else raw.decode(errors="replace")
        for raw in records.msg_value
    ]
    expected = sorted(zip(records.msg_partition, records.msg_offset, decoded_values))
    assert sorted(map(tuple, streams.tail_topic(spark, folder).collect())) == expected


def test_large_backlog_is_processed_in_multiple_batches(spark, rig):
    topic = replace(rig.data.topic(), batch_bytes=1)
    finish(query := relays.start_tail(spark, topic, rig.output, rig.run))
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 2 and sum(batch_sizes) == rig.data.records().count()


def test_json_relay_recovers_from_crash(spark, rig):
    target = FolderTopic(rig.output)
    rig.feed_with_a_crash(
        lambda: relays.start_json_relay(
            spark, rig.model_folder, rig.topic, target, rig.run
        )
    )
    rig.expect(
        relays.parse_json_trips(target.read(spark)), streams.ENRICHED_MESSAGES_SQL
    )


def test_latitude_relay_uses_shortest_decimal_representation(spark, rig):
    rng = random.Random(2)
    lat_strings = ["41", "+4.0750e1", "-0.001", "0", "90"]
    lat_strings += [f"{rng.uniform(1, 90):.{rng.randrange(18)}f}" for _ in range(3000)]
    rig.topic.publish(create_records_df(spark, map(message, lat_strings)))
    target = FolderTopic(rig.output)
    run_config = replace(rig.run, name="latitudes")
    finish(query := relays.start_latitude_relay(spark, rig.topic, target, run_config))
    relayed_rows = target.read(spark).orderBy("msg_offset").collect()
    assert [row.msg_value.decode() for row in relayed_rows] == [
        repr(float(text)) for text in lat_strings
    ]
    assert query.name == "latitudes" and not query.isActive


def test_deduplication_state_persists_across_restarts(spark, rig):
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    rig.feed_with_a_crash(
        lambda: relays.start_deduplication(spark, rig.topic, rig.output, rig.run)
    )
    rig.topic.publish(rig.data.records())
    finish(relays.start_deduplication(spark, rig.topic, rig.output, rig.run))
    rig.expect(
        relays.unique_messages(spark, rig.output).read(), streams.UNIQUE_MESSAGES_SQL
    )
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )


def test_late_arrivals_are_detected_across_batches(spark, rig):
    rig.feed_with_a_crash(
        lambda: start_late_arrivals(spark, rig.topic, rig.output, rig.run)
    )
    rig.expect(late_output(spark, rig.output).read(), streams.LATE_ARRIVALS_SQL)


def test_late_arrival_detection_fails_on_out_of_order_offsets(spark, rig):
    rig.topic.publish(create_records_df(spark, [message(40)], first_offset=5))
    finish(start_late_arrivals(spark, rig.topic, rig.output, rig.run))
    rig.topic.publish(create_records_df(spark, [message(40)], first_offset=2))
    with pytest.raises(StreamingQueryException, match="offset 2 after offset 5"):
        finish(start_late_arrivals(spark, rig.topic, rig.output, rig.run))


def test_hourly_counts_are_updated_by_later_batches(spark, rig):
    args = spark, rig.topic, rig.data.model(), rig.output, rig.run
    rig.feed_with_a_crash(lambda: summaries.start_hourly_counts(*args))
    counts_df = summaries.hourly_counts_table(spark, rig.output).read()
    rig.expect(counts_df, stream_summaries.HOURLY_MESSAGE_COUNTS_SQL)


def test_late_message_does_not_overwrite_newer_pickup(spark, rig):
    args = spark, rig.topic, rig.data.model(), rig.output, rig.run
    rig.feed_with_a_crash(lambda: summaries.start_latest_pickups(*args))
    latest_df = summaries.latest_pickups_table(spark, rig.output).read()
    rig.expect(latest_df, stream_summaries.LATEST_PICKUPS_SQL)


def test_busiest_clusters_do_not_depend_on_arrival_order(spark, rig):
    args = rig.data.model(), rig.output, rig.run
    rig.feed_with_a_crash(
        lambda: summaries.start_busiest_cluster(rig.pickup_stream(), *args),
        rig.shuffled_pickups(),
    )
    busiest_df = summaries.busiest_cluster_table(spark, rig.output).read()
    rig.expect(busiest_df, stream_summaries.BUSIEST_CLUSTERS_SQL)


def test_busiest_cluster_count_is_exact_for_large_model(spark, small_folder, rig):
    model = Dataset(spark, small_folder).fine_model()
    for points in (
        model.points.tolist() * 2,
        model.points[[900, 700, 700, 900, 5]].tolist(),
    ):
        create_pickups_df(spark, points).write.parquet(rig.inbox, mode="append")
        finish(
            summaries.start_busiest_cluster(
                rig.pickup_stream(), model, rig.output, rig.run
            )
        )
    center_indices, _ = find_nearest_centers(
        get_coordinates(pd.read_parquet(rig.inbox)), model.points
    )
    counts = pd.Series(center_indices).value_counts().sort_index()
    busiest_df = summaries.busiest_cluster_table(spark, rig.output).read()
    expected = model.cids[counts.idxmax()], counts.max(), len(center_indices)
    assert collect_row_counts(busiest_df.select("cid", "pickups", "all_pickups")) == {
        expected: 3
    }


def test_session_overlap_filter_is_pushed_down_to_scan(spark, rig):
    table = sessions_table(spark, rig.output).create()
    gap = timedelta(minutes=30)
    for base, pickup_time in (
        ("Z1", NOON),
        ("Z2", NOON),
        ("Z1", NOON - timedelta(days=1)),
    ):
        table.upsert(
            create_local_df(
                spark, [(base, pickup_time, pickup_time, 1)], SESSION_SCHEMA
            )
        )
    overlapping_df = table.read(
        narrow=build_session_overlap_filter(
            build_partial_sessions(create_pickups_df(spark, [(0, 0)]), gap), gap
        )
    )
    assert "GreaterThanOrEqual(last_dt," in get_query_plan(overlapping_df)
    assert collect_row_counts(overlapping_df) == {("Z1", NOON, NOON, 1): 1}


def test_sessions_do_not_depend_on_arrival_order(spark, rig):
    rig.feed_with_a_crash(
        lambda: start_base_sessions(rig.pickup_stream(), rig.output, rig.run),
        rig.shuffled_pickups(),
    )
    rig.expect(
        sessions_table(spark, rig.output).read(), stream_summaries.BASE_SESSIONS_SQL
    )


def test_late_pickup_merges_two_sessions(spark, rig):
    def ingest_and_get_sessions(*minutes):
        rows = [
            (NOON + timedelta(minutes=minute), None, None, "Z1") for minute in minutes
        ]
        create_local_df(spark, rows, PICKUP_SCHEMA).write.parquet(
            rig.inbox, mode="append"
        )
        finish(start_base_sessions(rig.pickup_stream(), rig.output, rig.run))
        return sorted(map(tuple, sessions_table(spark, rig.output).read().collect()))

    one_pm = NOON + timedelta(hours=1)
    assert ingest_and_get_sessions(0, 60) == [
        ("Z1", NOON, NOON, 1),
        ("Z1", one_pm, one_pm, 1),
    ]
    assert ingest_and_get_sessions(30, 0) == [("Z1", NOON, one_pm, 4)]


def test_surge_alert_is_retracted_when_cluster_share_drops(spark, rig):
    history_df = create_pickups_df(spark, [(40.0, -74.0)] + [(41.0, -74.0)] * 3)

    def publish_and_get_alerts(values, first_offset):
        rig.topic.publish(create_records_df(spark, values, first_offset))
        args = spark, rig.topic, history_df, TWO_CENTERS, rig.output, rig.run
        finish(summaries.start_surge_alerts(*args))
        return list(
            map(tuple, summaries.surge_alerts_table(spark, rig.output).read().collect())
        )

    assert publish_and_get_alerts([message(40)] * 3, 0) == [(0, NOON, 3, 3, 0.25)]
    assert publish_and_get_alerts([message(41, minute=59)] * 3, 3) == []
    assert publish_and_get_alerts([message(40)], 6) == [(0, NOON, 4, 7, 0.25)]


def test_online_kmeans_applies_decay_and_is_idempotent_on_replay(spark, rig):
    def publish_batches():
        for batch_number, lats in enumerate([[39.0], [38.0, 38.0], [30.0]], start=1):
            rig.topic.publish(
                create_records_df(spark, map(message, lats), 10 * batch_number)
            )
            yield batch_number

    args = spark, rig.topic, TWO_CENTERS, rig.output, rig.run
    rig.feed_with_a_crash(
        lambda: start_online_kmeans(*args, decay=0.5, starting_weight=2),
        publish_batches(),
    )
    # Center 0 moves from 40 to (40 + 39) / 2, then (39.5 + 76) / 3, then (1.5 * 38.5 + 30) / 2.5.
    moved_center, idle_center = sorted(
        live_centers_table(spark, rig.output).read().collect()
    )
    assert list(moved_center) == pytest.approx([0, 35.1, -74, 2.5, 4, 4.9])
    assert list(idle_center) == pytest.approx([1, 41, -74, 0.25, 0, 0])


def test_online_kmeans_reduces_clustering_cost(spark, small_folder):
    points = get_coordinates(run_sql(small_folder, PARSED_MESSAGES_SQL).to_pandas())
    updated_centers = stream_summaries.stream_online_kmeans(
        spark, small_folder
    ).toPandas()
    initial_cost, final_cost = (
        find_nearest_centers(points, centers[["clat", "clon"]].to_numpy())[1].sum()
        for centers in (load_centers(small_folder), updated_centers)
    )
    assert updated_centers.pickups.sum() == len(points) and final_cost < initial_cost


def test_live_table_is_queryable_while_stream_is_active(spark, rig):
    run_config = replace(rig.run, interval="100 milliseconds")
    with start_live_table(
        spark, rig.topic, rig.model_folder, "live", rig.output, run_config
    ) as table:
        assert table.preview() == []
        for published_count in (12, 24):
            rig.topic.publish(
                create_records_df(spark, [message(41)] * 12, published_count)
            )
            table.catch_up()
            assert spark.table("live").count() == published_count
            counts_df = spark.sql("SELECT _id, count(*) FROM live GROUP BY _id")
            assert (
                collect_row_counts(counts_df) == {("0_1", published_count): 1}
                and table.query.isActive
            )
        assert len(table.preview()) == 10
    assert not table.query.isActive and table.query.exception() is None


def test_concurrent_reports_are_consistent_and_match_final_table(spark, awkward_folder):
    reports_df = streams.query_table_while_streaming(spark, awkward_folder)
    final_df = spark.createDataFrame(
        run_sql(awkward_folder, streams.UPSERTED_TRIPS_SQL), TRIP_SCHEMA
    )
    for batch_count, trips_df in (
        (0, Dataset(spark, awkward_folder).trips()),
        (3, final_df),
    ):
        actual_df = reports_df.where(f"batches = {batch_count}").drop("batches")
        assert collect_row_counts(actual_df) == collect_row_counts(
            build_table_reports(trips_df)
        )
    sums = reports_df.toPandas().pivot_table(
        "pickups", "batches", "report", aggfunc="sum"
    )
    assert sums.total.tolist() == sums.cluster.tolist() == sorted(set(sums.total))


def test_read_during_write_sees_only_committed_batches(
    spark, rig, tmp_path, monkeypatch
):
    visible_counts = []
    original_write = KeyedTable._write

    def write_and_record_count(table, df):
        name = original_write(table, df)
        visible_counts.append(load_trips(spark.newSession(), table.path).count())
        return name

    rig.topic.publish(
        create_records_df(spark, [f"{NOON},40,-74,Z1,{rdt}" for rdt in range(15)])
    )
    paths = (
        rig.model_folder,
        open_trip_table(spark, rig.output).create().path,
        f"{tmp_path}/bad",
    )
    monkeypatch.setattr(KeyedTable, "_write", write_and_record_count)
    query = enrichment.start_enrichment(
        spark, rig.topic, *paths, replace(rig.run, max_records=5)
    )
    reports_df = report_during_stream(spark, rig.output, query, f"{tmp_path}/reports")
    assert visible_counts == [0, 5, 10] and not (tmp_path / "bad").exists()
    reported_totals = collect_row_counts(
        reports_df.where("report = 'total'").select("batches", "pickups")
    )
    assert (3, 15) in reported_totals and all(
        total == 5 * batch_count for batch_count, total in reported_totals
    )


def test_key_range_lookup_finds_trips_for_large_model(spark, rig, tmp_path):
    model = rig.data.fine_model()
    rdt = LONG_MAX - datetime_to_millis(NOON)
    rig.topic.publish(
        create_records_df(
            spark, [f",{lat},{lon},Z1,{rdt}" for lat, lon in model.points.tolist()]
        )
    )
    table = open_trip_table(spark, rig.output).create()
    paths = rig.data.path("fine_centers"), table.path, f"{tmp_path}/bad"
    finish(enrichment.start_enrichment(spark, rig.topic, *paths, rig.run))
    matched_df = find_trips_sent_between(
        table.read(), 3, NOON, NOON + timedelta(seconds=1), model.key_digits
    )
    assert collect_row_counts(matched_df.select("_id", "cid")) == {(f"003_{rdt}", 3): 1}


def test_only_new_files_are_ingested_after_restart(spark, rig, tmp_path):
    (tmp_path / "inbox").mkdir()
    files = {
        "a.csv": f"{NOON},40,-74,Z1\n,41,-74,Z1",
        "b.csv": f"{NOON},north,-74,Z1",
        "c.csv": "",
    }

    def write_input_files():
        for batch_number, (name, text) in enumerate(files.items(), start=1):
            (tmp_path / "inbox" / name).write_text(f"dt,lat,lon,base\n{text}")
            yield batch_number

    args = spark, PickupFiles(rig.inbox), TWO_CENTERS, rig.output, rig.run
    rig.feed_with_a_crash(lambda: start_file_ingest(*args), write_input_files())
    output = open_ingest_output(rig.output)
    assert collect_row_counts(
        output.accepted(spark).select("file_name", "pickup_date", "cid")
    ) == {
        ("a.csv", NOON.date(), 0): 1,
        ("a.csv", None, 1): 1,
    }
    assert collect_row_counts(output.quarantined(spark)) == {
        ("b.csv", str(NOON), "north", "-74", "Z1"): 1
    }
    assert (
        tmp_path / "output" / "outcome=accepted" / "pickup_date=2025-03-17"
    ).is_dir()
