"""Tests for publishing files to a topic, replaying a dump, and the end-to-end pipeline."""

from __future__ import annotations

import time
from collections import Counter

import pandas as pd
import pytest

from kerbside.functions.keys import MAX_KEY_MILLIS, LONG_MAX
from kerbside.jobs.publishing import (
    publish_files,
    publish_lines,
    publish_unsent,
    replay,
)
from kerbside.jobs.runbook import run_all_stages
from kerbside.operators.audits import find_offset_gaps
from kerbside.operators.publishing import (
    find_first_free_millis,
    assign_send_positions,
    split_reverse_timestamp,
)
from kerbside.plans import files, training
from kerbside.plans.shared_sql import VALID_LINES
from kerbside.schemas import PICKUP_LINE_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.pickup_files import PickupFiles
from kerbside.sources.topics import FolderTopic
from kerbside.workspace import create_local_df
from tests.support import (
    assert_cluster_stats,
    collect_row_counts,
    sum_squared_deviations,
    find_nearest_centers,
    get_coordinates,
    create_records_df,
    run_sql,
)


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"], indirect=True)
def test_publishes_non_header_lines_verbatim_with_unique_timestamps(spark, folder):
    lines = pd.read_parquet(f"{folder}/pickup_lines.parquet")
    start_time = time.time()
    messages = files.publish_files_to_topic(spark, folder).toPandas()
    assert Counter(messages.body) == Counter(lines.line_text[lines.line_no != 1])
    assert messages.rdt.str.fullmatch(r"\d{19}").all() and messages.rdt.is_unique
    assert (
        start_time - 0.001 <= (LONG_MAX - int(messages.rdt.max())) / 1000 <= time.time()
    )


def test_send_positions_are_contiguous_across_files_and_chunks(spark, awkward_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = Dataset(session, awkward_folder).lines().where("line_no % 5 != 0")
    expected = list(enumerate(row.line_text for row in sorted(lines_df.collect())))
    assert (
        sorted(map(tuple, assign_send_positions(lines_df, chunk_lines=7).collect()))
        == expected
    )


def test_second_publish_appends_unique_messages_at_contiguous_offsets(spark, tmp_path):
    (tmp_path / "pickups.csv").write_text("header\n" + "line\n" * 20_000)
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        publish_files(spark, PickupFiles(f"{tmp_path}/pickups.csv"), topic)
    records_df = topic.read(spark)
    assert records_df.select("msg_value").distinct().count() == 40_000
    assert records_df.select("msg_partition", "msg_offset").distinct().count() == 40_000
    assert find_offset_gaps(records_df).isEmpty()


def test_timestamps_use_first_free_range_and_raise_on_key_overflow(spark):
    now_ms, hour_ms = 1_750_000_000_000, 3_600_000
    used_millis = (now_ms - 1, now_ms + 5, now_ms + 2 * hour_ms, MAX_KEY_MILLIS)
    records_df = create_records_df(
        spark, [*(f"x,{LONG_MAX - millis}" for millis in used_millis), "x,-7", None]
    )
    assert find_first_free_millis(records_df, now_ms, 5) == now_ms
    assert find_first_free_millis(records_df, now_ms, 6) == now_ms + 6
    assert (
        find_first_free_millis(records_df, now_ms, 3 * hour_ms)
        == now_ms + 2 * hour_ms + 1
    )
    with pytest.raises(OverflowError, match="dated keys"):
        find_first_free_millis(records_df, now_ms, MAX_KEY_MILLIS - now_ms)


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"], indirect=True)
def test_resends_only_lines_missing_from_topic(spark, folder, tmp_path):
    dataset = Dataset(spark, folder)
    lines = pd.read_parquet(f"{folder}/pickup_lines.parquet")
    existing = split_reverse_timestamp(dataset.records()).toPandas()
    resent = files.resend_missing_lines(spark, folder).toPandas()
    source_counts = Counter(lines.line_text[lines.line_no != 1])
    assert Counter(resent.body) == source_counts - Counter(existing.body)
    assert resent.rdt.str.fullmatch(r"\d{19}").all() and resent.rdt.is_unique
    assert not resent.rdt.isin(existing.rdt).any()

    topic = FolderTopic(f"{tmp_path}/topic")
    topic.publish(dataset.records())
    assert [publish_unsent(dataset.lines(), topic) for _ in range(2)] == [
        len(resent),
        0,
    ]


def test_rate_limit_spaces_out_bursts_and_timestamps(spark, tmp_path, monkeypatch):
    sleep_calls, sent_bursts = [], []
    monkeypatch.setattr("kerbside.jobs.publishing.monotonic", lambda: sum(sleep_calls))
    monkeypatch.setattr("kerbside.jobs.publishing.sleep", sleep_calls.append)
    monkeypatch.setattr(
        FolderTopic,
        "publish",
        lambda _, burst_df: sent_bursts.append(
            split_reverse_timestamp(burst_df).collect()
        ),
    )
    lines_df = create_local_df(
        spark, [("a.csv", i, str(i)) for i in range(1, 7)], PICKUP_LINE_SCHEMA
    )
    publish_lines(lines_df, FolderTopic(f"{tmp_path}/topic"), rate=0.5, burst_seconds=4)

    assert [sorted(row.body for row in burst) for burst in sent_bursts] == [
        ["2", "3"],
        ["4", "5"],
        ["6"],
    ]
    assert sleep_calls == [0, 4, 4]
    reverse_timestamps = [
        int(row.rdt) for burst in sent_bursts for row in sorted(burst)
    ]
    assert [
        older - newer
        for older, newer in zip(reverse_timestamps, reverse_timestamps[1:])
    ] == [2000] * 4


def test_replay_delivers_all_records_in_offset_order(spark, small_folder, tmp_path):
    records_df = Dataset(spark, small_folder).records()
    topic = FolderTopic(f"{tmp_path}/topic")
    expected = collect_row_counts(records_df.drop("topic"))
    for batch_number in replay(records_df, topic, 3):
        delivered = collect_row_counts(topic.read(spark).drop("topic"))
        max_offsets = dict(sorted(record[2:4] for record in delivered))
        assert all(
            record[3] > max_offsets[record[2]] for record in expected - delivered
        )
        assert (delivered == expected) == (batch_number == 3)


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"], indirect=True)
def test_end_to_end_pipeline_stores_all_valid_lines(spark, folder):
    points = get_coordinates(
        run_sql(folder, f"SELECT * FROM {VALID_LINES}").to_pandas()
    )
    report = (
        training.files_to_report_end_to_end(spark, folder).toPandas().sort_values("cid")
    )
    assert report.cid.tolist() == list(range(10))
    assert_cluster_stats(report.rename(columns={"trips": "pickups"}), points)


def test_end_to_end_pipeline_fits_low_cost_model_and_quarantines_invalid_lines(
    spark, small_folder, tmp_path
):
    lines_df = Dataset(spark, small_folder).lines()
    points = get_coordinates(
        run_sql(small_folder, f"SELECT * FROM {VALID_LINES}").to_pandas()
    )
    report = run_all_stages(lines_df, str(tmp_path)).toPandas()
    _, cost = find_nearest_centers(points, report[["clat", "clon"]].to_numpy())
    assert cost.sum() <= 0.2 * sum_squared_deviations(points)
    quarantined_count = spark.read.parquet(f"{tmp_path}/bad_lines/*").count()
    assert 0 < quarantined_count == lines_df.where("line_no != 1").count() - len(points)
