"""Tests for size-capped, offset-ordered micro-batches from folder topics, and the live table."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from kerbside.jobs.publishing import publish_lines
from kerbside.operators.messages import parse_messages
from kerbside.plans import streams
from kerbside.plans.shared_sql import ENRICHED_MESSAGES
from kerbside.schemas import POSITION_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.segments import SegmentStore
from kerbside.sources.topics import FolderTopic, open_topic
from kerbside.streaming.late_arrivals import (
    HOUR,
    late_output,
    find_late_records,
    start_late_arrivals,
)
from kerbside.streaming.live_table import start_live_table
from kerbside.streaming.runs import StreamRunConfig, finish, running
from tests.support import collect_row_counts, create_records_df, run_sql


def start_recording_offsets(spark, topic, config, batches):
    """Start a stream that appends each micro-batch's (partition, offset) rows to ``batches``."""
    records, config = config.reading(spark, topic)
    offsets_df = records.select(*POSITION_SCHEMA.names)
    writer = offsets_df.writeStream.foreachBatch(
        lambda df, _: batches.append(df.collect())
    )
    return config.start(spark, writer, "noting")


def assert_in_offset_order(batches) -> None:
    max_offsets = {}
    for batch in batches:
        assert all(
            offset > max_offsets.get(partition, -1) for partition, offset in batch
        )
        max_offsets |= sorted(batch)


@pytest.mark.parametrize(
    ("folder", "cap"),
    [("small_folder", 100), ("awkward_folder", 150)],
    indirect=["folder"],
)
def test_topic_dump_is_read_in_full_batches_in_offset_order(
    spark, folder, cap, tmp_path
):
    session, batches = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topic = open_topic(f"{folder}/topic_records.parquet")
    finish(
        start_recording_offsets(
            session, topic, StreamRunConfig(str(tmp_path), max_records=cap), batches
        )
    )
    assert {len(batch) for batch in batches[:-1]} == {cap} and len(batches[-1]) <= cap
    assert Counter(sum(batches, [])) == collect_row_counts(
        topic.read(spark).select(*POSITION_SCHEMA.names)
    )
    assert_in_offset_order(batches)


def test_running_stream_applies_max_records_to_new_data(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic").create(spark)
    batches = []
    config = StreamRunConfig(f"{tmp_path}/checkpoint", "50 milliseconds", max_records=4)
    with running(start_recording_offsets(spark, topic, config, batches)) as query:
        for first_offset in (0, 9):
            topic.publish(create_records_df(spark, ["x"] * 9, first_offset))
            query.processAllAvailable()
        assert query.awaitTermination(0.05) is False
    assert list(map(len, batches)) == [4, 4, 1] * 2 and not spark.streams.active
    assert_in_offset_order(batches)


def test_stream_fails_when_segment_write_fails(spark, tmp_path, monkeypatch):
    def raise_disk_error(*_args):
        raise OSError("disk gone")

    monkeypatch.setattr(SegmentStore, "add_lot", raise_disk_error)
    topic = FolderTopic(f"{tmp_path}/topic").create(spark)
    query = start_recording_offsets(
        spark, topic, StreamRunConfig(f"{tmp_path}/c", "50 milliseconds", 4), []
    )
    topic.publish(create_records_df(spark, ["x"]))
    with pytest.raises(StreamingQueryException, match="disk gone"):
        finish(query)
    assert not spark.streams.active


@pytest.mark.parametrize("first_cap", [None, 5])
def test_rejects_max_records_incompatible_with_checkpoint(spark, tmp_path, first_cap):
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.publish(create_records_df(spark, ["x"]))
    finish(
        start_recording_offsets(
            spark, topic, StreamRunConfig(f"{tmp_path}/c", max_records=first_cap), []
        )
    )
    with pytest.raises(ValueError, match="new checkpoint"):
        start_recording_offsets(
            spark, topic, StreamRunConfig(f"{tmp_path}/c", max_records=2), []
        )


@pytest.mark.parametrize("cap", [None, 300])
def test_late_record_detection_is_independent_of_batch_size(
    spark, small_folder, tmp_path, cap
):
    topic = FolderTopic(f"{tmp_path}/topic", segment_records=100)
    publish_lines(Dataset(spark, small_folder).lines().repartition(4), topic)
    config = StreamRunConfig(f"{tmp_path}/checkpoint", max_records=cap)
    finish(start_late_arrivals(spark, topic, f"{tmp_path}/late", config))
    late_df = late_output(spark, f"{tmp_path}/late").read()
    expected_df = find_late_records(
        parse_messages(topic.read(spark)).where("dt IS NOT NULL"), HOUR
    )
    assert (
        collect_row_counts(late_df)
        == collect_row_counts(expected_df.select(*late_df.columns))
        != Counter()
    )


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"], indirect=True)
def test_refresh_counts_match_consumed_records(spark, folder):
    statement = f"""SELECT msg_partition, msg_offset, coalesce(cid, -1) AS cid
        FROM topic_records LEFT JOIN {ENRICHED_MESSAGES} USING (msg_partition, msg_offset)"""
    records = run_sql(folder, statement).to_pandas()
    refreshes = streams.watch_live_table_grow(spark, folder).fillna(-1).toPandas()
    for _, snapshot in refreshes.groupby("refresh_no"):
        end_offset = records.msg_partition.map(
            snapshot.groupby("msg_partition").read_to.first()
        )
        expected = (
            records[records.msg_offset <= end_offset]
            .groupby(["msg_partition", "cid"])
            .size()
        )
        assert (
            snapshot.set_index(["msg_partition", "cid"]).records.to_dict()
            == expected.to_dict()
        )
    totals = refreshes.groupby("refresh_no").records.sum()
    batch_sizes = pd.Series([0, *totals]).diff()[1:]
    assert batch_sizes.between(1, max(100, math.ceil(len(records) / 8))).all()
    assert totals.index.tolist() == batch_sizes.index.tolist() and totals.max() == len(
        records
    )


def test_live_table_persists_across_streams_and_sessions(
    spark, awkward_folder, tmp_path
):
    data = Dataset(spark, awkward_folder)
    table_args = data.topic(), data.path("centers"), "kept", f"{tmp_path}/with space"
    for session in (spark.newSession(), spark.newSession()):
        finish(
            start_live_table(
                session, *table_args, StreamRunConfig(f"{tmp_path}/checkpoint")
            ).query
        )
        valid, invalid = (
            session.table(name).count() for name in ("kept", "kept_invalid")
        )
        assert (
            valid
            == parse_messages(data.records()).count()
            == data.records().count() - invalid
        )
