"""Test topic URI parsing and the Kafka adapter, using an in-process fake of Spark's connector."""

from __future__ import annotations

import json
import uuid
from ast import literal_eval
from dataclasses import replace
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from kerbside.jobs.publishing import publish_lines
from kerbside.operators.publishing import split_reverse_timestamp
from kerbside.schemas import ENVELOPE_SCHEMA, enforce_schema
from kerbside.sources.model_store import save_model
from kerbside.sources.topics import FolderTopic, KafkaTopic, open_topic
from kerbside.streaming.live_table import start_live_table
from kerbside.streaming.relays import start_latitude_relay, start_tail, tail_output
from kerbside.streaming.runs import StreamRunConfig, finish, running
from tests.awkward_data import DST_GAP_TIME
from tests.support import TWO_CENTERS, collect_row_counts, create_records_df

# The broker address is a placeholder; the tests never connect to it.
TOPIC = KafkaTopic(
    "broker.invalid:9092", "pickups", group_id="dispatch", connector="fake_broker"
)


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake Kafka connector that returns one record containing its options.

    The topic name is used as the output path. If it is a directory, reads also return its records.
    """
    sent_at = DST_GAP_TIME.replace(tzinfo=UTC)

    class FakeReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, _partition):
            for file in Path(self.options["subscribe"]).glob("*.sent"):
                for offset, row in enumerate(literal_eval(file.read_text())):
                    yield row["key"], row["value"], "pickups", 0, offset, sent_at, 0
            value = f",40,-74,Z1,{self.options.get('maxoffsetspertrigger')}"
            yield json.dumps(
                self.options
            ).encode(), value.encode(), "pickups", 3, 2**40, sent_at, 0

        def write(self, rows):
            topic_path = Path(self.options["topic"])
            file = (
                topic_path / f"{uuid.uuid4()}.sent"
                if topic_path.is_dir()
                else topic_path
            )
            file.write_text(repr([row.asDict() for row in rows]))
            return WriterCommitMessage()

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.records = list(FakeReaderWriter(options).read(None))

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.records[start["next"] :]), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["next"] : end["next"]])

    class FakeStreamWriter(DataSourceStreamWriter):
        def __init__(self, options):
            self.endpoint = FakeReaderWriter(options)

        def write(self, rows):
            return self.endpoint.write(rows)

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return TOPIC.connector

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return FakeReaderWriter(self.options)

        def streamWriter(self, schema, overwrite):
            return FakeStreamWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

    spark.dataSource.register(FakeKafkaDataSource)


def test_open_topic_resolves_kafka_and_folder_uris():
    assert open_topic("kafka://a:1/rides?group=dispatch") == KafkaTopic(
        "a:1", "rides", "dispatch"
    )
    assert open_topic("kafka://a:1,b:2/rides") == KafkaTopic("a:1,b:2", "rides")
    assert open_topic("hdfs:///topics/rides") == FolderTopic("hdfs:///topics/rides")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a:1")


def test_kafka_read_uses_earliest_offsets_and_envelope_schema(spark, connector):
    record = enforce_schema(TOPIC.read(spark), ENVELOPE_SCHEMA).first()
    assert record[2:] == ("pickups", 3, 2**40, DST_GAP_TIME, 0)
    assert json.loads(record.msg_key) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.group.id": "dispatch",
        "subscribe": "pickups",
        "startingoffsets": "earliest",
        "failondataloss": "false",
    }


def test_kafka_publish_sends_only_key_and_value(spark, connector, tmp_path):
    replace(TOPIC, name=f"{tmp_path}/sent").publish(create_records_df(spark, ["hello"]))
    assert (tmp_path / "sent").read_text() == repr([{"key": None, "value": b"hello"}])


def test_reverse_timestamps_are_unique_across_kafka_publishes(
    spark, connector, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "kerbside.jobs.publishing.time_ns", lambda: 1_750_000_000 * 10**9
    )
    topic = replace(TOPIC, name=str(tmp_path))
    lines_df = spark.range(1, 502, 1, 1).selectExpr(
        "'a' file_name", "id line_no", "'x' line_text"
    )
    for _ in range(2):
        publish_lines(lines_df, topic)
    timestamp_counts = collect_row_counts(
        split_reverse_timestamp(topic.read(spark)).filter("body = 'x'")
    )
    assert len(timestamp_counts) == timestamp_counts.total() == 1000


def test_stream_is_relayed_to_kafka(spark, connector, tmp_path):
    source = FolderTopic(f"{tmp_path}/source")
    target = replace(TOPIC, name=f"{tmp_path}/sent")
    source.publish(create_records_df(spark, [",40.50,-74,Z1,1", "broken"]))
    finish(
        start_latitude_relay(
            spark, source, target, StreamRunConfig(f"{tmp_path}/checkpoint")
        )
    )
    assert (tmp_path / "sent").read_text() == repr([{"key": b"Z1", "value": b"40.5"}])


@pytest.mark.parametrize(("cap", "expected"), [(None, "1000"), (25, "25")])
def test_kafka_stream_sets_max_offsets_per_trigger(
    spark, connector, tmp_path, cap, expected
):
    run_config = StreamRunConfig(f"{tmp_path}/checkpoint", "100 milliseconds", cap)
    with running(start_tail(spark, TOPIC, f"{tmp_path}/text", run_config)) as query:
        query.processAllAvailable()
    assert (
        tail_output(f"{tmp_path}/text")
        .read(spark)
        .first()
        .message.endswith(f",{expected}")
    )


def test_live_table_defaults_to_smaller_kafka_batches(spark, connector, tmp_path):
    save_model(spark, TWO_CENTERS, f"{tmp_path}/model")
    run_config = StreamRunConfig(f"{tmp_path}/checkpoint", "100 milliseconds")
    args = spark, TOPIC, f"{tmp_path}/model", "live", f"{tmp_path}/rows", run_config
    with start_live_table(*args) as table:
        table.catch_up()
        assert [trip._id for trip in table.preview()] == ["0_100"]
