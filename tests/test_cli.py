"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import re
import shlex

import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame

from kerbside.cli import build_parser, main
from kerbside.sources.model_store import load_model, save_model
from kerbside.sources.topics import FolderTopic
from kerbside.sources.trip_table import load_trips
from kerbside.streaming import enrichment, relays, summaries
from kerbside.streaming.base_sessions import sessions_table
from kerbside.streaming.file_ingest import open_ingest_output
from kerbside.streaming.late_arrivals import late_output
from kerbside.streaming.model_switch import scheduled_output
from kerbside.streaming.online_kmeans import live_centers_table
from kerbside.streaming.runs import running
from tests.support import TWO_CENTERS, create_records_df

LINES = [
    f"2025-03-{10 + i % 2} 12:{i:02d}:00,{40 + i % 3}.{i},-74,Z{i % 4}"
    for i in range(30)
]


@pytest.fixture
def kerbside(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the temp directory and returns stdout."""
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "\n".join(["dt,lat,lon,base", *LINES, "broken"])
    )

    def run_cli(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_cli


def test_commands_process_pickups_end_to_end(spark, kerbside, tmp_path):
    stdout = kerbside("train --files @inbox --model @model --output @out --k 3")
    assert "Rows set aside: 1" in stdout
    kerbside("publish --files @inbox --topic @topic")
    tail_lines = kerbside("tail --topic @topic").splitlines()
    assert sorted(line.rpartition(",")[0] for line in tail_lines) == sorted(
        [*LINES, "broken"]
    )

    assert "Lines sent: 0" in kerbside("resend --files @inbox --topic @topic")
    assert "value_bytes" in kerbside("topic-info --topic @topic")

    kerbside("create-table --table @trips")
    sink_args = "--table @trips --quarantine @bad --checkpoint @c1"
    kerbside(f"enrich --topic @topic --model @model {sink_args}")
    assert load_trips(spark, f"{tmp_path}/trips").count() == 30
    assert "Report: key_range_hours" in kerbside("report --table @trips")
    assert kerbside("find --table @trips --base Z1 --rows 50").count("|  Z1|") == 8

    maintenance_args = "--model @model --table @trips --quarantine"
    assert "Trips inserted: 0" in kerbside(
        f"backfill --files @inbox {maintenance_args} @unusable"
    )
    assert "Trips set aside: 0" in kerbside(f"relabel {maintenance_args} @losers")
    kerbside("expire --table @trips --archive @archive --before 2025-03-11")
    assert load_trips(spark, f"{tmp_path}/archive").count() == 15
    assert f"{tmp_path}/trips/data/" in kerbside("superseded --table @trips")
    statement = "SELECT 1000 + count(*) AS n FROM trips"
    assert "|1015|" in kerbside(f"sql --table @trips --statement '{statement}'")

    kerbside(
        "relay-json --model @model --topic @topic --to-topic @json --checkpoint @c2"
    )
    kerbside("relay-latitudes --topic @topic --to-topic @latitudes --checkpoint @c3")
    for topic_name in ("json", "latitudes"):
        assert FolderTopic(f"{tmp_path}/{topic_name}").read(spark).count() == 30
    panels = kerbside(
        "dashboard --topic @topic --model @model --output @live --checkpoint @c4"
    )
    assert panels.count("Report: ") == 5
    kerbside(
        "count-hourly --topic @topic --model @model --output @hours --checkpoint @c5"
    )
    assert summaries.hourly_counts_table(spark, f"{tmp_path}/hours").read().count() == 6
    kerbside("ingest --files @inbox --model @model --output @days --checkpoint @c6")
    assert open_ingest_output(f"{tmp_path}/days").accepted(spark).count() == 30
    kerbside("export --files @inbox --model @model --output @export --single-file")
    assert spark.read.text(f"{tmp_path}/export").count() == 30
    kerbside("export-map --files @inbox --model @model --output @map")
    assert spark.read.text(f"{tmp_path}/map").count() == 3


def test_dashboard_refreshes_while_stream_runs(spark, kerbside, tmp_path, monkeypatch):
    def process_all_available(query):
        with running(query):
            query.processAllAvailable()

    monkeypatch.setattr("kerbside.cli.streams.finish", process_all_available)
    FolderTopic(f"{tmp_path}/topic").publish(
        create_records_df(spark, [f"{LINES[0]},1"] * 222)
    )
    save_model(spark, TWO_CENTERS, f"{tmp_path}/m")
    trigger_args = "--interval '50 milliseconds' --max-records 111"
    stdout = kerbside(
        f"dashboard --topic @topic --model @m --output @live --checkpoint @c {trigger_args}"
    )
    assert re.findall(r"(111|222)\|\n", stdout) == ["111"] * 5 + ["222"] * 5


@pytest.mark.parametrize(
    ("command", "output", "rows"),
    [
        (
            "validate",
            lambda spark, path: enrichment.open_validated_output(path).accepted(spark),
            31,
        ),
        (
            "log-trips --model @m",
            lambda spark, path: enrichment.enriched_log(path).accepted(spark),
            31,
        ),
        ("deduplicate", relays.unique_messages, 30),
        ("divert-late", late_output, 15),
        ("track-latest --model @m", summaries.latest_pickups_table, 4),
        ("track-busiest --model @m", summaries.busiest_cluster_table, 10),
        ("track-sessions", sessions_table, 4),
        ("alert-surges --model @m --table @trips", summaries.surge_alerts_table, 4),
        ("follow-centers --model @m --decay 0.5", live_centers_table, 2),
        (
            "switch-model --model @m --next-model @m --switch-at 2025-03-17",
            scheduled_output,
            31,
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_stream_command_writes_output(spark, kerbside, tmp_path, command, output, rows):
    messages = [f"{line},1" for line in (*LINES, LINES[0], "broken")]
    FolderTopic(f"{tmp_path}/topic").publish(create_records_df(spark, messages))
    save_model(spark, TWO_CENTERS, f"{tmp_path}/m")
    kerbside("create-table --table @trips")
    kerbside(f"{command} --topic @topic --output @out --checkpoint @checkpoint")
    result = output(spark, f"{tmp_path}/out")
    assert (result if isinstance(result, DataFrame) else result.read()).count() == rows


def test_model_commands_show_refine_and_retrain_saved_model(spark, kerbside, tmp_path):
    save_model(spark, TWO_CENTERS, f"{tmp_path}/model")
    assert "|  1|41.0|-74.0|" in kerbside("centers --model @model")
    kerbside("refine --files @inbox --model @model --iterations 1")
    refined = load_model(spark, f"{tmp_path}/model")
    assert refined.cids == TWO_CENTERS.cids and refined != TWO_CENTERS
    kerbside("retrain --files @inbox --model @model --held-out-from 2025-03-11 --k 3")
    assert len(load_model(spark, f"{tmp_path}/model")) == 3
    assert "kept_pickups" in kerbside("refit --files @inbox --model @model --k 4")
    assert load_model(spark, f"{tmp_path}/model").cids == [0, 1, 2, 3]
    kerbside("train-mllib --files @inbox --model @model --k 3")
    assert len(load_model(spark, f"{tmp_path}/model")) == 3
    assert len(KMeansModel.load(f"{tmp_path}/model").clusterCenters()) == 3


def test_compaction_rewrites_dump_into_table_directory(
    spark, kerbside, small_folder, tmp_path
):
    dump = f"{small_folder}/stored_trips.parquet"
    kerbside(f"create-table --table @trips --dump {dump}")
    kerbside("compact --table @trips")
    trips = load_trips(spark, f"{tmp_path}/trips")
    assert trips.count() == load_trips(spark, dump).count()
    assert all(str(tmp_path) in file for file in trips.inputFiles())


def test_run_all_executes_every_stage(spark, kerbside, tmp_path):
    assert "Stored trips per centre" in kerbside(
        "run-all --files @inbox --output @run --k 2"
    )
    assert load_trips(spark, f"{tmp_path}/run/trips").count() == 30


def test_query_command_lists_and_runs_builtin_queries(kerbside, small_folder):
    listing = kerbside("query")
    assert (
        "distinct_bases: The dispatching bases" in listing
        and "read_json_export" not in listing
    )
    assert "Z004170" in kerbside(
        f"query --name distinct_bases --data {small_folder} --rows 999"
    )
    with pytest.raises(SystemExit, match="--data"):
        kerbside("query --name distinct_bases")


def test_missing_required_option_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["enrich", "--topic", "pickups"])
    assert "--model" in capsys.readouterr().err
