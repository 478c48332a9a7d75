"""Tests for reading, restoring and exporting pickup files. The malformed lines are synthetic."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from kerbside.operators.assign import label
from kerbside.operators.lines import parse_lines
from kerbside.schemas import PICKUP_SCHEMA, PICKUP_LINE_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.json_export import export_json
from kerbside.sources.pickup_files import PickupFiles, restore_files
from kerbside.streaming.file_ingest import open_ingest_output, start_file_ingest
from kerbside.streaming.runs import StreamRunConfig, finish
from kerbside.workspace import create_local_df
from tests.support import NOON, TWO_CENTERS, collect_row_counts


def test_malformed_fields_are_nulled_independently(spark, tmp_path):
    lines = [
        "﻿WHEN,Y,X",
        '2025-03-17 12:00:00, 40.5 ,"-74","Z1, ""B"""',
        "",
        "   ",
        "dt,lat,lon,base",
        "2025-02-30 12:00:00,999,NaN, Z1,extra",
        "2025-03-17 12:00:00",
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "b.csv").write_text("dt,lat,lon,base\n")
    assert collect_row_counts(PickupFiles(str(tmp_path)).pickups(spark)) == Counter(
        [
            (NOON, 40.5, -74.0, 'Z1, "B"'),
            (None, None, None, "base"),
            (None, 999.0, None, " Z1"),
            (NOON, None, None, None),
        ]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": ["head", "", *map(str, range(3000)), "", "head"],
        "short.csv": ["head", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    rows = PickupFiles(str(tmp_path)).lines(session).collect()
    assert sorted((row.file_name.rpartition("/")[2], *row[1:]) for row in rows) == [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def test_files_restored_in_chunks_match_archived_lines(spark, awkward_folder, tmp_path):
    lines = Dataset(spark, awkward_folder).lines()
    columns = ["file_name", *PICKUP_SCHEMA.names]
    files = restore_files(lines, f"{tmp_path}/inbox", piece_lines=25)
    assert collect_row_counts(files.read(spark).select(columns)) == collect_row_counts(
        parse_lines(lines).select(columns)
    )
    assert (
        max(path.read_bytes().count(b"\n") for path in tmp_path.rglob("part-*")) == 26
    )


def test_ingestion_preserves_long_file_names(spark, tmp_path):
    names = ["車" * 99 + "a", "車" * 99 + "b", "short"]
    lines = create_local_df(
        spark, [(name, 2, "x") for name in names], PICKUP_LINE_SCHEMA
    )
    files = restore_files(lines, f"{tmp_path}/inbox")
    run_config = StreamRunConfig(f"{tmp_path}/checkpoint")
    finish(start_file_ingest(spark, files, TWO_CENTERS, f"{tmp_path}/out", run_config))
    for df in (
        files.read(spark),
        open_ingest_output(f"{tmp_path}/out").quarantined(spark),
    ):
        assert sorted(row.file_name for row in df.collect()) == sorted(names)


@pytest.mark.parametrize("single_file", [False, True])
def test_json_export_is_sorted_by_timestamp_across_part_files(
    spark, awkward_folder, tmp_path, single_file
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    dataset = Dataset(session, awkward_folder)
    labelled = label(dataset.pickups(), dataset.model())
    export_json(labelled, f"{tmp_path}/json", single_file)

    files = sorted((tmp_path / "json").glob("part-*"))
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    timestamps = [record["dt"] or "" for record in records]
    assert (len(files) == 1) == single_file
    assert (
        timestamps == sorted(timestamps)
        and timestamps[0] == ""
        and len(timestamps) == labelled.count()
    )
    assert all(
        list(record) == ["dt", "lat", "lon", "base", "cid"] for record in records
    )


def test_json_export_fails_if_output_path_exists(spark, awkward_folder, tmp_path):
    dataset = Dataset(spark, awkward_folder)
    with pytest.raises(AnalysisException, match="already exists"):
        export_json(label(dataset.pickups(), dataset.model()), str(tmp_path))
