"""Test trip table maintenance jobs for data preservation, idempotency and failure recovery."""

from __future__ import annotations

import pytest

from kerbside.jobs.upkeep import backfill, expire, relabel
from kerbside.operators.lines import parse_lines
from kerbside.plans import table_upkeep
from kerbside.plans.table_upkeep import RETENTION_CUTOFF
from kerbside.schemas import REJECTED_ROW_SCHEMA, TRIP_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.folders import BatchLog
from kerbside.sources.keyed_table import ConcurrentWriteError, KeyedTable
from kerbside.sources.trip_table import load_trips, open_trip_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


@pytest.fixture
def table(spark, data, tmp_path):
    return open_trip_table(spark, f"{tmp_path}/trips").create(data.trips())


def keys(trips_df) -> list[str]:
    return sorted(trips_df.toArrow()["_id"].to_pylist())


def interrupt(*_arguments):
    raise InterruptedError


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"], indirect=True)
def test_backfill_inserts_only_missing_rows(spark, folder):
    inserted_df = table_upkeep.backfill_files_into_table(spark, folder)
    expected = run_sql(folder, table_upkeep.BACKFILLED_TRIPS_WITHOUT_KEYS_SQL)
    assert_same_rows(inserted_df.drop("_id"), expected)
    valid_keys_df = inserted_df.filter("startswith(_id, concat(cid, '_'))")
    assert valid_keys_df.dropDuplicates(["_id"]).count() == len(expected)


def test_backfill_preserves_existing_rows_quarantines_invalid_and_is_idempotent(
    spark, data, table, tmp_path
):
    parsed_df = parse_lines(data.lines())
    quarantine_path = f"{tmp_path}/quarantine"
    inserted_df = backfill(table, parsed_df, data.model(), quarantine_path)
    assert_same_rows(
        load_trips(spark, table.path), data.trips().union(inserted_df).toArrow()
    )
    valid_df = parsed_df.filter("dt IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180")
    quarantined_df = BatchLog(spark, quarantine_path, REJECTED_ROW_SCHEMA).read()
    assert quarantined_df.count() == parsed_df.count() - valid_df.count()
    assert backfill(table, parsed_df, data.model(), quarantine_path).isEmpty()


def test_backfill_assigns_unique_keys_to_duplicate_pickups(spark, data, tmp_path):
    table = open_trip_table(spark, f"{tmp_path}/trips").create()
    parsed_df = parse_lines(data.lines())
    initial_count = backfill(
        table, parsed_df, data.model(), f"{tmp_path}/quarantine"
    ).count()
    backfill(table, parsed_df.union(parsed_df), data.model(), f"{tmp_path}/quarantine")
    assert table.read().count() == 2 * initial_count


def test_relabel_loses_no_rows_and_is_idempotent(data, table, tmp_path):
    collisions_df = relabel(table, data.model(), f"{tmp_path}/aside")
    first_run_df = table.read()
    assert not collisions_df.isEmpty()
    assert keys(first_run_df.union(collisions_df).selectExpr("old_id AS _id")) == keys(
        data.trips()
    )
    assert relabel(table, data.model(), f"{tmp_path}/aside").isEmpty()
    assert_same_rows(
        table.read().select(*TRIP_SCHEMA.names),
        first_run_df.select(*TRIP_SCHEMA.names).toArrow(),
    )


def test_interrupted_relabel_leaves_table_unchanged(
    spark, data, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "replace", interrupt)
    with pytest.raises(InterruptedError):
        relabel(table, data.model(), f"{tmp_path}/aside")
    assert_same_rows(load_trips(spark, table.path), data.trips().toArrow())


def test_relabel_does_not_overwrite_concurrent_upsert(data, table, tmp_path):
    def append_with_concurrent_upsert(log, df):
        table.upsert(data.spark.sql("SELECT 'arrived' AS _id"))
        return original_append(log, df)

    original_append = BatchLog.append
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(BatchLog, "append", append_with_concurrent_upsert)
        relabel(table, data.model(), f"{tmp_path}/aside")
    assert keys(table.read()) == sorted([*keys(data.trips()), "arrived"])


def test_expire_recovers_from_interruption_and_is_idempotent(
    spark, data, table, tmp_path
):
    archive = open_trip_table(spark, f"{tmp_path}/archive")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", interrupt)
        expire(table, archive, RETENTION_CUTOFF)
    assert keys(table.read()) == keys(data.trips())

    expire(table, archive, RETENTION_CUTOFF)
    keys_per_table = keys(archive.read()), keys(table.read())
    assert all(keys_per_table) and sorted(
        keys_per_table[0] + keys_per_table[1]
    ) == keys(data.trips())
    expire(table, archive, RETENTION_CUTOFF)
    assert (keys(archive.read()), keys(table.read())) == keys_per_table


def test_expire_compacts_table_to_single_file_sorted_by_key(spark, table, tmp_path):
    expire(table, open_trip_table(spark, f"{tmp_path}/archive"), RETENTION_CUTOFF)
    assert len(table.read().inputFiles()) == 1
    assert table.read().toArrow()["_id"].to_pylist() == keys(table.read())
