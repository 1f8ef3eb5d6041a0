"""Tests for atomic table commits, snapshot isolation and write locking."""

import os
import random
import time
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import get_physical_plan, rows, traffic
from tests.made_up import june
from watchloom.operators.merge import MergeKey, sum_assignments, merge
from watchloom.session import run_concurrently
from watchloom.storage import tables
from watchloom.storage.files import Location
from watchloom.storage.scratch import materialize, scratch_scope
from watchloom.storage.tables import AppendTable, DailyTable, KeyedTable, Table
from watchloom.storage.warehouse import ConcurrentRunError


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    Table(warehouse, "t").replace(spark.range(3))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        Table(warehouse, "t").replace(failing_df)
    assert rows(Table(warehouse, "t").read()) == [(0,), (1,), (2,)]


def test_reader_keeps_snapshot_after_overwrite(spark, warehouse):
    table = Table(warehouse, "t")
    table.replace(spark.range(1))
    snapshot = table.read()
    table.replace(snapshot.select(F.col("id") + 1).toDF("id"))
    assert (rows(snapshot), rows(table.read())) == ([(0,)], [(1,)])
    [unused_folder] = table.unused_folders()
    assert unused_folder in snapshot.inputFiles()[0]


def test_stale_writer_fails_with_conflict(spark, warehouse):
    first_writer = Table(warehouse, "t")
    stale_writer = Table(warehouse, "t")
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentRunError):
        stale_writer.replace(spark.range(5))
    assert Table(warehouse, "t").read().count() == 1


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        Table(warehouse, "absent").read()


def test_lock_is_exclusive_until_released(warehouse):
    with warehouse.exclusive("job"), warehouse.exclusive("other job"):
        with pytest.raises(ConcurrentRunError), warehouse.exclusive("job"):
            pass
    with warehouse.exclusive("job"):
        pass


def test_stale_lock_expires_after_lease(warehouse):
    lock_file = warehouse.folder("_locks") / "job" / "dead"
    lock_file.write_text("")
    os.utime(lock_file.path, (0, time.time() - 120))
    with pytest.raises(ConcurrentRunError), warehouse.exclusive("job"):
        pass
    with replace(warehouse, lock_lease=timedelta(minutes=1)).exclusive("job"):
        pass


def test_concurrent_runs_wait_for_lock(spark, warehouse):
    def job():
        with replace(warehouse, lock_wait=timedelta(minutes=1)).exclusive("job"):
            steps.append("in")
            time.sleep(0.2)
            steps.append("out")

    steps = []
    run_concurrently(spark, job, job)
    assert steps == ["in", "out"] * 2


def test_empty_append_does_not_publish_version(spark, warehouse):
    table = AppendTable(warehouse, "t")
    for run_id, num_rows in enumerate((2, 1, 0)):
        table.append(spark.range(num_rows), {"run": run_id})
    assert (rows(table.read()), AppendTable(warehouse, "t").notes) == (
        [(0,), (0,), (1,)],
        {"run": 1},
    )


def test_replace_dates_does_not_rewrite_other_partitions(spark, warehouse):
    day1, day2, day3 = (date(2024, 6, day) for day in (1, 2, 3))
    table = DailyTable(warehouse, "t", "on")
    table.replace(
        spark.createDataFrame([(day1, 1), (day2, 1), (day3, 1)], "on date, n int")
    )
    files_before = set(table.read().inputFiles())
    table.replace_dates(
        spark.createDataFrame([(day1, 2), (day2, 2)], "on date, n int"), [day2, day3]
    )
    assert rows(table.read()) == [(day1, 1), (day2, 2)]
    assert len(files_before & set(table.read().inputFiles())) == 1


def test_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "GATHER_EVERY", 3)
    table = AppendTable(warehouse, "t")
    for i in range(8):
        table.append(spark.range(i, i + 1))
    assert rows(table.read()) == [(i,) for i in range(8)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4


def test_latest_version_lookup_needs_few_existence_checks(warehouse, monkeypatch):
    for version in range(1, 70):
        warehouse.publish_version("t", version, str(version))
        assert warehouse.latest_version("t") == str(version)
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda file: exists_calls.append(file) or original_exists(file),
    )
    monkeypatch.delattr(Location, "_glob")
    assert warehouse.latest_version("t") == "69"
    assert len(exists_calls) <= 14


@pytest.mark.parametrize("nulls_match", [False, True])
def test_upsert_matches_full_table_merge(spark, other_warehouse, nulls_match):
    rng = random.Random(0)
    merge_key = MergeKey(("name", "at"), nulls_match)
    expected = None
    keys = [
        (name, ts)
        for name in ("a", "", None)
        for ts in (june(1), june(2), june(3), None)
    ]
    for step in range(7):
        records = [
            (*key, step + 1, june(step + 1))
            for key in rng.sample(keys, rng.randint(2, 4) if step else 9)
        ]
        batch = spark.createDataFrame(
            records, "name string, at timestamp_ntz, n int, seen timestamp_ntz"
        )
        on_match = sum_assignments("n") if step != 3 else None
        expected = materialize(
            merge(expected, batch, merge_key, on_match) if step else batch
        )
        keyed = KeyedTable(other_warehouse, "k", merge_key, "seen")
        daily = DailyTable(other_warehouse, "d", "at", merge_key)
        for table in (keyed, daily):
            table.upsert(batch, on_match)
            assert rows(table.read()) == rows(expected)
        assert keyed.mark == june(step + 1)


@pytest.mark.parametrize("size", [3, 300_000])
def test_upsert_rejects_duplicate_rows_for_existing_key(spark, warehouse, size):
    table = KeyedTable(warehouse, "t", MergeKey(("id",)))
    table.upsert(spark.range(size))
    table.upsert(spark.range(1))
    for key in (0, 2):
        with pytest.raises(PySparkException, match="several batch rows"):
            table.upsert(spark.createDataFrame([(key,), (key,)], "id bigint"))
    assert table.read().count() == size


def test_upsert_does_not_rewrite_or_shuffle_table(spark, warehouse, no_broadcasts):
    table = KeyedTable(warehouse, "t", MergeKey(("id",), nulls_match=True))
    table.upsert(spark.range(1000).withColumn("n", F.lit(2)))
    files_before = set(table.read().inputFiles())
    with traffic(spark) as metrics:
        table.upsert(spark.range(5).withColumn("n", F.lit(1)), sum_assignments("n"))
    assert metrics["shuffled"] < 100
    assert files_before < set(table.read().inputFiles())
    assert rows(table.read().groupBy("n").count()) == [(2, 995), (3, 5)]
    assert "Exchange" not in get_physical_plan(table.read())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    files = materialize(spark.range(3)).inputFiles()
    assert all(
        (shared_dir or spark.sparkContext.getCheckpointDir()).removeprefix("file:")
        in file
        for file in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(outer_df))
        assert scoped_df.count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_df.inputFiles()
    )
    assert outer_df.count() == 3
