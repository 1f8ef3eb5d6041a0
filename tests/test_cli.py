"""End-to-end CLI tests, including a sequential run of the daily jobs against one warehouse."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from watchloom import cli
from watchloom.sources.inputs import EVENT_LOG
from watchloom.storage.tables import Table

MODEL_OPTION = "--model watchloom.embeddings.model:hashed_model"

# Maps each command to one of the tables it populates.
DAILY_COMMANDS = {
    "replay --first 2024-06-29 --last 2024-06-29": "video_quality",
    "features --rebuild": "video_quality",
    "nightly --as-of 2024-07-01T02:00+02:00": "local_popular_l90d",
    "exact-metrics": "exact_user_metrics",
    "late-counts --since 2024-06-24": "corrected_event_counts",
    "history --first 2024-06-29 --last 2024-06-30": "popularity_history",
    f"embed {MODEL_OPTION} --cap 8 --drain": "video_index",
    "content": "video_cells",
    "fit-feed --as-of 2024-06-24": "feed_weights",
    "scan-store": "scanned_objects",
    "serving --as-of 2024-07-01": "feeds",
    "stream region_leaders": "region_leaders",
    f"stream embedding {MODEL_OPTION}": "video_embeddings",
}


def test_daily_jobs_populate_output_tables(warehouse, awkward_dir):
    for command, table_name in DAILY_COMMANDS.items():
        cli.main(
            [*command.split(), "--data", awkward_dir, "--warehouse", warehouse.path]
        )
        assert not Table(warehouse, table_name).read().isEmpty(), command


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "global_stats_init",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_list_files_and_nightly_accept_export_directories(
    warehouse, empty_dir, tmp_path, capsys
):
    export_dir = tmp_path / "exports" / "users_20240630"
    export_dir.mkdir(parents=True)
    pq.write_table(pa.table({"user_id": ["a"]}), export_dir / "rows.parquet")
    cli.main(["list-files", "--data", str(export_dir.parent)])
    assert "rows.parquet|users_20240630" in capsys.readouterr().out
    cli.main(
        [
            "nightly",
            "--data",
            empty_dir,
            "--warehouse",
            warehouse.path,
            "--exports",
            str(export_dir.parent),
        ]
    )
    assert rows(Table(warehouse, "user_facts").read(), "user_id") == [("a",)]


def test_file_events_partitions_by_day(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "file-events",
            "--data",
            str(tmp_path),
            "--delivery",
            EVENT_LOG.path(awkward_dir),
        ]
    )
    assert (tmp_path / "event_log.parquet" / "event_day=2024-06-01").is_dir()
    assert (
        EVENT_LOG.read(spark, str(tmp_path)).count()
        == EVENT_LOG.read(spark, awkward_dir).count()
    )


def test_embedding_stream_requires_model_option(warehouse, awkward_dir):
    with pytest.raises(SystemExit, match="--model"):
        cli.main(
            [
                "stream",
                "embedding",
                "--data",
                awkward_dir,
                "--warehouse",
                warehouse.path,
            ]
        )
