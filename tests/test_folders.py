"""Tests for listing and reading directory-based inputs."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import rows
from tests.made_up import june
from watchloom.audits import exports
from watchloom.sources import folders


def test_exports_parse_date_from_directory_name_and_allow_missing_columns(
    spark, tmp_path
):
    records_by_dir = {
        "users_20240430": [{"user_id": "a", "last_updated_date": "20240431"}] * 2,
        "users_20240501": [
            {
                "user_id": "a",
                "last_updated_date": "20240501",
                "predictions": {"churn_score_7d": 0.5},
            }
        ],
        "guest_users_20240501": [{"user_id": "guest"}],
    }
    for name, records in records_by_dir.items():
        (tmp_path / name).mkdir()
        pq.write_table(pa.Table.from_pylist(records), tmp_path / name / "rows.parquet")
    audit_df = exports.daily_check(folders.read_user_exports(spark, str(tmp_path)))
    assert rows(audit_df) == [
        (date(2024, 4, 30), 2, 1, 0, 0, 2),
        (date(2024, 5, 1), 1, 1, 0, 1, 0),
    ]


def test_list_files_recurses_and_skips_hidden_paths(spark, tmp_path):
    root = tmp_path / "the store"
    for name, size in {
        "top.mp4": 1,
        "a/é b.mp4": 0,
        "a/b/c.png": 3,
        "a/.c.crc": 4,
        "_SUCCESS": 0,
        "_tmp/x": 5,
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(bytes(size))
    actual = rows(
        folders.list_files(spark, str(root)), "folder", "file_name", "size_bytes"
    )
    assert actual == [
        ("a", "é b.mp4", 0),
        ("b", "c.png", 3),
        ("the store", "top.mp4", 1),
    ]


def test_flat_directory_is_listed_in_batches(spark, tmp_path):
    for size in range(25):
        (tmp_path / f"{size}.mp4").write_bytes(bytes(size))
    assert rows(
        folders.list_files(spark, str(tmp_path), batch_entries=4), "size_bytes"
    ) == [(n,) for n in range(25)]


def test_list_objects_handles_valid_missing_and_malformed_sidecars(spark, tmp_path):
    sidecar = '{"uri": "store://a", "updated_at": "2024-06-01T00:00:00.000007", "metadata": [{"name": ""}]}'
    for name, content in {
        "a": "",
        "a.record.json": sidecar,
        "b": "1",
        "c": "22",
        "c.record.json": "{",
    }.items():
        (tmp_path / name).write_text(content)
    assert rows(
        folders.list_objects(spark, str(tmp_path)),
        "stored_bytes",
        "uri",
        "updated_at",
        "metadata",
    ) == [
        (0, "store://a", june(1, microsecond=7), [("", None)]),
        (1, None, None, None),
        (2, None, None, None),
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        rows(folders.list_files(spark, str(tmp_path)))
        == rows(folders.read_user_exports(spark, str(tmp_path)))
        == []
    )
