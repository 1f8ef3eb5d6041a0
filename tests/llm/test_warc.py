"""Tests for WARC round trips and record recovery from synthetically corrupted archives."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.made_up import random_text, table
from watchloom.llm import queries, warc, warc_format
from watchloom.llm.inputs import PAGES


def record(page_id, payload, zipped):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    uncompressed = warc_format.html_record(headers, payload, with_payload=True)
    return warc_format.compress_record(uncompressed, 6) if zipped else uncompressed


def recover_records(archive, max_record_bytes=1 << 30):
    entries = list(
        warc_format.recover_entries(pa.BufferReader(archive), max_record_bytes)
    )
    boundaries = list(accumulate((entry.length for entry in entries), initial=0))
    assert [*(entry.offset for entry in entries), len(archive)] == boundaries
    return entries


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("zipped", [True, False])
def test_recovers_all_intact_records(zipped):
    rng = random.Random(11)
    fake_headers = b"WARC/1.1\r\nContent-Length: 5\r\n\r\n \x1f\x8b\x08"
    for _ in range(100):
        payloads = [
            random_text(rng, rng.choice([1, 50, 4000])).encode() + fake_headers
            for _ in range(8)
        ]
        records = [record(i, payload, zipped) for i, payload in enumerate(payloads)]
        corrupt_indices = rng.sample(range(8), 3)
        for i in corrupt_indices:
            data = records[i]
            pos = rng.randrange(1, len(records[i]))
            corruptions = [
                data[:pos],
                data[pos:],
                data[:pos] + rng.randbytes(9) + data[pos:],
                data[:pos] + b"?" + data[pos + 1 :],
            ]
            records[i] = rng.choice(corruptions)
        recovered = [
            entry.payload
            for entry in recover_records(b"".join(records))
            if not entry.fault
        ]
        assert {
            payload for i, payload in enumerate(payloads) if i not in corrupt_indices
        } <= set(recovered)
        assert set(recovered) <= set(payloads)


@pytest.mark.parametrize(
    ("gap", "fault"),
    [
        (b"junk" * 5000, "no_version_line"),
        (record(0, b"text", False).replace(b"text\r", b"test\r"), "bad_block_digest"),
        (
            record(0, b"text", False)
            .replace(b"text\r", b"test\r")
            .replace(b"Block", b"Other"),
            "bad_payload_digest",
        ),
        (record(0, b"text", False).replace(b"text\r", b"tex\r"), "bad_length"),
        (record(0, b"text", False).replace(b"WARC-Date:", b"WARC-Date"), "bad_header"),
        (record(0, b"text", False)[:45], "bad_header"),
        (record(0, b"text", True)[:-8] + bytes(8), "bad_gzip"),
        (record(0, bytes(5000), True), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_length_and_fault_of_corrupt_range(gap, fault):
    before = record(1, b"one", True)
    after = record(2, b"two", False)
    entries = recover_records(before + gap + after + before[:30], max_record_bytes=4000)
    assert [(entry.length, entry.fault) for entry in entries] == [
        (len(before), None),
        (len(gap), fault),
        (len(after), None),
        (30, "truncated"),
    ]


def test_reads_multi_record_gzip_member_without_parsing_nested_archive():
    inner = record(1, b"one", False)
    member = pa.BufferReader(gzip.compress(record(2, inner, False) + inner))
    assert [
        entry.payload for entry in warc_format.recover_entries(member, 1 << 20)
    ] == [inner, b"one"]


@pytest.mark.parametrize("count", [5, 300])
def test_size_limit_applies_per_record_within_gzip_member(count):
    payloads = [random.Random(seed).randbytes(30_000) for seed in range(count)]
    member = gzip.compress(
        b"".join(record(i, payload, False) for i, payload in enumerate(payloads)), 1
    )
    *member_entries, last_entry = warc_format.recover_entries(
        pa.BufferReader(member + record(count, b"last", True)), 40_000
    )
    assert [entry.payload for entry in (*member_entries, last_entry)] == [
        *payloads,
        b"last",
    ]
    assert {(entry.offset, entry.length) for entry in member_entries} == {
        (0, len(member))
    }


def test_recovers_valid_records_from_gzip_member_with_invalid_records():
    first = record(1, b"one", False)
    second = record(2, b"two", False)
    oversized = record(3, bytes(50_000), False)
    member = gzip.compress(
        b"junk"
        + first
        + first.replace(b"one", b"eno")
        + second
        + oversized
        + first
        + second[:-3]
    )
    actual = [
        entry.fault or entry.payload
        for entry in warc_format.recover_entries(pa.BufferReader(member), 4000)
    ]
    assert actual == [
        "no_version_line",
        b"one",
        "bad_block_digest",
        b"two",
        "too_large",
        b"one",
        "truncated",
    ]


@pytest.mark.parametrize("gzip_level", [1, None])
def test_edge_case_pages_round_trip(spark, tmp_path, gzip_level, no_broadcasts):
    long_html = "é" * 3_000_000
    pages = [
        (1, "u\r\nWARC-Type: x", "same"),
        (3, None, "same"),
        (3, "", "same"),
        (None, "u", "same"),
        (-2, "ü", long_html),
    ]
    pages += [(4, "u", None), (5, "u", ""), (6, "u", "\r\n\r\n")]
    archives_df = warc.write_archives(
        table(spark, pages, PAGES.schema), str(tmp_path / "new folder"), 0, gzip_level
    )
    records_df = warc.read_archives(archives_df)
    id_cols = warc.parse_page_id("record_id"), warc.parse_page_id("refers_to")
    assert rows(
        records_df.select(
            *id_cols, "record_type", "payload_bytes", "payload_digest", "payload"
        )
    ) == [
        (None, 3, "revisit", 4, sha1(b"same"), None),
        (-2, None, "response", 6_000_000, sha1(long_html.encode()), long_html.encode()),
        (1, 3, "revisit", 4, sha1(b"same"), None),
        *[(3, None, "response", 4, sha1(b"same"), b"same")] * 2,
        (4, 5, "revisit", 0, sha1(b""), None),
        (5, None, "response", 0, sha1(b""), b""),
        (6, None, "response", 4, sha1(b"\r\n\r\n"), b"\r\n\r\n"),
    ]


def test_writer_skips_small_payload_dedup_and_rejects_existing_directory(
    spark, tmp_path
):
    pages_df = table(spark, [(1, "u", "ab"), (2, "u", "ab")], PAGES.schema)
    output_dir = str(tmp_path / "archives")
    assert (
        rows(
            warc.read_archives(warc.write_archives(pages_df, output_dir, 3)),
            "record_type",
        )
        == [("response",)] * 2
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_dir)
    assert warc.read_archives(
        warc.write_archives(pages_df.limit(0), f"{output_dir}-empty")
    ).isEmpty()


def test_read_archives_reports_corrupt_ranges(spark, tmp_path):
    (tmp_path / "damaged").write_bytes(b"junk" + record(1, b"one", True))
    (tmp_path / "empty").touch()
    paths = [(str(tmp_path / name),) for name in ("damaged", "damaged", "empty")] + [
        (None,)
    ]
    records_df = warc.read_archives(table(spark, paths, "archive string"))
    assert rows(records_df, "offset", "fault", "payload") == [
        (0, "no_version_line", None),
        (4, None, b"one"),
    ]


def make_corrupt_archive(seed):
    """Build an archive mixing valid records, truncated records, random bytes and nested archives."""
    rng = random.Random(seed)

    def make_chunk(page_id):
        valid = record(page_id, random_text(rng, 20).encode(), rng.random() < 0.5)
        nested = record(page_id, valid * rng.randint(1, 6), False)
        return rng.choice(
            [
                valid,
                valid[:-9],
                nested,
                nested,
                nested[:-9],
                rng.randbytes(rng.choice([5, 2000])),
            ]
        )

    return b"".join(map(make_chunk, range(8)))


def test_split_at_any_offset_matches_full_read():
    archive = (
        record(1, record(2, b"two", True), False)
        + b"junk"
        + record(3, b"three", True)
        + b"WARC/1.1\r\n"
    )
    reader = pa.BufferReader(archive)
    expected = recover_records(archive)
    for offset in range(1, len(archive)):
        _, covered = warc_format.find_record_bounds(reader, 1 << 20, 0, offset)
        first_split = warc_format.recover_entries(reader, 1 << 20, stop=offset)
        assert [
            *first_split,
            *warc_format.recover_entries(reader, 1 << 20, offset, covered=covered),
        ] == expected


@pytest.mark.parametrize("stretch_bytes", [700, 3000])
def test_parallel_split_read_matches_sequential_read(spark, tmp_path, stretch_bytes):
    archives = {
        tmp_path / f"archive-{seed}": make_corrupt_archive(seed) for seed in range(4)
    }
    for path, archive in archives.items():
        path.write_bytes(archive)
    paths_df = table(spark, [(str(path),) for path in archives], "archive string")
    records_df = warc.read_archives(paths_df, stretch_bytes=stretch_bytes)
    assert rows(records_df) == [
        (str(path), *entry)
        for path, archive in archives.items()
        for entry in recover_records(archive)
    ]
    assert records_df.select(F.spark_partition_id()).distinct().count() > 2 * len(
        archives
    )


def test_sample_pages_round_trip(spark, sample_dir):
    payloads = {
        row.page_id: row.html.encode()
        for row in PAGES.read(spark, sample_dir).collect()
    }
    actual = rows(
        queries.warc_round_trip(spark, sample_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == sorted(
        (page_id, len(payload), sha1(payload)) for page_id, payload in payloads.items()
    )
