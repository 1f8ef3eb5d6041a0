"""Write web pages to WARC archives and read them back, including partially corrupt archives.

Each task streams one archive, or one split of a large one, so it buffers a few records rather than a whole file.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchloom.llm import warc_format
from watchloom.llm.frames import CHUNK_BYTES, annotate, iter_chunks, run_checkpointed
from watchloom.operators.joins import lookup
from watchloom.session import shuffle_partitions
from watchloom.storage.files import Location, resolve_task_filesystem
from watchloom.storage.scratch import materialize, materialize_with_metrics

MAX_RECORD_BYTES = 512 << 20
# Archives are typically rolled over at about 1 GB. Leaving those unsplit avoids reading them twice.
SPLIT_BYTES = 1536 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_SCHEMA = """
    archive string, offset bigint, length bigint, fault string, record_type string, record_id string,
    refers_to string, url string, payload_digest string, payload_bytes bigint, payload binary
"""
# Approximate in-memory size of an entry, excluding its payload.
_ENTRY_BYTES = 512


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_from_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, with one archive per task.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Shorter payloads are always responses. Each archive is renamed into
    place only when complete, and a retried task overwrites its own output.

    Null html becomes an empty payload, and a null url is omitted. Null ids sort lowest. Rows tied for the largest id
    of their payload are all responses. Empty input produces no archives. Other columns are ignored.

    Args:
        gzip_level: compression level for each record; None for uncompressed archives.

    Returns:
        The ``archive`` paths with their ``n_records``.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} already exists")
    target.make_folder()
    prefix = target.uri
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(date, **page)
            for chunk in iter_chunks(batches)
            for page in chunk.to_pylist()
        )
        if gzip_level is not None:
            records = (
                warc_format.compress_record(record, gzip_level) for record in records
            )
        if first := next(records, None):
            archive = f"{prefix}/pages-{TaskContext.get().partitionId():06d}{suffix}"
            yield pa.record_batch(
                {
                    "archive": [archive],
                    "n_records": [_write_file(archive, chain([first], records))],
                }
            )

    return run_checkpointed(
        pages.sparkSession,
        lambda: _with_original_ids(pages, revisit_from_bytes).mapInArrow(
            write_partition, "archive string, n_records bigint"
        ),
    )


def read_archives(
    archives: DataFrame,
    max_record_bytes: int = MAX_RECORD_BYTES,
    stretch_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Recover all valid records from the files listed in the ``archive`` column.

    Validates gzip framing and checksum, version line, header syntax, required fields, length and digest. Bytes
    outside any valid record are reported as quarantined gaps, so an archive's rows cover the whole file. Null paths
    are skipped, duplicate paths are read once, and empty files produce no rows.

    Args:
        max_record_bytes: longer records are quarantined as ``too_large``. A gzip member may decompress to any size.
        stretch_bytes: size of the split that each task reads. Does not affect the output rows.

    Returns:
        ``archive``, ``offset`` and ``length``. Gaps have the ``fault`` found at their start. Records instead have
        ``record_type``, ``record_id``, ``refers_to``, ``url``, ``payload_digest``, ``payload_bytes`` and ``payload``.
        Revisits have the digest and length of the original payload, and a null ``payload``.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_archive(archive := split.pop("archive")) as file:
                for entries in _batch_entries(
                    warc_format.recover_entries(file, max_record_bytes, **split)
                ):
                    columns = [[archive] * len(entries), *zip(*entries, strict=True)]
                    yield pa.record_batch(columns, schema=arrow_schema)

    return _align_splits(
        _plan_splits(archives, stretch_bytes), max_record_bytes
    ).mapInArrow(read_partition, schema)


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``; null for any other record id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def _plan_splits(archives: DataFrame, stretch_bytes: int) -> DataFrame:
    """Return each ``archive`` with its ``size``, split into ``start``/``stop`` ranges that ignore record boundaries."""
    if stretch_bytes < 1:
        raise ValueError("a stretch needs at least one byte")

    def get_size(archive: str) -> int:
        with _open_archive(archive) as file:
            return file.size()

    paths = (
        archives.select("archive")
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(archives.sparkSession))
    )
    sizes = annotate(
        paths,
        ["archive"],
        lambda chunk: [list(map(get_size, chunk.to_pylist()))],
        "size bigint",
        ["archive"],
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(stretch_bytes).cast("bigint"))
    )
    splits = sizes.where("size > 0").withColumn("start", starts)
    return splits.withColumn("stop", F.least(F.col("start") + stretch_bytes, "size"))


def _align_splits(splits: DataFrame, max_record_bytes: int) -> DataFrame:
    """Add ``covered``, the end offset of the records in preceding splits, and repartition to one task per split.

    All splits except an archive's last are scanned in parallel, assuming no earlier record extends into them. That
    gives wrong bounds only when a split starts inside a payload with nested records. Those splits are rescanned from
    the end of the enclosing record.
    """

    def find_bounds(
        archive: str, start: int, stop: int
    ) -> tuple[int | None, int | None]:
        with _open_archive(archive) as file:
            return warc_format.find_record_bounds(file, max_record_bytes, start, stop)

    def scan_splits(*columns: pa.Array) -> list[tuple]:
        return list(
            zip(
                *map(find_bounds, *(column.to_pylist() for column in columns)),
                strict=True,
            )
        )

    preceding_splits = (
        Window.partitionBy("archive")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resume_offset = F.greatest("start", "covered")
    has_next_split = F.col("stop") < F.col("size")
    needs_rescan = (resume_offset < F.col("traced_from")) | F.coalesce(
        F.col("first") < resume_offset, F.lit(False)
    )
    null_bounds = dict.fromkeys(("first", "end", "covered"), F.lit(None).cast("bigint"))
    splits = splits.withColumns(
        {**null_bounds, "traced_from": F.col("start"), "pending": has_next_split}
    )
    while True:
        splits, metrics = materialize_with_metrics(
            splits, total=F.count("*"), pending=F.count_if("pending")
        )
        if not metrics["pending"]:
            aligned = splits.select(
                "archive", "start", "stop", F.zeroifnull("covered").alias("covered")
            )
            return aligned.repartitionByRange(
                max(metrics["total"], 1), "archive", "start"
            )
        pending = splits.where("pending").repartitionByRange(
            metrics["pending"], "archive", "start"
        )
        scanned = annotate(
            pending,
            ["archive", "traced_from", "stop"],
            scan_splits,
            "first long, end long",
            pending.columns,
        )
        splits = (
            scanned.unionByName(splits.where("NOT pending"))
            .withColumn("covered", F.max("end").over(preceding_splits))
            .withColumn("pending", has_next_split & needs_rescan)
            .withColumn(
                "traced_from",
                F.when(F.col("pending"), resume_offset).otherwise(F.col("traced_from")),
            )
        )


def _open_archive(archive: str) -> pa.NativeFile:
    filesystem, path = resolve_task_filesystem(archive)
    return filesystem.open_input_file(path)


def _with_original_ids(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Add the id of the ``original`` page that each page duplicates, if any. Groups digests rather than payloads."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        payload.alias("payload"),
        "page_id",
        "url",
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    groups = pages.where(F.length("payload") >= revisit_from_bytes).groupBy("content")
    duplicates = groups.agg(
        F.max("page_id").alias("largest"), F.count("*").alias("copies")
    ).where("copies > 1")
    original_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest")
    )
    joined = lookup(pages, materialize(duplicates.drop("copies")), "content")
    return joined.select("payload", "page_id", "url", original_id.alias("original"))


def _build_record(
    date: str,
    payload: bytes,
    page_id: int | None,
    url: str | None,
    original: int | None,
) -> bytes:
    is_response = original is None
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": (
            f"<{uuid4().urn}>" if page_id is None else f"<urn:page:{page_id}>"
        ),
        "WARC-Date": date,
        # Percent-encode the url so that a line break cannot terminate the header field.
        "WARC-Target-URI": url and quote(url, safe=punctuation),
        "WARC-Refers-To": None if is_response else f"<urn:page:{original}>",
        "WARC-Profile": None if is_response else _REVISIT_PROFILE,
    }
    return warc_format.html_record(fields, payload, is_response)


def _write_file(uri: str, records: Iterable[bytes]) -> int:
    filesystem, path = resolve_task_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for record in records:
            stream.write(record)
            count += 1
    filesystem.move(temp_path, path)
    return count


def _batch_entries(
    entries: Iterable[warc_format.Entry],
) -> Iterator[list[warc_format.Entry]]:
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += _ENTRY_BYTES + len(entry.payload or b"")
        if batch_bytes >= CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
