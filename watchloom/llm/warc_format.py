"""Serialize WARC 1.1 records (ISO 28500) and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_HTTP_LENGTH = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})(?![0-9])", re.IGNORECASE
)
_REQUIRED_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 4 << 20
_BUFFER_BYTES = 4 << 20
_STEP_BYTES = 8 << 10

ReadFn = Callable[[int, int], bytes]


class Entry(NamedTuple):
    """A byte range of an archive: a valid record, or a quarantined gap with the ``fault`` found at its start."""

    offset: int
    length: int
    fault: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    url: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


class _CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message is the fault code."""


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def html_record(
    fields: Mapping[str, str | None], payload: bytes, with_payload: bool
) -> bytes:
    """Serialize an HTTP response record. The payload's digest and length are included even if it is omitted."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header + payload if with_payload else http_header
    fields = {
        **fields,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, so that corruption in one record does not affect the others."""
    return zlib.compress(record, level, _GZIP_WBITS)


def recover_entries(
    file: pa.NativeFile,
    max_record_bytes: int,
    start: int = 0,
    stop: int | None = None,
    covered: int = 0,
) -> Iterator[Entry]:
    """Yield the records of a plain or gzipped archive and the gaps between them, together covering every byte.

    After a validation failure, reading resumes at the next gzip member or version line that passes all checks. The
    declared length is never used to skip ahead, since it may itself be corrupt. Records and gaps within a gzip member
    all share that member's offset and length. A member that fails gzip validation is reported as a single gap.

    Args:
        start, stop: yield only the records that begin in this split, each with its preceding gap. A gap at the end
            of the file belongs to the last split.
        covered: end offset of the last valid record in the preceding splits.
    """
    reader = _BufferedReader(file)
    stop = reader.size if stop is None else stop
    offset, gap_start, fault = covered, covered, None
    while offset < stop:
        parse = (
            _read_gzip_member
            if reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            else _read_plain_record
        )
        try:
            entries = parse(reader.read, offset, max_record_bytes)
        except _CorruptRecordError as error:
            fault = fault or str(error)
            offset = reader.next_record_start(max(offset + 1, start), stop)
            continue
        if fault:
            yield Entry(gap_start, offset - gap_start, fault)
        for entry in entries:
            yield entry
        offset += entry.length
        gap_start, fault = offset, None
    if fault and stop == reader.size:
        yield Entry(gap_start, stop - gap_start, fault)


def find_record_bounds(
    file: pa.NativeFile, max_record_bytes: int, start: int, stop: int
) -> tuple[int | None, int | None]:
    """Return the byte range spanned by a split's valid records, assuming no earlier record extends into the split."""
    first = end = None
    for entry in recover_entries(file, max_record_bytes, start, stop, covered=start):
        if not entry.fault:
            first = entry.offset if first is None else first
            end = entry.offset + entry.length
    return first, end


class _BufferedReader:
    """Random-access reader for files of any size, backed by a buffer of a few megabytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.size()

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if end <= offset:
            return b""
        if offset < self._start or end > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                max(end - offset, _BUFFER_BYTES), offset
            )
        return self._buffer[offset - self._start : end - self._start]

    def next_record_start(self, offset: int, stop: int) -> int:
        for start in range(offset, stop, _STEP_BYTES):
            if match := _RECORD_START.search(
                self.read(start, _STEP_BYTES + len(b"WARC/1.1\r\n"))
            ):
                return start + match.start()
        return stop


class _StreamReader:
    """Forward-only reader over byte chunks that buffers only unconsumed data."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._buffer = bytearray()
        self.offset = 0

    def read(self, offset: int, length: int) -> bytes:
        start = offset - self.offset
        while (
            len(self._buffer) < start + length
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._buffer += chunk
        return bytes(memoryview(self._buffer)[start : start + length])

    def skip(self, length: int) -> None:
        del self._buffer[:length]
        self.offset += length

    def skip_to_version_line(self) -> None:
        while lookahead := self.read(self.offset, _STEP_BYTES + len(b"WARC/1.1\r\n")):
            if match := _VERSION_LINE.search(lookahead):
                self.skip(match.start())
                return
            self.skip(min(len(lookahead), _STEP_BYTES))


def _read_gzip_member(read: ReadFn, offset: int, max_bytes: int) -> Iterator[Entry]:
    """Read the records and gaps in a gzip member of any size, assigning each the member's offset and length.

    The length and checksum are known only at the end, so a member too large to buffer is decompressed twice.
    """
    buffered, size, end = [], 0, offset
    for chunk, end in _inflate(read, offset):
        size += len(chunk)
        if size <= _BUFFER_BYTES:
            buffered.append(chunk)
    chunks = (
        buffered
        if size <= _BUFFER_BYTES
        else (chunk for chunk, _ in _inflate(read, offset))
    )
    entries = _parse_decompressed_entries(_StreamReader(chunks), max_bytes)
    # Gaps are never consecutive, so the first two entries show whether the member has any valid record.
    first_entries = list(islice(entries, 2))
    if all(entry.fault for entry in first_entries):
        raise _CorruptRecordError(
            first_entries[0].fault if first_entries else "no_version_line"
        )
    return (
        entry._replace(offset=offset, length=end - offset)
        for entry in chain(first_entries, entries)
    )


def _inflate(read: ReadFn, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed chunks of a gzip member, each with the archive offset reached so far."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := read(offset, _STEP_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _parse_decompressed_entries(
    reader: _StreamReader, max_bytes: int
) -> Iterator[Entry]:
    gap_start, fault = 0, None
    while reader.read(reader.offset, 1):
        try:
            (record,) = _read_plain_record(reader.read, reader.offset, max_bytes)
        except _CorruptRecordError as error:
            fault = fault or str(error)
            reader.skip(1)
            reader.skip_to_version_line()
            continue
        if fault:
            yield Entry(gap_start, reader.offset - gap_start, fault)
        reader.skip(record.length)
        yield record
        gap_start, fault = reader.offset, None
    if fault:
        yield Entry(gap_start, reader.offset - gap_start, fault)


def _read_plain_record(read: ReadFn, offset: int, max_bytes: int) -> list[Entry]:
    """Parse and validate the single uncompressed record at ``offset``."""
    fields, block_start = _parse_header(read, offset)
    if (length := int(fields["content-length"])) > max_bytes:
        raise _CorruptRecordError("too_large")
    if (terminator := read(block_start + length, len(_BLANK_LINE))) != _BLANK_LINE:
        raise _CorruptRecordError(
            "truncated" if len(terminator) < len(_BLANK_LINE) else "bad_length"
        )
    block = read(block_start, length)
    _check_digest(fields.get("warc-block-digest"), block, "bad_block_digest")
    metadata = [
        fields.get(name)
        for name in ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
    ]
    return [
        Entry(
            offset,
            block_start + length + len(_BLANK_LINE) - offset,
            None,
            *metadata,
            *_parse_payload(fields, block),
        )
    ]


def _parse_header(read: ReadFn, offset: int) -> tuple[dict[str, str], int]:
    """Return a record's header fields, keyed by lowercase name, and the offset of its content block."""
    prefix = read(offset, _STEP_BYTES)
    if not _VERSION_LINE.match(prefix):
        raise _CorruptRecordError("no_version_line")
    header, blank_line, _ = (
        prefix if _BLANK_LINE in prefix else read(offset, _MAX_HEADER_BYTES)
    ).partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    # A truncated header runs into the next record's header, which shows up as duplicate required fields.
    required = sorted(
        name.lower() for name, _, _ in lines if name.lower() in _REQUIRED_FIELDS
    )
    well_formed = (
        blank_line
        and all(colon for _, colon, _ in lines)
        and required == sorted(_REQUIRED_FIELDS)
    )
    if not (well_formed and re.fullmatch(r"[0-9]{1,18}", fields["content-length"])):
        raise _CorruptRecordError("bad_header")
    return fields, offset + len(header) + len(_BLANK_LINE)


def _parse_payload(
    fields: Mapping[str, str], block: bytes
) -> tuple[str | None, int | None, bytes | None]:
    """Return a payload's digest, length and bytes. Revisits have only the declared digest and length."""
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    declared_digest = fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_header)
        return (
            declared_digest and declared_digest.removeprefix("sha1:"),
            length_match and int(length_match[1]),
            None,
        )
    computed_digest = digest(payload)
    # With chunked transfer encoding, the declared digest may be that of the decoded payload.
    if (
        declared_digest != f"sha1:{computed_digest}"
        and b"\r\ntransfer-encoding:" not in http_header.lower()
    ):
        _check_digest(declared_digest, payload, "bad_payload_digest")
    return computed_digest, len(payload), payload


def _check_digest(declared_digest: str | None, data: bytes, fault: str) -> None:
    algorithm, _, expected = (declared_digest or "").partition(":")
    if algorithm.lower() in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm.lower(), data).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        ):
            raise _CorruptRecordError(fault)
