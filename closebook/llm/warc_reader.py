"""A splittable reader for web archives (WARC, ISO 28500) with one gzip member per record.

Each task reads a byte range of a file without an index. It scans the range for the gzip magic bytes
and validates each candidate by decompressing it and parsing the record header. From the first valid
member onward, it reads every record that starts in the range, even if the record ends beyond it.

A nested archive can be stored uncompressed inside a member, so its records can be false positives.
Deflate stored blocks hold at most 65,535 bytes, so a candidate is accepted only if it starts a run
of consecutive members that is longer than that or reaches the end of the file.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closebook.llm.files import split_into_byte_ranges, open_file

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 2**18
_INFLATE_BYTES = 2**13
_BATCH_BYTES = 2**23

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.string(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing complete records."""


def read_warc(
    spark: SparkSession, location: str, range_bytes: int = 2**25
) -> DataFrame:
    """Return one row per record in the archives at ``location``, regardless of ``range_bytes``.

    Each row has the ``path``, the gzip member's ``offset``, the WARC ``headers`` keyed by lowercase
    name, and the ``payload``. Records containing an HTTP message also have ``http_status`` (its
    start line) and ``http_headers``, and their payload is the raw message body. Repeated header
    values are joined with commas. Empty files produce no rows; a corrupt member raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            with open_file(byte_range["path"]) as file:
                for offset, record in _RangeReader(file, **byte_range).records():
                    rows.append({"path": byte_range["path"], "offset": offset} | record)
                    buffered_bytes += len(record["payload"]) + 2**10
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    schema = """path string, offset bigint, headers map<string, string>, http_status string,
        http_headers map<string, string>, payload binary"""
    return split_into_byte_ranges(spark, location, range_bytes).mapInArrow(
        read_partition, schema
    )


class _GzipMember(NamedTuple):
    end: int
    records: list[dict]


class _RangeReader:
    """Reader for one byte range of an archive. Reads past the range to finish its last records."""

    def __init__(
        self, file: pa.NativeFile, path: str, size: int, start: int, stop: int
    ):
        self._file = file
        self._path = path
        self._size = size
        self._start = start
        self._stop = stop
        self._data = bytearray(
            file.read_at(min(stop + len(_GZIP_MAGIC), size) - start, start)
        )

    def records(self) -> Iterator[tuple[int, dict]]:
        """Yield ``(member offset, record)`` for each record whose member starts in the range."""
        offset = self._first_member() if self._start else 0
        if offset is None:
            return
        while offset < self._stop:
            member = self._member(offset)
            yield from ((offset, record) for record in member.records)
            offset = member.end
        # Validate past the range: the next task would treat members just before corrupt data as
        # false positives and silently skip them.
        self._follow(offset)

    def _first_member(self) -> int | None:
        candidate = self._data.find(_GZIP_MAGIC)
        while 0 <= candidate < self._stop - self._start:
            try:
                self._follow(self._start + candidate)
                return self._start + candidate
            except CorruptArchiveError:
                candidate = self._data.find(_GZIP_MAGIC, candidate + 1)
        return None

    def _follow(self, offset: int) -> None:
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self._member(offset).end

    def _member(self, offset: int) -> _GzipMember:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        pos = offset
        try:
            while not decompressor.eof:
                chunk = self._piece(pos)
                pos += len(chunk)
                content += decompressor.decompress(chunk)
                if not chunk or not b"WARC/".startswith(content[:5]):
                    raise ValueError("no whole record")
            return _GzipMember(
                pos - len(decompressor.unused_data), _parse_records(bytes(content))
            )
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"{self._path} is damaged at byte {offset}: {error}"
            ) from None

    def _piece(self, offset: int) -> bytes:
        pos = offset - self._start
        if pos == len(self._data):
            self._data += self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
        return self._data[pos : pos + _INFLATE_BYTES]


def _parse_records(content: bytes) -> list[dict]:
    records, start = [], 0
    while start < len(content):
        block_start = content.index(b"\r\n\r\n", start) + 4
        version, headers = _parse_header(content[start : block_start - 4])
        length = headers.get("content-length", "")
        if not version.startswith("WARC/") or not length.isdigit():
            raise ValueError("no record header")
        block_end = block_start + int(length)
        if not content.startswith(b"\r\n\r\n", block_end):
            raise ValueError("a record of another length than it declares")
        record = {"headers": headers, "payload": content[block_start:block_end]}
        if headers.get("content-type", "").startswith("application/http"):
            raw_header, _, record["payload"] = record["payload"].partition(b"\r\n\r\n")
            record["http_status"], record["http_headers"] = _parse_header(raw_header)
        records.append(record)
        start = block_end + 4
    return records


def _parse_header(raw_header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its start line and named fields."""
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields
