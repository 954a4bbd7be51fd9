"""Read a WARC record at a byte offset in an uncompressed or per-record gzipped file."""

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_FIRST_READ_BYTES = 1024
_HEADER_LINES = re.compile(rb"WARC/1\.\d\r\n((?:(?:[\w-]+:|[ \t])[^\r\n]*+\r\n)*+)")


@dataclass(frozen=True)
class WarcRecord:
    """A record's header fields by lowercase name, its block location and the next record's offset."""

    fields: dict[str, str]
    source: pa.NativeFile
    block_start: int
    successor: int

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if present."""
        block = self.source.read_at(
            int(self.fields["content-length"]), self.block_start
        )
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return block.partition(BLANK_LINE)[2] if is_http else block


class WarcArchive:
    """An open WARC file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._compressed = source.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return the candidate record offsets in a byte range by scanning for magic bytes."""
        magic = GZIP_MAGIC if self._compressed else WARC_MAGIC
        content = self._source.read_at(end - start + len(magic) - 1, start)
        return [
            start + match.start() for match in re.finditer(re.escape(magic), content)
        ]

    def record_at(self, offset: int) -> WarcRecord | None:
        """Return the record at `offset`, or None if no well-formed record starts there."""
        if not self._compressed:
            return _parse_record(self._source, offset)
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        position = offset
        while not decompressor.eof and position < self._source.size():
            chunk = self._source.read_at(
                max(position - offset, 8 * _FIRST_READ_BYTES), position
            )
            position += len(chunk)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
        record = (
            _parse_record(pa.BufferReader(b"".join(parts)), 0)
            if decompressor.eof
            else None
        )
        next_offset = position - len(decompressor.unused_data)
        return record and WarcRecord(
            record.fields, record.source, record.block_start, next_offset
        )


class _PrefetchedFile:
    """A file wrapper that prefetches one byte range, because object stores charge per request."""

    def __init__(self, source: pa.NativeFile, start: int, end: int) -> None:
        self._source, self._start = source, start
        self._content = source.read_at(end - start + _FIRST_READ_BYTES, start)
        self.size = source.size

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        buffer_offset = offset - self._start
        n_bytes = min(n_bytes, self.size() - offset)
        if buffer_offset >= 0 and buffer_offset + n_bytes <= len(self._content):
            return self._content[buffer_offset : buffer_offset + n_bytes]
        return self._source.read_at(n_bytes, offset)


@contextmanager
def open_archive(uri: str, start: int, end: int) -> Iterator[WarcArchive]:
    """Open a WARC file by the URI Spark reports for it, prefetching the given byte range."""
    normalized_uri = quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@[]")
    file_system, path = FileSystem.from_uri(normalized_uri)
    with file_system.open_input_file(path) as source:
        yield WarcArchive(_PrefetchedFile(source, start, end))


def _parse_record(source: pa.NativeFile, offset: int) -> WarcRecord | None:
    header_match = _read_header_lines(source, offset)
    if header_match is None:
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_start = offset + header_match.end() + 2
    next_offset = block_start + int(fields["content-length"]) + len(BLANK_LINE)
    if next_offset > source.size():
        return None
    is_terminated = (
        source.read_at(len(BLANK_LINE), next_offset - len(BLANK_LINE)) == BLANK_LINE
    )
    return (
        WarcRecord(fields, source, block_start, next_offset) if is_terminated else None
    )


def _read_header_lines(source: pa.NativeFile, offset: int) -> re.Match | None:
    """Match the header up to its closing blank line. Return None if it is malformed or truncated."""
    n_bytes = _FIRST_READ_BYTES
    while header_match := _HEADER_LINES.match(
        buffer := source.read_at(n_bytes, offset)
    ):
        if buffer.startswith(b"\r\n", header_match.end()):
            return header_match
        if len(buffer) < n_bytes or buffer.find(b"\n", header_match.end()) >= 0:
            break
        n_bytes *= 4
    return None
