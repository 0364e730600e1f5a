"""Encode WARC records (ISO 28500) as individual gzip members, and read them from a byte range of a file."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 65_535
WINDOW_BYTES = 1 << 20
INFLATE_BYTES = 1 << 14

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_FOLDED_HEADER_PATTERN = re.compile(r"\r\n[ \t]+")


@dataclass(frozen=True)
class ArchiveMember:
    """The byte range from ``offset`` to ``end`` of a file: a record, or corrupt data if ``headers`` is None."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC record or an HTTP message, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a message into its start line, headers keyed by lowercase name, and body."""
    head, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = _FOLDED_HEADER_PATTERN.sub(
        " ", head.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def compress_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record and compress it as a single gzip member."""
    record = (
        format_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )
    return zlib.compress(record, compression_level, _GZIP_WBITS)


class WarcReader:
    """Buffered reader for a file of gzip-compressed WARC records."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.window, self.window_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[ArchiveMember]:
        """Yield the records that start in this byte range, even if they end past it, and any corrupt data after them.

        Splits that cover a file therefore yield each record and each corrupt range exactly once.
        """
        return self._walk(self._first_record(start, end) if start else 0, end)

    def _walk(self, offset: int, end: int) -> Iterator[ArchiveMember]:
        """Yield members in order. A corrupt range is read with the preceding record, even if it starts past ``end``."""
        after_record = False
        while offset < self.size and (offset < end or after_record):
            record = self._record_at(offset)
            if record and offset >= end:
                return
            member = record or ArchiveMember(offset, self._scan(offset + 1, self.size))
            yield member
            offset = member.end
            after_record = record is not None

    def _first_record(self, start: int, end: int) -> int:
        """Return the offset of the first top-level record in the range, or at least ``end`` if none starts in it.

        A payload may itself be an archive whose members deflate stores verbatim. A run of such nested members cannot
        exceed one stored block, so a longer run, or one that reaches the end of the file, is top-level. Other cases
        are rare enough to resolve by reading sequentially from the start of the file.
        """
        candidate = offset = self._scan(start, end)
        while candidate < end and offset < min(
            self.size, candidate + STORED_BLOCK_BYTES + 1
        ):
            if not (record := self._record_at(offset)):
                return max(member.end for member in self._walk(0, start))
            offset = record.end
        return candidate

    def _scan(self, offset: int, end: int) -> int:
        """Return the first offset before ``end`` where the gzip magic bytes start a valid record, otherwise ``end``."""
        while offset < min(end, self.size - len(GZIP_MAGIC) + 1):
            self._read(offset)
            magic_index = self.window.find(GZIP_MAGIC, offset - self.window_start)
            if magic_index < 0:
                offset = self.window_start + len(self.window) - len(GZIP_MAGIC) + 1
            elif (
                candidate := self.window_start + magic_index
            ) < end and self._record_at(candidate):
                return candidate
            else:
                offset = candidate + 1
        return end

    def _record_at(self, offset: int) -> ArchiveMember | None:
        """Decode the gzip member at ``offset``. Return None unless it has a valid checksum and exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        end = offset
        while not decompressor.eof:
            compressed = self._read(end)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(record[:5]):
                return None
            end += len(compressed) - len(decompressor.unused_data)

        _, headers, body = parse_message(bytes(record))
        length = headers.get("content-length", "")
        if (
            _VERSION.match(record)
            and length.isdecimal()
            and len(length) < 20
            and body[int(length) :] == _BLANK_LINE
        ):
            return ArchiveMember(offset, end, headers, body[: int(length)])
        return None

    def _read(self, offset: int) -> bytes:
        """Read ``INFLATE_BYTES`` starting at ``offset``, or fewer at the end of the file."""
        read_end = min(offset + INFLATE_BYTES, self.size)
        if offset < self.window_start or read_end > self.window_start + len(
            self.window
        ):
            self.window, self.window_start = (
                self.file.read_at(WINDOW_BYTES, offset),
                offset,
            )
        return self.window[offset - self.window_start : read_end - self.window_start]
