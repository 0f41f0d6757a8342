"""Encode WARC records (ISO 28500) as gzip members, and find the members in a byte range without an index."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block. A longer chain of members cannot be another member's payload.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_AHEAD = 1 << 20
_STEP = 1 << 13


class Member(NamedTuple):
    """The byte range [`start`, `stop`) of a file, holding a record, or corrupt data if `headers` is None."""

    start: int
    stop: int
    headers: dict[str, str] | None = None
    block: bytes = b""


def pack_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(_BLANK_LINE.join([head, block, b""]), level, wbits=31)


def split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its first line, headers (keyed by lowercase name) and body."""
    head, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    return (
        first_line,
        {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        },
        body,
    )


class Archive:
    """Reader for an open `.warc.gz` file with one record per gzip member."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def members(self, start: int, stop: int) -> Iterator[Member]:
        """Yield the members that start in a byte range. Ranges that partition a file cover each byte exactly once.

        A task starts at the first sync point (verified member boundary) in its range and reads up to the one where a
        later task starts. Records just before corrupt data are not sync points, so the earlier task reads them.
        """
        offset = self._next_entry(start, stop) if start else 0
        if offset >= stop:
            return
        while offset < self._size and (offset < stop or not self._is_entry(offset)):
            member = self._decode(offset) or Member(
                offset, self._next_entry(offset + 1, self._size)
            )
            yield member
            offset = member.stop

    def _next_entry(self, start: int, stop: int) -> int:
        """Return the offset of the first sync point in the range, or `stop` if there is none."""
        while start < min(stop, self._size):
            magic_index = self._read(start, _STEP + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if (
                magic_index >= 0
                and start + magic_index < stop
                and self._is_entry(start + magic_index)
            ):
                return start + magic_index
            start += _STEP if magic_index < 0 else magic_index + 1
        return stop

    def _is_entry(self, start: int) -> bool:
        """Check for a sync point: valid members run from `start` to EOF, or too far to be nested in a payload."""
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if not (member := self._decode(offset)):
                return False
            offset = member.stop
        return True

    def _decode(self, start: int) -> Member | None:
        """Decode the member at `start`, or return None if its WARC header, content length or checksum is invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        record = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset, _STEP)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or (len(record) >= 16 and not _VERSION.match(record)):
                return None
            offset += len(compressed)
        _, headers, body = split_message(bytes(record))
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not re.fullmatch("[0-9]{1,18}", length)
            or body[int(length) :] != _BLANK_LINE
        ):
            return None
        return Member(
            start, offset - len(decompressor.unused_data), headers, body[: int(length)]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < self._window_start or min(
            offset + size, self._size
        ) > self._window_start + len(self._window):
            self._window, self._window_start = (
                self._file.read_at(min(_READ_AHEAD, self._size - offset), offset),
                offset,
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + size
        ]
