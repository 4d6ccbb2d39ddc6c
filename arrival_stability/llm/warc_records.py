"""Encode WARC 1.1 records as gzip members, and read the records that start within a byte range of a file."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/1."
HEADER_TERMINATOR = b"\r\n\r\n"
MANDATORY_FIELDS = frozenset(
    ["content-length", "warc-date", "warc-record-id", "warc-type"]
)

# Maximum size of a deflate stored block: the longest run of payload bytes that can appear verbatim in the output.
STORED_BLOCK_BYTES = 65535
READ_CHUNK_BYTES = 1 << 20
INFLATE_CHUNK_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member containing one WARC record."""


class WarcRecord(NamedTuple):
    """A parsed record. `offset` and `end` delimit its gzip member in the file. Field names are lowercase."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def encode_record(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        compression_level,
        GZIP_WBITS,
    )


class WarcReader:
    """Random-access reader for the records of an open WARC file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records whose gzip member starts in [start, end), including any that extend past `end`."""
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            record = self._record_at(offset)
            yield record
            offset = record.end
        # The next split skips any offset that fails this check, so raise here to avoid silently dropping records.
        self._follow_chain(offset)

    def _first_record(self, start: int, end: int) -> int | None:
        for window_start in range(start, end, INFLATE_CHUNK_BYTES):
            window = self._read(
                window_start,
                min(INFLATE_CHUNK_BYTES, end - window_start) + len(GZIP_MAGIC) - 1,
            )
            magic_index = window.find(GZIP_MAGIC)
            while magic_index >= 0:
                try:
                    self._follow_chain(window_start + magic_index)
                    return window_start + magic_index
                except CorruptArchiveError:
                    magic_index = window.find(GZIP_MAGIC, magic_index + 1)
        return None

    def _follow_chain(self, offset: int) -> None:
        """Validate that consecutive records run from `offset` to the end of the file, or for more than a stored block.

        This rejects false boundaries: the members of an archive nested in a payload may appear verbatim, but never
        for longer than one stored block.
        """
        stop_offset = min(self._size, offset + STORED_BLOCK_BYTES + 1)
        while offset < stop_offset:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> WarcRecord:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        end = offset
        try:
            while not decompressor.eof:
                chunk = self._read(end, INFLATE_CHUNK_BYTES)
                content += decompressor.decompress(chunk)
                end += len(chunk) - len(decompressor.unused_data)
                if not chunk or not VERSION_PREFIX.startswith(
                    content[: len(VERSION_PREFIX)]
                ):
                    raise ValueError("it is cut off or has no WARC header")
            return WarcRecord(offset, end, *_parse_record(bytes(content)))
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"No record at byte {offset} of {self._name}: {error}."
            ) from error

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - num_bytes
        ):
            self._file.seek(offset)
            self._buffer, self._buffer_start = self._file.read(READ_CHUNK_BYTES), offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + num_bytes
        ]


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(HEADER_TERMINATOR)
    unfolded_header = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded_header.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    if not MANDATORY_FIELDS <= fields.keys():
        raise ValueError("mandatory fields are missing")
    length = int(fields["content-length"])
    if not 0 <= length <= len(body) or body[length:].strip(b"\r\n"):
        raise ValueError("its block does not have the declared length")
    return fields, body[:length]
