"""Parsing and serialization of WARC records (ISO 28500), with lazy reading of record blocks."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

# A gzip header whose "sl" extra field stores the member's compressed and uncompressed lengths, as
# the WARC standard suggests. This lets a reader skip a record without decompressing it.
_MEMBER_HEADER_FORMAT = "<4s6xH2sHII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_MEMBER_HEADER_PREFIX = (b"\x1f\x8b\x08\x04", 12, b"sl", 8)

_MAX_HEADER_BYTES = 1 << 24
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)


class WarcError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def compress_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member, omitting null headers and escaping control characters."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers if value is not None),
    ]
    escaped = (
        _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    header_bytes = "\r\n".join([*escaped, f"Content-Length: {len(block)}"]).encode()
    record = b"\r\n\r\n".join([header_bytes, block, b""])
    body = zlib.compress(record, level, -15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT,
            *_MEMBER_HEADER_PREFIX,
            _MEMBER_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def records(file: BinaryIO) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a function that reads its block.

    A block that is not read before advancing to the next record is skipped. Skipping is a seek for
    uncompressed files and gzip members that store their length; other gzip data must still be
    decompressed.
    """
    while True:
        start = file.tell()
        header_bytes = file.read(_MEMBER_HEADER_BYTES)
        file.seek(start)
        *prefix, length, _ = struct.unpack(
            _MEMBER_HEADER_FORMAT, header_bytes.ljust(_MEMBER_HEADER_BYTES)
        )
        if tuple(prefix) != _MEMBER_HEADER_PREFIX:
            break
        member = io.BufferedReader(_GzipMemberReader(file, length), buffer_size=512)
        if not (headers := _read_headers(member)):
            raise WarcError("A compressed record is empty")
        yield headers, partial(
            _read_member_block, member, int(headers["content-length"])
        )
        _skip_to(file, start + length)

    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header_bytes.startswith(b"\x1f\x8b")
        else file
    )
    while headers := _read_headers(stream):
        start = stream.tell()
        length = int(headers["content-length"])
        yield headers, partial(_read_block, stream, length)
        _skip_to(stream, start + length)


def parse_http_message(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Return the status code (None for requests), headers and body with chunk framing removed."""
    header_bytes, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    start_line, *header_lines = header_bytes.split(b"\n")
    status_match = re.match(rb"HTTP/\S+ +(\d{3})", start_line)
    headers = _parse_header_fields(header_lines)
    body = b"".join(body)
    is_chunked = headers.get("transfer-encoding", "").lower().endswith("chunked")
    return (
        status_match and int(status_match[1]),
        headers,
        _decode_chunked_body(body) if is_chunked else body,
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged if truncated or already decoded by the crawler."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    return body


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    lines, remaining_bytes = [], _MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes):
        remaining_bytes -= len(line)
        if line.strip(b"\r\n"):
            lines.append(line)
        elif lines:
            break
    if not lines:
        return None
    headers = _parse_header_fields(lines[1:])
    if not (
        line
        and lines[0].startswith(b"WARC/")
        and headers.get("content-length", "").isdigit()
    ):
        raise WarcError(f"Expected a whole WARC header at {lines[0][:40]!r}")
    return headers


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers, joining folded lines with a space and repeated fields with a comma."""
    fields: dict[str, str] = {}
    name = None
    for line in (raw.decode(errors="replace") for raw in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    block = stream.read(length)
    if len(block) < length:
        raise WarcError("The last record is cut off")
    return block


def _read_member_block(member: BinaryIO, length: int) -> bytes:
    block = _read_block(member, length)
    # Read to the end so zlib verifies the member's checksum.
    member.read()
    return block


def _skip_to(stream: BinaryIO, end: int) -> None:
    if stream.tell() < end:
        stream.seek(end - 1)
        _read_block(stream, 1)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses a single gzip member of known length."""

    def __init__(self, file: BinaryIO, length: int) -> None:
        self._file = file
        self._left = length
        self._inflater = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            if not (compressed := self._inflater.unconsumed_tail):
                compressed = self._file.read(min(self._left, max(len(buffer), 4096)))
                self._left -= len(compressed)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or decompressed or self._inflater.eof):
                raise WarcError("The last record is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
