"""Split a compressed WARC archive at record boundaries so tasks can read it in parallel.

Adjacent tasks advance their shared split offset to the same gzip member, so every byte is read by
exactly one task. If a crafted payload is mistaken for a record boundary, the preceding task sees
a truncated final record and fails the job.
"""

from __future__ import annotations

import io
import re
import zlib

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_SCAN_BYTES = 1 << 20

# Maximum size of a deflate stored (uncompressed) block before a new block header is required.
_MAX_STORED_BLOCK_BYTES = 65_535


def open_range(file: pa.NativeFile, start: int, end: int) -> io.BufferedReader:
    """Open a reader over the gzip members of the records that start in ``[start, end)``.

    An archive compressed as a single gzip member is assigned to the range that starts at 0.
    """
    low = _find_next_record(file, start, end) if start else 0
    high = _find_next_record(file, end, file.size()) if low < end else low
    return io.BufferedReader(_RangeReader(file, low, high), _SCAN_BYTES)


def _find_next_record(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first gzip member in the range that starts a record, or ``end``."""
    for chunk_start in range(start, end, _SCAN_BYTES):
        chunk = file.read_at(
            min(_SCAN_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1, chunk_start
        )
        for match in re.finditer(_GZIP_MAGIC, chunk):
            if _is_record_start(file, chunk_start + match.start()):
                return chunk_start + match.start()
    return end


def _is_record_start(file: pa.NativeFile, start: int) -> bool:
    """Return whether a top-level WARC record begins at ``start``.

    A payload may be a nested archive, but its members are intact only within one stored block.
    """
    try:
        if (
            zlib.decompressobj(31).decompress(
                file.read_at(_MAX_STORED_BLOCK_BYTES, start), 5
            )
            != b"WARC/"
        ):
            return False
        offset = start
        while offset <= start + _MAX_STORED_BLOCK_BYTES and offset < file.size():
            offset = _find_member_end(file, offset)
    except (zlib.error, EOFError):
        return False
    return True


def _find_member_end(file: pa.NativeFile, offset: int) -> int:
    """Decompress the gzip member at ``offset``, verifying its checksum, and return its end offset."""
    decompressor = zlib.decompressobj(31)
    while not decompressor.eof:
        if not (data := decompressor.unconsumed_tail):
            data = file.read_at(_MAX_STORED_BLOCK_BYTES, offset)
            offset += len(data)
        if not (decompressor.decompress(data, _SCAN_BYTES) or data):
            raise EOFError
    return offset - len(decompressor.unused_data)


class _RangeReader(io.RawIOBase):
    """A seekable reader that is initially positioned at ``low`` and reports EOF at ``high``."""

    def __init__(self, file: pa.NativeFile, low: int, high: int) -> None:
        self._file = file
        self._place = low
        self._high = high

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = offset + (0, self._place, self._high)[whence]
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        if self._place >= self._high:
            return 0
        data = self._file.read_at(
            min(len(buffer), self._high - self._place), self._place
        )
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)
