"""Stream records from a WARC file in bounded memory, recovering from corrupt data."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from tickloom.llm.warc_format import split_records

# The magic bytes that start every gzip member, and the zlib wbits value for decoding gzip.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSED_CHUNK_BYTES = 32 * 1024
_FETCH_BYTES = 8 * 1024 * 1024


def open_uri(uri: str) -> pa.NativeFile:
    """Open a file URI reported by Spark using the matching Arrow filesystem."""
    # Spark leaves non-ASCII characters unescaped, which Arrow rejects.
    filesystem, path = FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", quote(uri, safe=punctuation))
    )
    return filesystem.open_input_file(path)


def iter_archive_records(archive: pa.NativeFile) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped archive, then close it.

    A corrupt gzip member yields one empty record. Reading resumes at the next member that starts a record,
    so an archive with one member per record loses only the corrupt records.
    """
    with io.BufferedReader(archive, _FETCH_BYTES) as file:
        if file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            file.seek(0)
            yield from split_records(file)
            return
        start = 0
        while start is not None:
            reader = _GzipMemberReader(file, start)
            try:
                yield from split_records(
                    io.BufferedReader(reader, _COMPRESSED_CHUNK_BYTES)
                )
                return
            except (EOFError, zlib.error):
                yield b""
                start = _find_next_record_member(file, reader.start + 1)


class _GzipMemberReader(io.RawIOBase):
    """Decompress consecutive gzip members as one stream. ``start`` is the offset of the current member."""

    def __init__(self, file: io.BufferedReader, start: int) -> None:
        self.start = file.seek(start)
        self._file = file
        self._packed = b""
        self._decoder = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and (self._decoder or self._begin_member()):
            compressed = self._packed or self._file.read(_COMPRESSED_CHUNK_BYTES)
            decompressed = self._decoder.decompress(compressed, len(buffer))
            if self._decoder.eof:
                self._packed, self._decoder = self._decoder.unused_data, None
            elif compressed or decompressed:
                self._packed = self._decoder.unconsumed_tail
            else:
                raise EOFError("The archive ends inside a gzip member.")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def _begin_member(self) -> bool:
        """Skip zero padding and start decoding the next member. Return False at end of file."""
        while not (compressed := self._packed.lstrip(b"\0")):
            self._packed = self._file.read(_COMPRESSED_CHUNK_BYTES)
            if not self._packed:
                return False
        self.start = self._file.tell() - len(compressed)
        self._packed, self._decoder = compressed, zlib.decompressobj(_GZIP_WBITS)
        return True


def _find_next_record_member(file: io.BufferedReader, offset: int) -> int | None:
    """Return the offset of the first gzip member at or after ``offset`` that starts a WARC record, or None."""
    file.seek(offset)
    while chunk := file.read(2 * _COMPRESSED_CHUNK_BYTES):
        for match in re.finditer(
            _GZIP_MAGIC, chunk[: _COMPRESSED_CHUNK_BYTES + len(_GZIP_MAGIC)]
        ):
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(_GZIP_WBITS).decompress(
                        chunk[match.start() :], len(b"WARC/")
                    )
                    == b"WARC/"
                ):
                    return offset + match.start()
        offset = file.seek(offset + _COMPRESSED_CHUNK_BYTES)
    return None
