"""Parse and format individual WARC records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
import zstandard

RECORD_END = b"\r\n\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1024 * 1024
# The zstd decoder has no output size limit, but this much input decompresses to about 32 MB at most.
_INFLATE_BYTES = 1024
_BROTLI_READ_SIZES = (65536, 256, 1)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,8})[ \t]*(?:;[^\r\n]*)?(\r?\n)")
_TRAILERS = re.compile(rb"(?:[\w-]+:.*\n)*\s*")
_PADDING = re.compile(rb"[\0\r\n\t ]*")
# Matches a leading tag with no control characters after it. Compressed data is unlikely to match beyond a few bytes.
_PLAIN_MARKUP = re.compile(rb"(?:\xef\xbb\xbf)?\s*<[a-zA-Z!?][^\0-\x08\x0e-\x1a]*")


class IncompleteContentError(ValueError):
    """Raised when encoded content is truncated or corrupt. ``content`` holds the bytes decoded before the failure."""

    def __init__(self, problem: str, content: bytes) -> None:
        super().__init__(problem)
        self.content = content


class Message:
    """A WARC record or HTTP response, parsed into ``first_line``, ordered ``headers`` and ``body``."""

    def __init__(self, content: bytes) -> None:
        head, *body = _HEADER_END.split(content, maxsplit=1)
        self.body = b"".join(body)
        first_line, *lines = _HEADER_FOLD.sub(" ", decode_text(head, "")).split("\n")
        self.first_line = first_line.strip()
        pairs = (line.partition(":") for line in lines)
        self.headers = [
            (name.strip(), value.replace("\r", " ").strip())
            for name, colon, value in pairs
            if colon
        ]
        self._first_values = {
            name.lower(): value for name, value in reversed(self.headers)
        }

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        return self._first_values.get(name.lower(), default)

    def items(self, name: str) -> list[str]:
        """Return the lowercased items from every occurrence of a comma-separated header."""
        joined_values = ",".join(
            value
            for header_name, value in self.headers
            if header_name.lower() == name.lower()
        )
        return joined_values.lower().replace(",", " ").split()

    def header_values(self) -> dict[str, str | list[str]]:
        """Return the headers keyed by name. Repeated headers map to a list of values."""
        values_by_name: dict[str, list[str]] = {}
        for name, value in self.headers:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in values_by_name.items()
        }


def parse_record(content: bytes) -> Message:
    """Parse a WARC record, trimming ``body`` to its content block. Raises ValueError if invalid or truncated."""
    if not content.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    record = Message(content)
    length = _parse_content_length(record)
    if length is None:
        raise ValueError("no valid Content-Length")
    if len(record.body) < length:
        raise ValueError("the block is shorter than its Content-Length")
    record.body = record.body[:length]
    return record


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and adding Content-Length."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            RECORD_END,
        ]
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split an uncompressed archive into records by Content-Length. Corrupt segments are yielded separately."""
    unparsed = bytearray()
    while line := stream.readline(_READ_BYTES):
        is_record_start = line.startswith(b"WARC/")
        if not is_record_start:
            unparsed += line
        if is_record_start or len(unparsed) >= _READ_BYTES:
            if unparsed.strip():
                yield bytes(unparsed)
            unparsed.clear()
        if is_record_start:
            parts = [line]
            while parts[-1].strip():
                parts.append(stream.readline(_READ_BYTES))
            remaining_bytes = _parse_content_length(Message(b"".join(parts))) or 0
            while remaining_bytes and (
                part := stream.read(min(remaining_bytes, _READ_BYTES))
            ):
                parts.append(part)
                remaining_bytes -= len(part)
            yield b"".join([*parts, b"" if remaining_bytes else RECORD_END])
    if unparsed.strip():
        yield bytes(unparsed)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def matches_digest(content: bytes, expected_digest: str | None) -> bool | None:
    """Check ``content`` against a labelled base32 or hex digest. Return None if absent or its algorithm is unknown."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_chunked_body(response: Message) -> tuple[bytes, str | None]:
    """Decode chunked transfer encoding, returning the body and an error message if it is incomplete.

    Crawlers often dechunk the body but keep the header, so a body that doesn't start with a well-formed
    chunk is returned unchanged, even if its first line looks like a chunk size.
    """
    body = response.body
    if "chunked" not in response.get("Transfer-Encoding", "").lower():
        return body, None
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            if (_TRAILERS if chunks else _PADDING).fullmatch(body, start):
                return b"".join(chunks), None
            break
        if body.startswith(size_match[2], end):
            offset = end + len(size_match[2])
        elif chunks or (end >= len(body) - 1 and size_match[2] == b"\r\n"):
            offset = len(body)
        else:
            break
        chunks.append(body[start:end])
    return (
        (b"".join(chunks), "the chunked content breaks off") if chunks else (body, None)
    )


def decompress_payload(payload: bytes, codings: Sequence[str], max_bytes: int) -> bytes:
    """Decompress all members or frames of a payload. ``codings`` lists the content codings in the order applied.

    Crawlers often decompress a page but keep its header, so plain markup that fails to decode is left unchanged.
    Raises ValueError for an unknown coding or output over ``max_bytes``, and :class:`IncompleteContentError`
    for a corrupt or truncated stream. In the latter case, inner codings are still decoded as far as possible.
    """
    first_error = None
    for coding in reversed(codings):
        if coding == "identity" or not payload:
            continue
        try:
            payload = (
                _decompress_brotli(payload, max_bytes)
                if coding == "br"
                else _inflate(payload, coding, max_bytes)
            )
        except IncompleteContentError as error:
            if not _PLAIN_MARKUP.fullmatch(payload):
                payload, first_error = error.content, first_error or str(error)
    if first_error:
        raise IncompleteContentError(first_error, payload)
    return payload


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, Content-Type charset or HTML charset, falling back to UTF-8 and then Windows-1252."""
    encodings = [
        encoding
        for bom, encoding in _BYTE_ORDER_MARKS.items()
        if content.startswith(bom)
    ]
    sources = [
        content_type.encode(),
        content[:1024] if "html" in content_type.lower() else b"",
    ]
    encodings += [
        match[1].decode() for source in sources if (match := _CHARSET.search(source))
    ]
    for encoding in encodings:
        try:
            codec = codecs.lookup(encoding).name
            text = content.decode(
                "cp1252" if codec in ("ascii", "iso8859-1") else codec, "replace"
            )
            return text if codec == "utf-8" else text.encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("cp1252", "replace")


def _inflate(payload: bytes, coding: str, max_bytes: int) -> bytes:
    content, offset = bytearray(), 0
    while offset < len(payload):
        # Only the first stream may be headerless; otherwise trailing garbage could decode as text.
        has_header = (
            coding != "deflate" or offset > 0 or payload[0] & 0x0F == zlib.DEFLATED
        )
        decoder = _decoder(coding, has_header)
        valid_length = len(content)
        while not decoder.eof:
            chunk = payload[offset : offset + _INFLATE_BYTES]
            if not chunk:
                raise IncompleteContentError(
                    f"the {coding} content is cut short", bytes(content)
                )
            try:
                content += decoder.decompress(chunk)
            except (zlib.error, zstandard.ZstdError) as error:
                raise IncompleteContentError(
                    f"damaged {coding} content", bytes(content[:valid_length])
                ) from error
            if len(content) > max_bytes:
                raise ValueError(f"the content inflates beyond {max_bytes} bytes")
            offset += len(chunk) - len(decoder.unused_data)
        offset = _PADDING.match(payload, offset).end()
    return bytes(content)


def _decompress_brotli(payload: bytes, max_bytes: int) -> bytes:
    """Decompress Brotli data, retrying with smaller reads because Arrow discards the output of a failed read.

    Arrow doesn't report where a stream ends, so trailing garbage also raises, with the full content on the error.
    """
    content = bytearray()
    for read_size in _BROTLI_READ_SIZES:
        with suppress(OSError), pa.CompressedInputStream(
            pa.BufferReader(payload), "brotli"
        ) as stream:
            stream.read(len(content))
            while chunk := stream.read(read_size):
                content += chunk
                if len(content) > max_bytes:
                    raise ValueError(f"the content inflates beyond {max_bytes} bytes")
            return bytes(content)
    raise IncompleteContentError("the br content breaks off", bytes(content))


def _decoder(coding: str, has_header: bool):
    """Create a decompressor for a single member or frame."""
    if coding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    if coding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content coding {coding}")
    return zlib.decompressobj(zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS)


def _parse_content_length(record: Message) -> int | None:
    length = record.get("Content-Length", "")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None
