"""Tests for records derived from synthetic WARC files, including deliberately corrupted ones."""

import base64
import gzip
import hashlib
import json
import zlib
from email.parser import BytesParser

import pytest
import zstandard

from tests.llm.support import table, add_conflicting_columns
from tests.support import records
from tickloom.llm.warc import derive_records, read_archives, write_archives
from tickloom.llm.warc_format import Message, decode_chunked_body

PAGE = "<title>T</title><meta name=robots content=all><p>Café <a href='/next'>next</a><script>x</script>".encode()
HTML_CONTENT_TYPE = "Content-Type: text/html"
NUMBERS_PAYLOAD = " ".join(map(str, range(5000))).encode()
COMPRESSORS = {
    "gzip": gzip.compress,
    "deflate": zlib.compress,
    "zstd": zstandard.compress,
}


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_response(
    body: bytes,
    *http_headers: str,
    kind: str = "response",
    warc_headers: str = "",
    number: int = 1,
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:test:{number}>\r\nWARC-Date: 2025-03-08T00:00:00Z\r\n"
        f"WARC-Target-URI: https://example.org/{number}\r\n{warc_headers}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def parse_and_validate_record(record: bytes):
    """Validate framing, length and digest, then return the headers (parsed by the standard library) and block."""
    header, _, remainder = record.partition(b"\r\n\r\n")
    version, _, fields = header.partition(b"\r\n")
    headers = BytesParser().parsebytes(fields, headersonly=True)
    block = remainder[:-4]
    assert (version, remainder[-4:]) == (b"WARC/1.1", b"\r\n\r\n")
    assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
        len(block),
        sha1_digest(block),
    )
    return headers, block


def collect_derived_records(spark, *sources: bytes | None, **options) -> list[dict]:
    source_df = add_conflicting_columns(
        table(spark, "number long, record binary", enumerate(sources))
    )
    return records(
        derive_records(source_df, "number", **options), "number", "record_type"
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    source_headers = (
        f"WARC-Payload-Digest: {sha1_digest(PAGE)}\r\nX-Note: folded\r\n  value\r\n"
    )
    conversion, metadata = collect_derived_records(
        spark,
        make_warc_response(
            PAGE, HTML_CONTENT_TYPE, "Link: a", "Link: b", warc_headers=source_headers
        ),
    )
    (text_headers, text), (metadata_headers, content) = parse_and_validate_record(
        conversion["record"]
    ), parse_and_validate_record(metadata["record"])
    assert text.decode() == "Café next"
    for row, headers in [(conversion, text_headers), (metadata, metadata_headers)]:
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            row["record_type"],
            row["record_id"],
        )
        assert headers["WARC-Refers-To"] == row["refers_to"] == "<urn:test:1>"
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "https://example.org/1",
            "2025-03-08T00:00:00Z",
        )
        assert (
            headers["WARC-Source-Payload-Digest"]
            == row["source_payload_digest"]
            == sha1_digest(PAGE)
        )
        assert (row["http_status"], row["digests_match"], row["problem"]) == (
            200,
            True,
            None,
        )
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion["record_id"]
        != metadata["record_id"]
    )
    parsed_metadata = json.loads(content)
    assert parsed_metadata["warc_headers"]["X-Note"] == "folded value"
    assert parsed_metadata["http"]["headers"] == {
        "Content-Type": "text/html",
        "Link": ["a", "b"],
    }
    assert parsed_metadata["html"] == {
        "title": "T",
        "metas": [{"name": "robots", "content": "all"}],
        "links": [{"tag": "a", "url": "/next"}],
    }


def test_encodings_and_charsets_decode_to_same_text(spark):
    compressed = gzip.compress(PAGE)
    chunked = b"5;note\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    sources = [
        make_warc_response(
            chunked,
            HTML_CONTENT_TYPE,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        make_warc_response(PAGE, HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"),
        make_warc_response(
            zlib.compress(PAGE), HTML_CONTENT_TYPE, "Content-Encoding: deflate"
        ),
        make_warc_response(
            zlib.compress(PAGE)[2:-4], HTML_CONTENT_TYPE, "Content-Encoding: deflate"
        ),
        make_warc_response(
            zlib.compress(PAGE)[2:], HTML_CONTENT_TYPE, "Content-Encoding: deflate"
        ),
        make_warc_response(
            zstandard.compress(PAGE), HTML_CONTENT_TYPE, "Content-Encoding: zstd"
        ),
        make_warc_response(
            PAGE.decode().encode("cp850"), f'{HTML_CONTENT_TYPE}; charset="IBM850"'
        ),
        make_warc_response(
            b"<meta charset=macintosh>" + PAGE.decode().encode("mac-roman"),
            HTML_CONTENT_TYPE,
        ),
        make_warc_response(
            PAGE.decode().encode("latin-1"), f"{HTML_CONTENT_TYPE}; charset=base64"
        ),
        make_warc_response(PAGE.decode().encode("utf-16"), HTML_CONTENT_TYPE),
        make_warc_response(b"<html>" + PAGE),
        make_warc_response("Café next".encode(), "Content-Type: text/plain"),
    ]
    texts = [
        parse_and_validate_record(row["record"])[1]
        for row in collect_derived_records(spark, *sources)
        if row["record_type"] == "conversion"
    ]
    assert texts == ["Café next".encode()] * len(sources)


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_all_members_and_frames_are_decoded(spark, coding):
    compress = COMPRESSORS[coding]
    headers = ("Content-Type: text/plain", f"Content-Encoding: {coding}")
    compressed = (
        compress(NUMBERS_PAYLOAD[:9000])
        + compress(b"")
        + compress(NUMBERS_PAYLOAD[9000:])
    )
    sources = [
        make_warc_response(body, *headers)
        for body in (compressed, compressed + b"\0\0\r\n", compressed + compress(b"!"))
    ]
    *rows, oversized_row = collect_derived_records(
        spark, *sources, max_inflated_bytes=len(NUMBERS_PAYLOAD)
    )
    assert [row["content_length"] for row in rows[::2]] == [len(NUMBERS_PAYLOAD)] * 2
    assert [
        (parse_and_validate_record(row["record"])[1], row["problem"])
        for row in rows[::2]
    ] == [(NUMBERS_PAYLOAD, None)] * 2
    assert (
        oversized_row["problem"]
        == f"the content inflates beyond {len(NUMBERS_PAYLOAD)} bytes"
    )


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_truncated_content_is_reported_and_partial_text_is_preserved(spark, coding):
    # These payloads are synthetic and deliberately corrupted.
    first = COMPRESSORS[coding](NUMBERS_PAYLOAD[:9000])
    second = COMPRESSORS[coding](NUMBERS_PAYLOAD[9000:])
    half = second[: len(second) // 2]
    bodies = [
        first + second[:1],
        first + half,
        first + second[:-1],
        first + b"stray bytes",
        first[:-1],
    ]
    rows = collect_derived_records(
        spark,
        *(
            make_warc_response(
                body, "Content-Type: text/plain", f"Content-Encoding: {coding}"
            )
            for body in bodies
        ),
    )
    truncated = f"the {coding} content is cut short"
    corrupt = f"damaged {coding} content"
    assert [row["problem"] for row in rows if row["record_type"] == "metadata"] == [
        truncated,
        truncated,
        truncated,
        corrupt,
        truncated,
    ]
    for row in rows[:8:2]:
        headers, text = parse_and_validate_record(row["record"])
        assert row["problem"] and headers["WARC-Truncated"] == "unspecified"
        assert NUMBERS_PAYLOAD.startswith(text) and len(text) >= 9000


def test_handles_edge_case_and_corrupt_records(spark):
    sources = [
        None,
        b"",
        make_warc_response(PAGE, HTML_CONTENT_TYPE)[:-20],
        make_warc_response(PAGE, HTML_CONTENT_TYPE, kind="request"),
        make_warc_response(
            b"\x89PNG\xff",
            "Content-Type: image/png",
            warc_headers=f"WARC-Block-Digest: {sha1_digest(b'other')}\r\n",
        ),
        make_warc_response(b"not packed", HTML_CONTENT_TYPE, "Content-Encoding: gzip"),
        make_warc_response(
            gzip.compress(b"x" * 5000), HTML_CONTENT_TYPE, "Content-Encoding: gzip"
        ),
        make_warc_response(b"", HTML_CONTENT_TYPE),
    ]
    rows = collect_derived_records(spark, *sources, max_inflated_bytes=4999)
    assert [
        (row["number"], row["record_type"], row["digests_match"], row["problem"])
        for row in rows
    ] == [
        (0, "rejected", None, "not a WARC record"),
        (1, "rejected", None, "not a WARC record"),
        (2, "rejected", None, "the block is shorter than its Content-Length"),
        (4, "metadata", False, None),
        (5, "metadata", None, "damaged gzip content"),
        (6, "metadata", None, "the content inflates beyond 4999 bytes"),
        (7, "conversion", None, None),
        (7, "metadata", None, None),
    ]
    assert collect_derived_records(spark) == []


def test_large_duplicate_records_with_null_key_in_conflicting_column(spark):
    source_df = table(
        spark,
        "record_id string, record binary",
        [(None, make_warc_response(b"long " * 1_000_000, HTML_CONTENT_TYPE))] * 2,
    )
    first, duplicate, *_ = records(
        derive_records(source_df, "record_id"), "record_type"
    )
    assert first == duplicate and (first["source_key"], first["content_length"]) == (
        None,
        4_999_999,
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, tmp_path, compression):
    bodies = [
        PAGE,
        bytes(range(256)),
        b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n",
        b"",
    ]
    sources = [
        make_warc_response(body, HTML_CONTENT_TYPE, number=number)
        for number, body in enumerate(bodies)
    ]
    write_archives(
        table(spark, "record binary", zip([*sources, None])),
        str(tmp_path / "crawl"),
        compression,
    )
    assert sorted(
        row["record"] for row in records(read_archives(spark, str(tmp_path / "crawl")))
    ) == sorted(sources)


def test_reader_continues_after_corrupt_data(spark, tmp_path):
    first = make_warc_response(PAGE, HTML_CONTENT_TYPE, number=1)
    second = make_warc_response(PAGE, HTML_CONTENT_TYPE, number=2)
    (tmp_path / "a.warc").write_bytes(first + b"stray bytes\r\n" + second)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second) + gzip.compress(first)[:30]
    )
    rows = records(read_archives(spark, str(tmp_path)), "path", "record_no")
    assert [row["record"].strip() for row in rows] == [
        record.strip() for record in (first, b"stray bytes", second, first, second, b"")
    ]


def test_each_record_is_written_as_separate_gzip_member(spark, tmp_path):
    sources = [
        make_warc_response(PAGE, HTML_CONTENT_TYPE, number=number)
        for number in range(3)
    ]
    write_archives(
        table(spark, "record binary", zip(sources)).coalesce(1), str(tmp_path / "crawl")
    )
    [archive_path] = (tmp_path / "crawl").glob("*.warc.gz")
    remainder = archive_path.read_bytes()
    for source in sources:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        assert decompressor.decompress(remainder) == source
        remainder = decompressor.unused_data
    assert not remainder


def dechunk_body(body: bytes) -> tuple[bytes, str | None]:
    return decode_chunked_body(
        Message(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body)
    )


@pytest.mark.parametrize(
    "body",
    [
        b"1\nChapter one",
        b"0\r\nNote: x\r\n",
        b"2024\nin brief",
        b"a\r\nlong first line",
    ],
)
def test_plain_body_resembling_chunked_encoding_is_unchanged(body):
    assert dechunk_body(body) == (body, None)


def test_truncated_or_corrupt_chunks_never_lose_text_silently(spark):
    chunked = b"5\r\nfirst\r\n7;x\r\n second\r\n0\r\nTrailer: y\r\n\r\n"
    text = b"first second"
    assert dechunk_body(chunked) == (text, None)
    for offset in range(len(chunked)):
        for body in (
            chunked[:offset],
            chunked[:offset] + chunked[offset + 1 :],
            chunked[:offset] + b"?" + chunked[offset:],
        ):
            content, error = dechunk_body(body)
            assert content in (text, body) or error
    conversion, _ = collect_derived_records(
        spark,
        make_warc_response(
            chunked[:19], "Content-Type: text/plain", "Transfer-Encoding: chunked"
        ),
    )
    headers, block = parse_and_validate_record(conversion["record"])
    assert (block, headers["WARC-Truncated"]) == (
        b"first sec",
        "unspecified",
    ) and conversion["problem"]
