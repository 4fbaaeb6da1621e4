"""Test Content-Encoding handling on synthetic HTTP responses, including truncated and mislabelled ones."""

import gzip
import zlib
from itertools import product

import pyarrow as pa
import pytest

from tests.llm.test_warc import (
    HTML_CONTENT_TYPE,
    NUMBERS_PAYLOAD,
    COMPRESSORS,
    PAGE,
    collect_derived_records,
    parse_and_validate_record,
    make_warc_response,
)
from tickloom.llm.warc_format import IncompleteContentError, decompress_payload

MAX_DECODED_BYTES = 1_000_000


def brotli(content: bytes) -> bytes:
    return pa.compress(content, "brotli", asbytes=True)


ENCODERS = COMPRESSORS | {"br": brotli, "identity": bytes}


def decode_until_error(payload: bytes, *codings: str) -> bytes:
    with pytest.raises(IncompleteContentError) as exc_info:
        decompress_payload(payload, codings, MAX_DECODED_BYTES)
    return exc_info.value.content


@pytest.mark.parametrize(
    "content", [b"", PAGE, NUMBERS_PAYLOAD * 20], ids=["empty", "short", "long"]
)
def test_any_two_codings_round_trip(content):
    for inner, outer in product(ENCODERS, repeat=2):
        assert (
            decompress_payload(
                ENCODERS[outer](ENCODERS[inner](content)),
                [inner, outer],
                MAX_DECODED_BYTES,
            )
            == content
        )


def test_truncated_brotli_raises_with_partial_content():
    compressed = brotli(NUMBERS_PAYLOAD)
    texts = [
        decode_until_error(compressed[:end], "br")
        for end in [*range(1, len(compressed), 97), len(compressed) - 1]
    ]
    assert all(map(NUMBERS_PAYLOAD.startswith, texts)) and texts == sorted(texts)
    assert len(texts[-1]) > len(NUMBERS_PAYLOAD) - 20
    assert decode_until_error(compressed + b"\r\n", "br") == NUMBERS_PAYLOAD


def test_truncated_outer_coding_raises_with_partial_content():
    compressed = gzip.compress(brotli(NUMBERS_PAYLOAD), compresslevel=0)
    truncated = compressed[: len(compressed) // 2]
    text = decode_until_error(truncated, "br", "gzip")
    assert text == decode_until_error(
        zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(truncated), "br"
    )
    assert NUMBERS_PAYLOAD.startswith(text) and len(text) > len(NUMBERS_PAYLOAD) // 4


def test_rejects_brotli_decompression_bomb():
    assert decompress_payload(
        brotli(bytes(MAX_DECODED_BYTES)), ["br"], MAX_DECODED_BYTES
    ) == bytes(MAX_DECODED_BYTES)
    with pytest.raises(ValueError, match="inflates beyond"):
        decompress_payload(
            brotli(bytes(MAX_DECODED_BYTES + 1)), ["br"], MAX_DECODED_BYTES
        )


@pytest.mark.parametrize("coding", ENCODERS)
def test_already_decompressed_page_is_unchanged(coding):
    for page in (
        PAGE,
        b"\xef\xbb\xbf\n<!doctype html>" + PAGE,
        b"<?xml version='1.0'?>" + PAGE * 100,
    ):
        assert decompress_payload(page, [coding], MAX_DECODED_BYTES) == page


def test_parses_single_and_repeated_content_encoding_headers(spark):
    double_encoded = brotli(gzip.compress(PAGE))
    responses = [
        make_warc_response(brotli(PAGE), HTML_CONTENT_TYPE, "Content-Encoding: BR"),
        make_warc_response(
            double_encoded, HTML_CONTENT_TYPE, "Content-Encoding: gzip, br"
        ),
        make_warc_response(
            double_encoded,
            HTML_CONTENT_TYPE,
            "Content-Encoding: gzip",
            "content-encoding: br",
        ),
        make_warc_response(PAGE, HTML_CONTENT_TYPE, "Content-Encoding: gzip"),
    ]
    *rows, unsupported_row = collect_derived_records(
        spark,
        *responses,
        make_warc_response(PAGE, HTML_CONTENT_TYPE, "Content-Encoding: gzip, made-up"),
    )
    assert [
        (parse_and_validate_record(row["record"])[1].decode(), row["problem"])
        for row in rows[::2]
    ] == [("Café next", None)] * 4
    assert unsupported_row["problem"] == "unsupported content coding made-up"
