"""Derive metadata and plain-text conversion records from WARC response records.

    derived = derive_records(read_archives(spark, "crawl/*.warc.gz"), key_col="path")
    write_archives(derived.where("record_type = 'conversion'"), "crawl-text")

Both derived records reference their response in ``WARC-Refers-To``, and the metadata record references the
conversion in ``WARC-Concurrent-To``. Record ids are derived deterministically from the response, so a retried
task writes the same records. No shuffle is required.
"""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.columns import exactly
from tickloom.llm.batches import SLICE_BYTES, slice_text_batches
from tickloom.llm.html_text import extract_title, render
from tickloom.llm.html_tree import Document
from tickloom.llm.warc_files import iter_archive_records, open_uri
from tickloom.llm.warc_format import (
    IncompleteContentError,
    Message,
    decode_text,
    decompress_payload,
    digest,
    format_record,
    matches_digest,
    parse_record,
    decode_chunked_body,
)
from tickloom.sources.files import Location

_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, warc_date string, http_status int, "
    "source_block_digest string, source_payload_digest string, digests_match boolean, block_digest string, "
    "content_length long, problem string, record binary"
)
# Maps each HTML tag to the attribute that holds its link URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
}


def derive_records(
    records: DataFrame,
    key_col: str,
    *,
    record_col: str = "record",
    max_inflated_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Derive records from the complete WARC records in ``record_col``, keeping each source row's ``key_col``.

    ``record`` holds the serialized output record; the other columns expose its main fields. Every response
    produces a ``metadata`` record whose JSON contains all WARC and HTTP headers, the digests and, for HTML, the
    title, meta tags and links. HTML and plain-text responses of any length, including empty ones, also produce
    a ``conversion`` record with their visible text. Source digests are preserved, or computed if missing, and
    ``digests_match`` reports whether they verify.

    Content that can't be decoded or exceeds ``max_inflated_bytes`` when decompressed has no conversion, and
    ``problem`` gives the reason. A null, empty or malformed record produces one ``rejected`` row. Record types
    other than ``response`` are skipped. Duplicate rows produce duplicate records, null keys pass through, and
    other columns are ignored. A key whose name collides with an output column is renamed to ``source_key``.
    Empty input returns an empty DataFrame.

    Supports the gzip, deflate, zstd and br content encodings, including stacked ones. Truncated chunked or
    compressed content that yields partial text also sets ``problem``. The partial text is converted, and its
    record is marked ``WARC-Truncated``.
    """
    schema = StructType.fromDDL(_DERIVED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    output_key_col = "source_key" if key_col.lower() in schema.names else key_col
    records = records.select(
        exactly(key_col).alias("key"),
        exactly(record_col).cast("binary").alias("record"),
    )

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "record"):
            derived = [
                _build_derived_records(record or b"", max_inflated_bytes)
                for record in batch["record"].to_pylist()
            ]
            source_indices = pa.array(
                [index for index, rows in enumerate(derived) for _ in rows], pa.int64()
            )
            output_batch = pa.RecordBatch.from_pylist(
                [row for rows in derived for row in rows], arrow_schema
            )
            yield output_batch.add_column(0, "key", batch["key"].take(source_indices))

    return records.mapInArrow(
        derive_batches, StructType([records.schema["key"], *schema])
    ).withColumnRenamed("key", output_key_col)


def read_archives(
    spark: SparkSession, path: str, *, streamed: bool | None = None
) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into ``path``, ``record_no`` and ``record`` columns.

    Spark lists the files and distributes them across tasks. Each task streams files of any size, one record
    at a time. This requires a filesystem that Arrow can open on the executors; by default one file is probed first.
    On other filesystems, or with ``streamed=False``, Spark loads each file in full, up to 2 GB. Both modes return
    the same rows. Corrupt data produces records that :func:`derive_records` rejects; empty files produce no rows.
    """
    schema = "path string, record_no long, record binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("*", "_metadata.file_path AS uri")
    )
    if streamed is None:
        streamed = _can_stream(files)

    def split_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, source in zip(batch["path"].to_pylist(), batch[1]):
                archive = (
                    open_uri(source.as_py())
                    if streamed
                    else pa.BufferReader(source.as_buffer())
                )
                for record_no, record in enumerate(iter_archive_records(archive)):
                    rows.append(
                        {"path": file_path, "record_no": record_no, "record": record}
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.select("path", "uri" if streamed else "content").mapInArrow(
        split_archives, schema
    )


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null values of ``record`` to the new directory ``path``, one archive per partition.

    ``compression`` is ``none`` or ``gzip``. With gzip, each record is a separate member, so it can be read by offset.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"The compression must be gzip or none, not {compression}.")

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "record"):
            members = [_gzip_member(record) for record in batch["record"].to_pylist()]
            yield pa.record_batch([members], schema=batch.schema)

    output_df = records.select("record").dropna()
    line_sep = "\n"
    extension = ".warc"
    if compression == "gzip":
        output_df = output_df.mapInArrow(compress_batches, "record binary")
        line_sep = "\0"
        extension = ".warc.gz"
    # The text writer copies bytes unchanged, and its line separator restores the last byte stripped here.
    output_df.selectExpr("string(substring(record, 1, length(record) - 1))").write.text(
        path, "none", line_sep
    )
    output_dir = Location(records.sparkSession, path)
    for name in output_dir.names():
        (output_dir / name).rename(name.removesuffix(".txt") + extension)


def _gzip_member(record: bytes) -> bytes:
    """Gzip a record so the output ends in a zero byte. Only records of 16 MB or more need an extra empty member."""
    member = gzip.compress(record, 6, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def _can_stream(files: DataFrame) -> bool:
    """Return whether a task can open one of the files directly and sees the same size that Spark reports."""

    def probe_file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with suppress(OSError, pa.ArrowException), open_uri(
                batch["uri"][0].as_py()
            ) as archive:
                if archive.size() == batch["length"][0].as_py():
                    yield batch

    first_file = files.select("uri", "length").limit(1)
    return not first_file.mapInArrow(probe_file, first_file.schema).isEmpty()


def _build_derived_records(raw_record: bytes, max_inflated_bytes: int) -> list[dict]:
    try:
        source = parse_record(raw_record)
    except ValueError as error:
        return [{"record_type": "rejected", "problem": str(error)}]
    if source.get("WARC-Type", "").lower() != "response":
        return []
    if not source.get("WARC-Record-ID"):
        return [{"record_type": "rejected", "problem": "no WARC-Record-ID"}]

    response = Message(source.body) if source.body.startswith(b"HTTP/") else None
    payload, chunk_error = (
        decode_chunked_body(response) if response else (source.body, None)
    )
    source_metadata = _extract_source_metadata(source, response, payload)
    try:
        text, html_metadata, source_metadata["problem"] = _convert_payload(
            response or source, payload, max_inflated_bytes
        )
    except ValueError as error:
        text, html_metadata, source_metadata["problem"] = None, None, str(error)
    source_metadata["problem"] = chunk_error or source_metadata["problem"]

    metadata = {
        "warc_headers": source.header_values(),
        "http": response
        and {"status_line": response.first_line, "headers": response.header_values()},
        "block_digest": source_metadata["source_block_digest"],
        "payload_digest": source_metadata["source_payload_digest"],
        "payload_length": len(payload),
        "digests_match": source_metadata["digests_match"],
        "html": html_metadata,
    }
    blocks = {
        "metadata": (
            "application/json",
            json.dumps(metadata, ensure_ascii=False, separators=(",", ":")),
        )
    }
    if text is not None:
        blocks["conversion"] = "text/plain; charset=utf-8", text
    id_seed = f"{source_metadata['refers_to']} {source_metadata['source_block_digest']}"
    record_ids = {
        record_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {id_seed}').urn}>"
        for record_type in blocks
    }
    return [
        _build_derived_record(
            source_metadata, record_type, record_ids, media_type, block.encode()
        )
        for record_type, (media_type, block) in blocks.items()
    ]


def _extract_source_metadata(
    source: Message, response: Message | None, payload: bytes
) -> dict:
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    payload_matches = matches_digest(payload, payload_digest)
    if payload_matches is False and response:
        # Some crawlers compute the digest before decoding the transfer encoding.
        payload_matches = matches_digest(response.body, payload_digest)
    digest_checks = {matches_digest(source.body, block_digest), payload_matches} - {
        None
    }
    status = response.first_line.partition(" ")[2][:3] if response else ""
    return {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "http_status": int(status) if status.isdecimal() else None,
        "source_block_digest": block_digest or digest(source.body),
        "source_payload_digest": payload_digest or digest(payload),
        "digests_match": all(digest_checks) if digest_checks else None,
    }


def _convert_payload(
    message: Message, payload: bytes, max_inflated_bytes: int
) -> tuple[str | None, dict | None, str | None]:
    """Return a payload's text and HTML metadata, plus an error message if it was only partially decoded."""
    content_type = message.get("Content-Type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/html", "application/xhtml+xml", "text/plain"):
        return None, None, None
    try:
        content, error_message = (
            decompress_payload(
                payload, message.items("Content-Encoding"), max_inflated_bytes
            ),
            None,
        )
    except IncompleteContentError as error:
        if not error.content:
            raise
        content, error_message = error.content, str(error)
    return *_extract_text_and_metadata(content, content_type, media_type), error_message


def _extract_text_and_metadata(
    content: bytes, content_type: str, media_type: str
) -> tuple[str | None, dict | None]:
    """Extract the text of plain-text or HTML content, plus the title, meta tags and links for HTML."""
    if media_type == "text/plain":
        return decode_text(content, content_type), None
    if not media_type and not content[:1024].lstrip().lower().startswith(
        (b"<!doctype html", b"<html")
    ):
        return None, None
    document = Document(decode_text(content, content_type or "text/html"))
    return render(document), {
        "title": extract_title(document),
        "metas": [
            element.attributes for element in document.elements if element.tag == "meta"
        ],
        "links": [
            {
                "tag": element.tag,
                "url": element.attributes[_LINK_ATTRIBUTES[element.tag]],
            }
            for element in document.elements
            if _LINK_ATTRIBUTES.get(element.tag) in element.attributes
        ],
    }


def _build_derived_record(
    source_metadata: dict,
    record_type: str,
    record_ids: dict[str, str],
    media_type: str,
    block: bytes,
) -> dict:
    record_fields = {
        "record_type": record_type,
        "record_id": record_ids[record_type],
        "block_digest": digest(block),
        "content_length": len(block),
    }
    headers = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_ids[record_type]),
        ("WARC-Date", source_metadata["warc_date"]),
        ("WARC-Target-URI", source_metadata["target_uri"]),
        ("WARC-Refers-To", source_metadata["refers_to"]),
        (
            "WARC-Concurrent-To",
            record_ids.get("conversion") if record_type == "metadata" else None,
        ),
        (
            "WARC-Truncated",
            (
                "unspecified"
                if record_type == "conversion" and source_metadata["problem"]
                else None
            ),
        ),
        ("WARC-Block-Digest", record_fields["block_digest"]),
        ("WARC-Source-Block-Digest", source_metadata["source_block_digest"]),
        ("WARC-Source-Payload-Digest", source_metadata["source_payload_digest"]),
        ("Content-Type", media_type),
    ]
    return {**source_metadata, **record_fields, "record": format_record(headers, block)}
