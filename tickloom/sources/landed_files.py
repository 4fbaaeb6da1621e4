"""Ingest raw price responses, charts and feeds from a landing folder, one payload per file, at any depth.

Each payload metadata field is resolved from these sources, in order of precedence:

1. A *manifest*: a ``.jsonl`` file with one object per payload. ``file`` is the payload's path, relative to the
   manifest. The other keys are optional: ``kind``, ``id``, ``landed_at``, ``source``, ``http_status`` (null if
   there was no response), ``cryptos`` (the requested symbols), ``coin_id`` and ``span_days``.
2. Hive-style folders such as ``kind=chart``; likewise ``source``, ``http_status``, ``coin_id`` and ``span_days``.
3. The file itself. XML is a feed, JSON with a ``prices`` key is a chart, and other JSON is a price response.
   The landing time is its modification time, the source is its folder name, and a chart's coin is its file name.

Files with other extensions are ignored, so a writer can use a ``.part`` suffix until a file is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    explode,
    flatten,
    from_json,
    json_object_keys,
    length,
    lit,
    map_keys,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    split,
    substring,
    trim,
    try_validate_utf8,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType

from tickloom.functions.json_values import parse_object
from tickloom.operators.frames import conform_to_schema
from tickloom.operators.skew import LookupTable
from tickloom.schemas import BOOLEAN, INPUT_SCHEMAS, INT, LONG, TEXT, TIME, build_schema
from tickloom.sources.files import Location, normalize_path
from tickloom.sources.snapshots import HTTP_OK

# Payload kind -> (input table, id column, landing time column).
PAYLOAD_KINDS = {
    "snapshot": ("price_snapshots", "fetch_id", "fetched_at_utc"),
    "chart": ("chart_payloads", "payload_id", "fetched_at_utc"),
    "feed": ("feed_documents", "poll_id", "run_ts"),
}

_MANIFEST_LINE_SCHEMA = build_schema(
    file=TEXT,
    kind=TEXT,
    id=LONG,
    landed_at=TIME,
    source=TEXT,
    http_status=INT,
    cryptos=ArrayType(TEXT),
    coin_id=TEXT,
    span_days=INT,
)
DESCRIPTION_SCHEMA = build_schema(_MANIFEST_LINE_SCHEMA, has_status=BOOLEAN)

_IDS_PER_MILLISECOND = 1_000_000


def read_file_stream(folder: Location, files_per_batch: int | None = None) -> DataFrame:
    """Stream the ``path`` and ``body`` of files landing in a folder. Spark emits no row for an empty file.

    New files are picked up regardless of their age. A body that isn't valid UTF-8 is decoded as Latin-1.
    """
    if not folder.exists():
        raise FileNotFoundError(f"The folder {folder} is missing.")
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.{json,jsonl,xml,rss,rdf,atom}",
        "maxFileAge": "99999d",
    }
    options |= {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    schema = "path string, modificationTime timestamp, length long, content binary"
    body = coalesce(
        try_validate_utf8(col("content").cast("string")),
        decode("content", "ISO-8859-1"),
    )
    files = folder.spark.readStream.load(str(folder), "binaryFile", schema, **options)
    return files.select(
        normalize_path("_metadata.file_path").alias("path"), body.alias("body")
    )


def is_manifest() -> Column:
    """Return whether ``path`` points to a manifest."""
    return col("path").endswith(".jsonl")


def with_arrival_ids(files: DataFrame, ingested_files: DataFrame) -> DataFrame:
    """Add ``arrival_id``: ``arrived_at`` in nanoseconds, plus the file's offset within that millisecond.

    The ids increase with arrival time, and re-ingesting a folder produces the same ids.
    """
    ingested_counts = ingested_files.groupBy("arrived_at").count()
    offset = (
        row_number().over(Window.partitionBy("arrived_at").orderBy("path"))
        - 1
        + zeroifnull("count")
    )
    arrival_id = unix_millis("arrived_at") * _IDS_PER_MILLISECOND + offset
    return files.join(ingested_counts, "arrived_at", "left").select(
        *files.columns, arrival_id.alias("arrival_id")
    )


def parse_manifest_lines(manifests: DataFrame) -> DataFrame:
    """Parse each manifest line into a payload ``path`` and ``description``. An invalid line has a null ``path``."""
    lines = manifests.select(
        col("path").alias("manifest"), explode(split("body", r"\r?\n")).alias("line")
    )
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "misfit"}
    parsed = lines.filter(trim("line") != "").withColumn(
        "given",
        from_json("line", build_schema(_MANIFEST_LINE_SCHEMA, misfit=TEXT), options),
    )
    entry = col("given")
    is_valid = entry["misfit"].isNull() & (
        entry["kind"].isNull() | entry["kind"].isin(*PAYLOAD_KINDS)
    )
    path = when(
        is_valid, concat(regexp_replace("manifest", r"[^/]+\z", ""), entry["file"])
    )
    has_status = array_contains(json_object_keys("line"), "http_status")
    description = entry.dropFields("misfit").withField("has_status", has_status)
    return parsed.select(
        "manifest", "line", path.alias("path"), description.alias("description")
    )


def identify_payloads(files: DataFrame, folder: Location) -> DataFrame:
    """Resolve metadata from ``path``, ``body``, ``arrived_at``, ``arrival_id`` and a nullable ``description``."""
    entry, path = col("description"), col("path")
    relative_path = substring(path, len(folder.qualified()) + 1, length(path))

    def from_path(key: str) -> Column:
        return nullif(
            regexp_extract(relative_path, f"(?s).*/{key}=([^/]*)/", 1), lit("")
        )

    is_chart = col("body").rlike(r'"(?:prices|market_caps|total_volumes)"\s*:(?!\s*\{)')
    has_coin_id = coalesce(entry["coin_id"], from_path("coin_id")).isNotNull()
    inferred_kind = (
        when(~path.endswith(".json"), "feed")
        .when(has_coin_id | is_chart, "chart")
        .otherwise("snapshot")
    )
    inferred_status = coalesce(from_path("http_status").try_cast("int"), lit(HTTP_OK))
    metadata = {
        "kind": coalesce(
            entry["kind"],
            when(from_path("kind").isin(*PAYLOAD_KINDS), from_path("kind")),
            inferred_kind,
        ),
        "landed_id": coalesce(entry["id"], "arrival_id"),
        "landed_at": coalesce(entry["landed_at"], "arrived_at"),
        "source": coalesce(
            entry["source"],
            from_path("source"),
            regexp_extract(path, r"(?s).*/([^/=]+)/", 1),
        ),
        "http_status": when(entry["has_status"], entry["http_status"]).otherwise(
            inferred_status
        ),
        "cryptos": entry["cryptos"],
        "coin_id": coalesce(
            entry["coin_id"],
            from_path("coin_id"),
            regexp_extract(path, r"([^/]*)\.\w+\z", 1),
        ),
        "span_days": coalesce(
            entry["span_days"], from_path("span_days").try_cast("int")
        ),
    }
    return files.select(
        "path", "body", *(value.alias(name) for name, value in metadata.items())
    )


def select_payloads_by_kind(kind: str, payloads: DataFrame) -> DataFrame:
    """Filter identified payloads to one kind and conform them to its input table's schema."""
    table, id_col, time_col = PAYLOAD_KINDS[kind]
    selected = payloads.filter(col("kind") == kind).withColumnsRenamed(
        {"landed_id": id_col, "landed_at": time_col}
    )
    return conform_to_schema(selected, INPUT_SCHEMAS[table])


def with_symbols(snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """Fill null ``cryptos`` with the symbols of the configured assets that appear in the response body."""
    missing_symbols = snapshots.filter("cryptos IS NULL").drop("cryptos")
    if missing_symbols.isEmpty():
        return snapshots
    coins = explode(map_keys(parse_object("body", MapType(TEXT, TEXT)))).alias(
        "coin_id"
    )
    symbol_lookup = LookupTable(
        assets.dropna().groupBy("coin_id").agg(collect_list("crypto").alias("cryptos")),
        ["coin_id"],
    )
    matched = symbol_lookup.attach(
        missing_symbols.select("fetch_id", coins), spread_by=["fetch_id"]
    )
    inferred = matched.groupBy("fetch_id").agg(
        sort_array(flatten(collect_set("cryptos"))).alias("cryptos")
    )
    filled = missing_symbols.join(inferred, "fetch_id", "left").withColumn(
        "cryptos", coalesce("cryptos", array())
    )
    return snapshots.filter("cryptos IS NOT NULL").unionByName(filled)
