"""Batch and streaming ingestion of raw payload files. See ``sources.landed_files`` for the landing folder layout.

Writes the ``price_snapshots``, ``chart_payloads`` and ``feed_documents`` tables to the output folder, so the market
ingest, the backfill and the news ingest can use it as their input. Also writes the typed rows parsed from the
payloads, and quarantines the files that produce no rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.frames import union_all
from tickloom.operators.ranking import last_per_key
from tickloom.plans.market.quarantine import (
    find_bad_charts,
    bad_feeds,
    find_bad_snapshots,
)
from tickloom.schemas import (
    BAD_PAYLOAD_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIME,
    build_schema,
)
from tickloom.session import run_concurrently
from tickloom.sources import landed_files
from tickloom.sources.charts import parse_chart_points
from tickloom.sources.feed_dialects import any_feed_items
from tickloom.sources.feeds import feed_items
from tickloom.sources.files import Location
from tickloom.sources.landed_files import DESCRIPTION_SCHEMA, PAYLOAD_KINDS
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import computed_once
from tickloom.sources.snapshots import QUOTE_FIELDS, parse_snapshots
from tickloom.sources.tables import load_or_empty
from tickloom.sources.workspace import Workspace
from tickloom.streaming.runner import list_batch_files, start_foreach_batch

LANDED_ROW_SCHEMA = build_schema(
    build_schema(
        kind=TEXT,
        landed_id=LONG,
        item_no=INT,
        crypto=TEXT,
        landed_at=TIME,
        source=TEXT,
        ts_utc=TIME,
        coin_id=TEXT,
    ),
    **dict.fromkeys(QUOTE_FIELDS.values(), DOUBLE),
    **dict.fromkeys(("title", "link", "summary"), TEXT),
)

_STAGE = "file_intake"
_FILE_SCHEMA = build_schema(path=TEXT, arrived_at=TIME, arrival_id=LONG)
_CUMULATIVE_COUNTERS = (
    "files_seen",
    "files_kept",
    "files_quarantined",
    "rows_written",
    "bad_manifest_lines",
)


def landed_row_table(workspace: Workspace) -> Table:
    """Return the table with one typed row per asset quote, chart point and feed item."""
    return workspace.table(
        "landed_rows",
        LANDED_ROW_SCHEMA,
        split_by="landed_at",
        order=["kind", "landed_id"],
    )


def quarantined_file_table(workspace: Workspace) -> Table:
    """Return the table of files that produced no data, including empty files, with their body and rejection reason."""
    return workspace.table(
        "quarantine/files",
        build_schema(BAD_PAYLOAD_SCHEMA, path=TEXT),
        split_by="landed_at",
    )


def start_file_intake(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    await_manifests: bool = False,
    any_dialect: bool = False,
) -> StreamingQuery:
    """Start a stream that ingests each raw JSON and XML file exactly once and writes a status record per batch.

    Assets are loaded from ``data_dir``. With ``await_manifests``, a file stays pending until it has a manifest entry,
    so the two can arrive in either order. Otherwise it is ingested immediately with the metadata available.
    ``any_dialect`` also accepts Atom, RSS 1.0 and malformed feeds. Source files are never modified.
    """
    landing = Location(spark, landing_dir)
    processor = _IntakeProcessor(
        landing, data_dir, Workspace(spark, output_dir), await_manifests, any_dialect
    )
    return start_foreach_batch(
        landed_files.read_file_stream(landing, files_per_batch),
        processor.step,
        output_dir,
        _STAGE,
        every,
    )


def take_in_files(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    await_manifests: bool = False,
    any_dialect: bool = False,
) -> dict:
    """Ingest the raw JSON and XML files that no previous run or stream has processed, and return the counts.

    Options are the same as for ``start_file_intake``. This job and the stream can be run alternately.
    """
    workspace = Workspace(spark, output_dir)
    query = start_file_intake(
        spark,
        landing_dir,
        data_dir,
        output_dir,
        None,
        None,
        await_manifests,
        any_dialect,
    )
    query.awaitTermination()
    batch_count = sum(
        "addBatch" in progress.durationMs for progress in query.recentProgress
    )
    statuses = workspace.statuses(_STAGE, last=batch_count)
    return {
        name: sum(status[name] for status in statuses) for name in _CUMULATIVE_COUNTERS
    }


class _IntakeProcessor:
    """Processes each micro-batch of files. Every write carries the batch's commit marker, so replays are idempotent."""

    def __init__(
        self,
        landing: Location,
        data_dir: str,
        workspace: Workspace,
        await_manifests: bool,
        any_dialect: bool,
    ) -> None:
        self.landing = landing
        self.data_dir = data_dir
        self.workspace = workspace
        self.awaits = await_manifests
        self.any_dialect = any_dialect
        self.register = workspace.table(
            "state/landed_files",
            build_schema(_FILE_SCHEMA, batch=LONG),
            split_by="arrived_at",
        )
        self.waiting = workspace.table(
            "state/waiting_files",
            build_schema(_FILE_SCHEMA, body=TEXT, description=DESCRIPTION_SCHEMA),
        )
        self.bad_lines = workspace.table(
            "quarantine/manifest_lines", build_schema(manifest=TEXT, line=TEXT)
        )

    def step(self, batch_df: DataFrame, mark: CommitMarker) -> None:
        """Join the batch's files to their manifest entries, publish those that are ready, and store the rest as pending."""
        if self.waiting.has_seen(mark):
            return
        batch_files = list_batch_files(self.workspace.folder, _STAGE, mark.position)
        registered_files = self.register.read(
            self.register.parts_of(batch_files) if self.register.exists() else ()
        )
        files_df = landed_files.with_arrival_ids(
            batch_files, registered_files.filter(col("batch") != mark.position)
        )
        is_ready = col("arrival_id").isNotNull() & (
            col("description").isNotNull() | lit(not self.awaits)
        )

        with computed_once(files_df.join(batch_df.hint("merge"), "path", "left")) as (
            incoming_df,
            _,
        ):
            manifest_df = landed_files.parse_manifest_lines(
                incoming_df.filter(landed_files.is_manifest())
            )
            with computed_once(
                self._paired(
                    incoming_df.filter(~landed_files.is_manifest()), manifest_df
                )
            ) as (joined_df, path_count):
                counts, bad_line_counts, _ = run_concurrently(
                    self.workspace.spark,
                    lambda: self._publish(
                        landed_files.identify_payloads(
                            joined_df.filter(is_ready), self.landing
                        ),
                        mark,
                    ),
                    lambda: self.bad_lines.append(
                        manifest_df.filter("path IS NULL"), mark, tally={}
                    ),
                    lambda: self.register.append(
                        incoming_df.withColumn(
                            "batch", lit(mark.position).cast("long")
                        ),
                        mark,
                    ),
                )
                counts |= {
                    "files_waiting": path_count - counts["files_seen"],
                    "bad_manifest_lines": bad_line_counts["rows"],
                }
                self.workspace.record_status(_STAGE, ok=None, mark=mark, **counts)
                self.waiting.replace(joined_df.filter(~is_ready), mark=mark)

    def _paired(self, files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
        """Full outer join files to the latest manifest entry per path, including pending rows from earlier batches."""
        pending_df = self.waiting.read()
        files_df = union_all(
            files_df, pending_df.filter("arrival_id IS NOT NULL").drop("description")
        )
        manifest_entries = union_all(
            manifest_df.filter("path IS NOT NULL"),
            pending_df.filter("arrival_id IS NULL"),
        )
        latest_entries = last_per_key(
            manifest_entries, ["path"], ["manifest", "line"]
        ).select("path", "description")
        return files_df.join(latest_entries, "path", "full")

    def _publish(self, payloads: DataFrame, mark: CommitMarker) -> dict[str, int]:
        spark = self.workspace.spark
        assets = load_or_empty(spark, self.data_dir, "assets")
        snapshots, charts, feeds = (
            landed_files.select_payloads_by_kind(kind, payloads)
            for kind in PAYLOAD_KINDS
        )
        snapshots = landed_files.with_symbols(snapshots, assets)

        def write_parsed_rows() -> dict[str, int]:
            points = parse_chart_points(charts).withColumnsRenamed(
                {"point_no": "item_no", "point_ts": "ts_utc"}
            )
            items = any_feed_items(feeds) if self.any_dialect else feed_items(feeds)
            parsed_dfs = (
                parse_snapshots(snapshots, assets).withColumn("item_no", lit(0)),
                points,
                items,
            )
            return landed_row_table(self.workspace).append(
                union_all(*map(_to_landed_rows, PAYLOAD_KINDS, parsed_dfs)),
                mark,
                tally={},
            )

        def quarantine_bad_files() -> dict[str, int]:
            bad_payloads = union_all(
                find_bad_snapshots(snapshots),
                find_bad_charts(charts),
                bad_feeds(feeds, self.any_dialect),
            )
            paths_df = payloads.groupBy("kind", "landed_id").agg(
                F.min("path").alias("path")
            )
            return quarantined_file_table(self.workspace).append(
                bad_payloads.join(paths_df, ["kind", "landed_id"]), mark, tally={}
            )

        def write_raw_payloads(kind: str, rows: DataFrame) -> dict[str, int]:
            return self.workspace.payloads(PAYLOAD_KINDS[kind][0]).append(
                rows, mark, tally={}
            )

        payload_writers = (
            partial(write_raw_payloads, *args)
            for args in zip(PAYLOAD_KINDS, (snapshots, charts, feeds))
        )
        row_count, quarantined_count, *file_counts = (
            counts["rows"]
            for counts in run_concurrently(
                spark, write_parsed_rows, quarantine_bad_files, *payload_writers
            )
        )
        return {
            "files_seen": sum(file_counts),
            "files_kept": sum(file_counts) - quarantined_count,
            "files_quarantined": quarantined_count,
            "rows_written": row_count,
        }


def _to_landed_rows(kind: str, rows: DataFrame) -> DataFrame:
    _, id_col, timestamp_col = PAYLOAD_KINDS[kind]
    return rows.withColumnsRenamed(
        {id_col: "landed_id", timestamp_col: "landed_at"}
    ).withColumn("kind", lit(kind))
