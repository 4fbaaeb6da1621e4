"""Quarantine landed payloads that yield no data, so they do not fail jobs and can be inspected later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from tickloom.functions.columns import with_pushdown_barrier
from tickloom.operators.frames import conform_to_schema, union_all
from tickloom.schemas import BAD_PAYLOAD_SCHEMA
from tickloom.session import run_concurrently
from tickloom.sources.charts import chart_rejection_reason
from tickloom.sources.feed_dialects import any_feed_rejection_reason
from tickloom.sources.feeds import feed_rejection_reason
from tickloom.sources.published import Table
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.snapshots import snapshot_rejection_reason
from tickloom.sources.tables import load_or_empty
from tickloom.sources.workspace import Workspace


def _to_quarantine_rows(
    payloads: DataFrame, kind: str, id_column: str, ts_column: str, reason: Column
) -> DataFrame:
    rejected = payloads.withColumn("reason", with_pushdown_barrier(reason)).filter(
        col("reason").isNotNull()
    )
    renamed = rejected.withColumnsRenamed(
        {id_column: "landed_id", ts_column: "landed_at"}
    )
    return conform_to_schema(renamed.withColumn("kind", lit(kind)), BAD_PAYLOAD_SCHEMA)


def find_bad_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return failed price responses with their rejection reasons."""
    return _to_quarantine_rows(
        snapshots, "snapshot", "fetch_id", "fetched_at_utc", snapshot_rejection_reason()
    )


def find_bad_charts(charts: DataFrame) -> DataFrame:
    """Return charts that cannot be parsed or contain no prices, with their rejection reasons."""
    return _to_quarantine_rows(
        charts, "chart", "payload_id", "fetched_at_utc", chart_rejection_reason()
    )


def bad_feeds(feeds: DataFrame, any_dialect: bool = False) -> DataFrame:
    """Return feeds that cannot be parsed or contain no items, with their rejection reasons.

    Feeds must be RSS 2.0 unless ``any_dialect`` is set.
    """
    return _to_quarantine_rows(
        feeds,
        "feed",
        "poll_id",
        "run_ts",
        any_feed_rejection_reason() if any_dialect else feed_rejection_reason(),
    )


def set_aside(quarantine_table: Table, bad_payloads: DataFrame) -> None:
    """Insert bad payloads into a quarantine table, skipping any that are already present."""
    quarantine_table.upsert(
        bad_payloads,
        lambda stored, incoming: stored.unionByName(
            incoming.join(stored, ["kind", "landed_id"], "left_anti")
        ),
    )


def quarantine_payloads(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Validate all landed responses, charts and feeds, and quarantine invalid payloads with their bodies.

    Feeds use a separate table so that the market and news jobs can run concurrently.
    """
    workspace = Workspace(spark, output_dir)
    bad_price_payloads = union_all(
        find_bad_snapshots(load_or_empty(spark, input_dir, "price_snapshots")),
        find_bad_charts(load_or_empty(spark, input_dir, "chart_payloads")),
    )
    bad_feed_payloads = bad_feeds(load_or_empty(spark, input_dir, "feed_documents"))
    run_concurrently(
        spark,
        lambda: set_aside(workspace.bad_payloads, bad_price_payloads),
        lambda: set_aside(workspace.bad_feeds, bad_feed_payloads),
    )


def failed_fetch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payloads that yield no data, and list them with their rejection reason and body length."""
    output_dir = create_scratch_folder(spark)
    quarantine_payloads(spark, data_dir, output_dir)
    workspace = Workspace(spark, output_dir)
    quarantined = union_all(workspace.bad_payloads.read(), workspace.bad_feeds.read())
    return quarantined.withColumn("body_chars", length("body").cast("long")).drop(
        "http_status", "body"
    )
