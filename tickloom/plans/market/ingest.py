"""Ingest landed price responses into the market history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.numbers import finite_columns
from tickloom.operators.frames import union_all
from tickloom.operators.ranking import last_per_key
from tickloom.plans.market.quarantine import find_bad_snapshots, set_aside
from tickloom.schemas import MARKET_NUMERIC_COLUMNS
from tickloom.session import run_concurrently
from tickloom.sources.ledger import IngestLedger
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.snapshots import parse_snapshots
from tickloom.sources.tables import find, load
from tickloom.sources.workspace import Workspace


def merge_market_rows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge and deduplicate rows by timestamp and symbol, keeping the latest by ``fetch_id``, then ``seq``.

    The entire latest row is kept, even if it has no price. NaN and infinite values become null.
    """
    combined = union_all(stored, fresh)
    order_columns = [name for name in ("fetch_id", "seq") if name in combined.columns]
    return last_per_key(combined, ["ts_utc", "crypto"], order_columns).withColumns(
        finite_columns(*MARKET_NUMERIC_COLUMNS)
    )


def response_ledger(workspace: Workspace) -> IngestLedger:
    """Return the ledger that tracks which price responses have been merged into the market history."""
    return IngestLedger(workspace, "price_snapshots", workspace.market_history)


def ingest_snapshots(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Upsert unprocessed price responses into ``market_history`` and ``market_latest``.

    The first run seeds the history from the input's ``market_ticks``, if present. Later runs parse only
    new responses, regardless of arrival order, and rewrite only the affected days. Failed fetches are
    quarantined. An interrupted run is safe to retry.
    """
    workspace = Workspace(spark, output_dir)
    landed_snapshots = load(spark, input_dir, "price_snapshots")
    if batch := response_ledger(workspace).claim(
        landed_snapshots, "fetch_id", "fetched_at_utc"
    ):
        snapshots, commit_marker = batch
        new_rows, _ = run_concurrently(
            spark,
            lambda: materialize(
                parse_snapshots(snapshots, load(spark, input_dir, "assets"))
            ),
            lambda: set_aside(workspace.bad_payloads, find_bad_snapshots(snapshots)),
        )
        workspace.market_latest.upsert(new_rows, _get_latest_responses)
        workspace.market_history.upsert(
            new_rows,
            merge_market_rows,
            find(spark, input_dir, "market_ticks"),
            commit_marker,
        )
    return workspace.record_status(
        "market",
        ok=None,
        ts_utc=f"{datetime.now(timezone.utc):%Y-%m-%dT%H}:00:00Z",
        **workspace.row_counts("market_latest", "market_history"),
    )


def _get_latest_responses(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return last_per_key(
        union_all(stored.dropna(subset="fetch_id"), fresh),
        ["crypto"],
        ["fetch_id", "fetched_at_utc"],
    )


def snapshot_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid price response into one typed row per requested symbol, including symbols it omits."""
    return parse_snapshots(
        load(spark, data_dir, "price_snapshots"), load(spark, data_dir, "assets")
    )


def market_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed price responses and return the resulting market history."""
    output_dir = create_scratch_folder(spark)
    ingest_snapshots(spark, data_dir, output_dir)
    return Workspace(spark, output_dir).market_history.read()
