"""Streaming inference on incoming price snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.series import asset_time_window
from tickloom.plans.features.definitions import LOOKBACK_ROWS, with_features
from tickloom.plans.market.ingest import merge_market_rows
from tickloom.plans.market.prices import hourly_closes
from tickloom.plans.market.quarantine import find_bad_snapshots, set_aside
from tickloom.plans.models.bundles import Bundle, get_current_bundle
from tickloom.plans.models.scoring import score
from tickloom.session import run_concurrently
from tickloom.sources.published import CommitMarker
from tickloom.sources.scratch import computed_once, create_scratch_folder
from tickloom.sources.snapshots import parse_snapshots
from tickloom.sources.tables import find, load
from tickloom.sources.workspace import Workspace
from tickloom.streaming.day_index import DayIndex
from tickloom.streaming.runner import (
    with_cached_batch,
    read_stream,
    start_foreach_batch,
)


def start_live_predictions(
    snapshots: DataFrame,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    model_dir: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts price snapshots into the history and recomputes predictions for the affected hours.

    ``data_dir`` contains the assets, the ``market_ticks`` that seed the history, and the saved models
    unless ``model_dir`` is given. A refetch updates the predictions that depend on it, and a refetch
    without a price retracts its hour's prediction. Failed fetches are quarantined.
    """
    spark = snapshots.sparkSession
    workspace = Workspace(spark, output_dir)
    history_table = workspace.market_history
    seed = find(spark, data_dir, "market_ticks")
    day_index = DayIndex(
        workspace, "prediction_days", history_table, hourly_closes, before=LOOKBACK_ROWS
    )

    def upsert_and_rescore(
        incoming_df: DataFrame, bundle: Bundle, mark: CommitMarker
    ) -> None:
        history_table.upsert(incoming_df, merge_market_rows, seed, mark)
        with day_index.scope(incoming_df) as scope:
            hourly_df = hourly_closes(
                scope.context(history_table), (count("fetch_id") > 0).alias("fetched")
            )
            predictions_df = score(
                with_features(hourly_df, asset_time_window()).filter("fetched"), bundle
            )
            scope.replace(workspace.live_predictions, predictions_df, mark)

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        bundle, parsed_df, _ = run_concurrently(
            spark,
            lambda: get_current_bundle(
                load(spark, model_dir or data_dir, "model_bundles")
            ),
            lambda: parse_snapshots(batch_df, load(spark, data_dir, "assets")),
            lambda: set_aside(workspace.bad_payloads, find_bad_snapshots(batch_df)),
        )
        with computed_once(parsed_df) as (incoming_df, row_count):
            upsert_and_rescore(incoming_df, bundle, mark)
        workspace.record_status(
            "predict_stream",
            bundle.applicable,
            mark,
            market_rows=row_count,
            model=bundle.model_name,
        )

    return start_foreach_batch(
        snapshots,
        with_cached_batch(process_batch),
        output_dir,
        "live_predictions",
        every,
    )


def stream_live_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all price snapshots into the stored history and return the final predictions."""
    output_dir = create_scratch_folder(spark)
    start_live_predictions(
        read_stream(spark, data_dir, "price_snapshots"), data_dir, output_dir
    ).awaitTermination()
    return Workspace(spark, output_dir).live_predictions.read()
