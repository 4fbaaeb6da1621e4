"""Entry points for running the live pipeline. All are safe to interrupt at any point and rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.plans.features.examples import MODEL_INPUTS
from tickloom.plans.features.serving import build_features, choose_recent_hours
from tickloom.plans.market.backfill import backfill_history
from tickloom.plans.market.ingest import ingest_snapshots
from tickloom.plans.models.input_check import require_inputs
from tickloom.plans.models.predictions import predict
from tickloom.plans.models.training import train_model
from tickloom.plans.news.ingest import ingest_feeds
from tickloom.session import run_concurrently
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.workspace import Workspace


def run_cycle(
    spark: SparkSession, input_dir: str, output_dir: str, model_dir: str | None = None
) -> dict:
    """Ingest the landed prices, rebuild the features and generate predictions.

    ``model_dir`` defaults to ``output_dir`` if a model was trained there, and otherwise to
    ``input_dir``. Every stage publishes complete tables and is idempotent.
    """
    if model_dir is None:
        model_dir = (
            output_dir if Workspace(spark, output_dir).bundles.names() else input_dir
        )
    history_row_count = ingest_snapshots(spark, input_dir, output_dir)[
        "market_history_rows"
    ]
    build_features(
        spark, output_dir, output_dir, choose_recent_hours(spark, history_row_count)
    )
    return predict(spark, input_dir, model_dir, output_dir)


def run_all_stages(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Run the hourly cycle and news ingestion concurrently, as they share no tables. Returns the cycle's status."""
    status, _ = run_concurrently(
        spark,
        lambda: run_cycle(spark, input_dir, output_dir),
        lambda: ingest_feeds(spark, input_dir, output_dir),
    )
    return status


def bootstrap(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Initialize an empty folder using only price charts: backfill, train, validate the inputs, and predict.

    Every run repeats the backfill until a model has been saved, so a run with insufficient history can be
    retried once more charts have landed. After that, reruns reuse the existing history and model.
    """
    workspace = Workspace(spark, output_dir)

    def train_if_missing() -> None:
        if not workspace.bundles.names():
            train_model(spark, output_dir, output_dir, by_time=True)

    if not (workspace.bundles.names() and workspace.market_latest.exists()):
        backfill_history(spark, input_dir, output_dir)
    run_concurrently(
        spark, train_if_missing, lambda: build_features(spark, output_dir, output_dir)
    )
    require_inputs(spark, output_dir, workspace.features_latest.path)
    return predict(spark, output_dir, output_dir, output_dir)


def _read_scored_features(workspace: Workspace) -> DataFrame:
    features = workspace.features_latest.read().select(
        "crypto", "ts_utc", *MODEL_INPUTS
    )
    return features.join(workspace.predictions_latest.read(), ["crypto", "ts_utc"])


def hourly_live_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly cycle on the landed price responses and return one new prediction per asset with its features."""
    output_dir = create_scratch_folder(spark)
    run_cycle(spark, data_dir, output_dir)
    return _read_scored_features(Workspace(spark, output_dir))


def cold_start_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an installation from the landed charts and return its first predictions with train and test sizes."""
    output_dir = create_scratch_folder(spark)
    bootstrap(spark, data_dir, output_dir)
    workspace = Workspace(spark, output_dir)
    [train_status] = workspace.statuses("train", last=1)
    split_sizes = {
        name: lit(train_status[name]).cast("long") for name in ("n_train", "n_test")
    }
    return (
        _read_scored_features(workspace)
        .drop("yhat_type", "model_name")
        .withColumns(split_sizes)
    )
