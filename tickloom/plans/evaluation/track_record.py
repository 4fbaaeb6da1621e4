"""Recent and rolling prediction accuracy per asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tickloom.functions.display import format_number, percent_text
from tickloom.functions.metrics import error_metrics
from tickloom.operators.ranking import top_per_key
from tickloom.operators.recency import DEFAULT_WINDOW_HOURS, validate_window
from tickloom.operators.running import compute_rolling_sums
from tickloom.plans.evaluation.outcomes import (
    compute_all_outcomes,
    clean_predictions,
    filter_evaluated,
    compute_window_outcomes,
)
from tickloom.plans.market.prices import clean_asset_ticks, find_hot_assets
from tickloom.sources.tables import load, load_or_empty

LISTED_PREDICTIONS = 20

_SERIES_KEYS = ("crypto", "model_name", "yhat_type")


def _load_window_outcomes(spark: SparkSession, data_dir: str, hours: int) -> DataFrame:
    """Load recent outcomes from the prediction log, falling back to the latest predictions if no log exists."""
    prediction_log = load_or_empty(
        spark, data_dir, "prediction_log", fallback="predictions_latest"
    )
    ticks = load_or_empty(spark, data_dir, "market_ticks")
    return compute_window_outcomes(
        clean_predictions(prediction_log), clean_asset_ticks(ticks), hours
    )


def compute_asset_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute the prediction count, evaluated count, hit rate and MAE per asset, across all models."""
    metrics = error_metrics("yhat", "actual_1h_ahead", "evaluated", "hit_rate", "mae")
    return outcomes.groupBy("crypto").agg(
        count("*").alias("points_in_window"), *metrics
    )


def compute_rolling_metrics(
    prediction_log: DataFrame, ticks: DataFrame, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Compute each series' count, hit rate and MAE over the trailing ``hours`` at every evaluated prediction."""
    # A series has at most one evaluated prediction per price, so only assets with many ticks can be hot.
    hot_keys = find_hot_assets(ticks)
    metric_cols = {
        "evaluated": lit(1),
        "hits": col("direction_hit").cast("int"),
        "miss": F.abs("error"),
    }
    evaluated_df = filter_evaluated(
        compute_all_outcomes(prediction_log, ticks, hot_keys)
    ).withColumns(metric_cols)
    return compute_rolling_sums(
        evaluated_df, _SERIES_KEYS, list(metric_cols), validate_window(hours), hot_keys
    ).select(
        *_SERIES_KEYS,
        "ts_utc",
        "evaluated",
        (col("hits") / col("evaluated")).alias("hit_rate"),
        (col("miss") / col("evaluated")).alias("mae"),
    )


def format_metric_cards(metrics_df: DataFrame) -> DataFrame:
    """Format each asset's metrics as display text, with a dash for missing values."""
    return metrics_df.select(
        "crypto",
        percent_text("hit_rate", 1).alias("hit_rate_text"),
        format_number("mae", 6).alias("mae_text"),
        col("evaluated").cast("string").alias("evaluated_text"),
    )


def track_record_report(
    spark: SparkSession,
    data_dir: str,
    hours: int = DEFAULT_WINDOW_HOURS,
    as_text: bool = False,
) -> DataFrame:
    """Return each asset's directional hit rate and MAE over its last ``hours``, as numbers or display text."""
    metrics_df = compute_asset_metrics(_load_window_outcomes(spark, data_dir, hours))
    return format_metric_cards(metrics_df) if as_text else metrics_df


def track_record_series(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Return all evaluated predictions in each asset's window, for the predicted vs. realised charts."""
    return filter_evaluated(_load_window_outcomes(spark, data_dir, hours))


def recent_evaluated_predictions(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Return the 20 most recent evaluated predictions for each asset."""
    newest_first = [desc("ts_utc"), desc("seq")]
    series = track_record_series(spark, data_dir, hours)
    latest_df = top_per_key(
        series, ["crypto"], newest_first, LISTED_PREDICTIONS, "list_no"
    )
    return latest_df.select(
        "crypto",
        "list_no",
        "ts_utc",
        "yhat",
        "actual_1h_ahead",
        "error",
        "model_name",
        "yhat_type",
    )


def rolling_track_record(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Return each model's rolling hit rate and MAE per asset over the full history."""
    return compute_rolling_metrics(
        load(spark, data_dir, "prediction_log"),
        load(spark, data_dir, "market_ticks"),
        hours,
    )
