"""Join predictions to realised returns. A prediction counts as evaluated when its ``error`` is not null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.numbers import same_sign
from tickloom.operators.recency import DEFAULT_WINDOW_HOURS, RecentWindow
from tickloom.operators.skew import HotKeys, find_hot_keys
from tickloom.plans.market.prices import (
    clean_asset_ticks,
    find_hot_assets,
    compute_forward_returns,
    normalize_and_filter_assets,
)
from tickloom.plans.models.predictions import last_logged
from tickloom.session import run_concurrently
from tickloom.sources.tables import load


def clean_predictions(prediction_log: DataFrame) -> DataFrame:
    """Normalize symbols and drop predictions with a missing asset or timestamp."""
    return normalize_and_filter_assets(prediction_log.filter(col("ts_utc").isNotNull()))


def join_actuals(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join predictions to realised returns on asset and exact timestamp, adding ``error`` and ``direction_hit``."""
    return predictions.join(
        actuals.drop("price_usd", "next_ts"), ["crypto", "ts_utc"], "left"
    ).withColumns(
        {
            "error": col("yhat") - col("actual_1h_ahead"),
            "direction_hit": same_sign("yhat", "actual_1h_ahead"),
        }
    )


def filter_evaluated(outcomes: DataFrame) -> DataFrame:
    """Keep the outcomes that have both a predicted and a realised return."""
    return outcomes.filter(col("error").isNotNull())


def compute_all_outcomes(
    prediction_log: DataFrame, ticks: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute the outcome of the latest version of every logged prediction."""
    return join_actuals(
        last_logged(clean_predictions(prediction_log)),
        compute_forward_returns(clean_asset_ticks(ticks), hot_keys),
    )


def compute_window_outcomes(
    predictions: DataFrame, ticks: DataFrame, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Compute outcomes within ``hours`` of each asset's latest prediction. Both inputs must have normalized symbols.

    Outcomes don't depend on earlier prices, so both inputs are filtered to the window before the shuffle.
    """
    window, hot_keys = run_concurrently(
        predictions.sparkSession,
        lambda: RecentWindow(predictions, hours),
        lambda: find_hot_keys(ticks),
    )
    return join_actuals(
        last_logged(window.keep(predictions)),
        compute_forward_returns(window.keep(ticks), hot_keys),
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged prediction with its realised return, its error and whether the direction was correct."""
    ticks = load(spark, data_dir, "market_ticks")
    return compute_all_outcomes(
        load(spark, data_dir, "prediction_log"), ticks, find_hot_assets(ticks)
    )
