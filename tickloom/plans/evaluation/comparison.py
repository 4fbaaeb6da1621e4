"""Model comparison reports over the full prediction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, percentile_approx

from tickloom.functions.labels import direction, signal_strength_label
from tickloom.functions.metrics import error_metrics
from tickloom.functions.numbers import fraction_where
from tickloom.functions.times import utc_date
from tickloom.plans.evaluation.outcomes import (
    clean_predictions,
    filter_evaluated,
    join_actuals,
    prediction_outcomes,
)
from tickloom.plans.market.prices import (
    QUANTILE_ACCURACY,
    clean_asset_ticks,
    find_hot_assets,
)
from tickloom.plans.market.recent import compute_volatility_history
from tickloom.plans.models.predictions import last_logged
from tickloom.sources.tables import load

ERROR_QUANTILES = {"error_p05": 0.05, "error_p50": 0.5, "error_p95": 0.95}


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics, R-squared and hit rate per model and target, plus the MAE of a zero-prediction baseline."""
    metrics = error_metrics(
        "yhat",
        "actual_1h_ahead",
        "evaluated",
        "mae",
        "rmse",
        "bias",
        "r2",
        "hit_rate",
        "zero_mae",
    )
    outcomes = prediction_outcomes(spark, data_dir)
    return outcomes.groupBy("model_name", "yhat_type").agg(
        count("*").alias("predictions"), *metrics
    )


def forecast_error_bands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th error percentiles per model and UTC day."""
    bands = (
        filter_evaluated(prediction_outcomes(spark, data_dir))
        .groupBy("model_name", utc_date("ts_utc").alias("utc_date"))
        .agg(
            count("*").alias("evaluated"),
            percentile_approx(
                "error", list(ERROR_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    return bands.withColumns(
        {name: col("found")[i] for i, name in enumerate(ERROR_QUANTILES)}
    ).drop("found")


def signal_strength_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates by model, direction and signal strength, labelling strength with point-in-time volatility."""
    ticks = load(spark, data_dir, "market_ticks")
    volatility_df = compute_volatility_history(
        clean_asset_ticks(ticks), find_hot_assets(ticks)
    )
    signals = filter_evaluated(
        join_actuals(
            last_logged(clean_predictions(load(spark, data_dir, "prediction_log"))),
            volatility_df,
        )
    )
    return signals.groupBy(
        "model_name",
        direction("yhat").alias("direction"),
        signal_strength_label("yhat", "recent_vol").alias("strength"),
    ).agg(
        count("*").alias("signals"),
        fraction_where("direction_hit").alias("hit_rate"),
        avg("actual_1h_ahead").alias("mean_actual"),
    )
