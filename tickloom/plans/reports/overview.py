"""Overview page data with one row per asset, as raw metrics and as display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.display import minute_text, format_number, percent_text
from tickloom.functions.labels import direction, signal_strength_label
from tickloom.functions.numbers import finite
from tickloom.operators.ranking import last_per_key
from tickloom.operators.recency import DEFAULT_WINDOW_HOURS
from tickloom.plans.evaluation.outcomes import clean_predictions
from tickloom.plans.features.serving import build_latest_features, choose_recent_hours
from tickloom.plans.market.recent import compute_summary_metrics
from tickloom.plans.reports.mood import SHARE_COLUMNS, with_latest_sentiment
from tickloom.session import run_concurrently
from tickloom.sources.tables import load_or_empty


def build_overview(
    ticks: DataFrame,
    prediction_log: DataFrame,
    news: DataFrame,
    hours: int = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Reduce each input to one row per asset, then left join. Unmatched assets are kept with nulls."""
    spark = ticks.sparkSession
    summary_metrics, features = run_concurrently(
        spark,
        lambda: compute_summary_metrics(ticks, hours),
        lambda: build_latest_features(
            ticks, recent_hours=choose_recent_hours(spark, ticks.count())
        ),
    )
    latest_predictions = last_per_key(
        clean_predictions(prediction_log), ["crypto"], ["ts_utc", "seq"]
    ).select(
        "crypto",
        col("ts_utc").alias("prediction_ts"),
        finite("yhat").alias("yhat"),
        "yhat_type",
        "model_name",
    )
    overview = (
        summary_metrics.drop("window_rows")
        .join(features.select("crypto", "ma_6", "vol_6"), "crypto", "left")
        .join(latest_predictions, "crypto", "left")
        .withColumns(
            {
                "direction": direction("yhat"),
                "strength": signal_strength_label("yhat", "recent_vol"),
            }
        )
    )
    return with_latest_sentiment(overview, news).drop(*SHARE_COLUMNS)


def format_cards(overview: DataFrame) -> DataFrame:
    """Format the overview metrics as display text, using a dash for missing values."""
    return overview.select(
        "crypto",
        format_number("latest_price", 2, prefix="$").alias("price_text"),
        minute_text("latest_ts").alias("latest_text"),
        percent_text("last_return").alias("return_text"),
        percent_text("yhat").alias("yhat_text"),
        minute_text("prediction_ts").alias("prediction_text"),
        format_number("ma_6", 2).alias("ma_6_text"),
        format_number("vol_6", 6).alias("vol_6_text"),
        format_number("sentiment_score", 3).alias("score_text"),
        format_number("sentiment_index", 0, suffix="/100").alias("index_text"),
    )


def overview_report(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Report price, volatility, features, latest prediction and sentiment per asset. Missing tables count as empty."""
    ticks = load_or_empty(spark, data_dir, "market_ticks")
    news = load_or_empty(spark, data_dir, "news_history")
    prediction_log = load_or_empty(
        spark, data_dir, "prediction_log", fallback="predictions_latest"
    )
    return build_overview(ticks, prediction_log, news, hours)


def overview_display_cards(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Return the overview report formatted as display text for each asset's cards."""
    return format_cards(overview_report(spark, data_dir, hours))
