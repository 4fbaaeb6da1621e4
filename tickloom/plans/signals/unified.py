"""The unified table of hourly market features and news sentiment, and the reports derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.labels import sentiment_bucket
from tickloom.functions.numbers import fraction_where
from tickloom.functions.text import GENERAL_TAG
from tickloom.functions.times import epoch_hour
from tickloom.operators.series import asset_time_window
from tickloom.operators.skew import LookupTable
from tickloom.plans.features.definitions import TARGET
from tickloom.plans.features.serving import build_feature_history
from tickloom.plans.news.tallies import normalize_news
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace

SENTIMENT_FEATURES = ("sentiment_1h", "sentiment_24h")
NEWS_WINDOW_HOURS = 24

MAX_LAG_HOURS = 6
MIN_PAIRS = 3
# A series whose range is within this tolerance is treated as constant, so its correlation is undefined.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def with_sentiment(features: DataFrame, news: DataFrame) -> DataFrame:
    """Add the news count and mean sentiment for each row's hour and for the 24 clock hours ending with it.

    News is pre-aggregated by tag and hour, and only those aggregates are exploded across the rolling window.
    Each row then needs two lookups (its asset tag and the general tag), regardless of the number of items.
    """
    scored_news = normalize_news(news).dropna(subset=["crypto", "ts_utc", "sentiment"])
    by_hour = scored_news.groupBy("crypto", epoch_hour("ts_utc").alias("published"))
    hourly_totals = materialize(
        by_hour.agg(count("*").alias("items"), F.sum("sentiment").alias("total"))
    )
    published_hour = col("published")
    is_current_hour = published_hour == col("hour")
    window_sums = struct(
        F.sum(when(is_current_hour, col("items"))).alias("items_1h"),
        F.sum(when(is_current_hour, col("total"))).alias("total_1h"),
        F.sum("items").alias("items_24h"),
        F.sum("total").alias("total_24h"),
    )
    tag_totals = (
        hourly_totals.withColumn(
            "hour",
            explode(sequence(published_hour, published_hour + NEWS_WINDOW_HOURS - 1)),
        )
        .groupBy("crypto", "hour")
        .agg(window_sums.alias("own"))
    )
    general_totals = tag_totals.filter(col("crypto") == GENERAL_TAG).select(
        "hour", col("own").alias("general")
    )

    def sum_asset_and_general(field: str) -> Column:
        return zeroifnull(col("own")[field]) + zeroifnull(col("general")[field])

    metric_cols = (
        column
        for period in ("1h", "24h")
        for column in (
            sum_asset_and_general(f"items_{period}").alias(f"news_count_{period}"),
            try_divide(
                sum_asset_and_general(f"total_{period}"),
                sum_asset_and_general(f"items_{period}"),
            ).alias(f"sentiment_{period}"),
        )
    )
    hourly_features = features.withColumn("hour", epoch_hour("ts_utc"))
    hourly_features = hourly_features.join(
        tag_totals.filter(col("crypto") != GENERAL_TAG), ["crypto", "hour"], "left"
    )
    return (
        LookupTable(general_totals, ["hour"])
        .attach(hourly_features, spread_by=["crypto"], how="left")
        .select(*features.columns, *metric_cols)
    )


def unified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly feature rows with sentiment metrics and the target (the return in the symbol's next row)."""
    features = build_feature_history(load(spark, data_dir, "market_ticks"))
    labelled = features.withColumn(TARGET, lead("return_1h").over(asset_time_window()))
    return with_sentiment(labelled, load(spark, data_dir, "news_history"))


def build_unified_features(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the unified features without the target, so no value depends on a later hour."""
    return Workspace(spark, output_dir).publish(
        "unified_features", unified_rows(spark, input_dir).drop(TARGET)
    )


def compute_lagged_correlations(
    features: DataFrame, max_lag: int = MAX_LAG_HOURS
) -> DataFrame:
    """For each symbol and lag, correlate hourly sentiment with the return that many clock hours later."""
    hour_window = Window.partitionBy("crypto").orderBy(epoch_hour("ts_utc"))
    shifted_returns = (
        F.max("return_1h").over(hour_window.rangeBetween(lag, lag))
        for lag in range(-max_lag, max_lag + 1)
    )
    is_complete_pair = col("sentiment_1h").isNotNull() & col("moved").isNotNull()
    pairs = (
        features.withColumn("returns", array(*shifted_returns))
        .select("crypto", "sentiment_1h", posexplode("returns").alias("place", "moved"))
        .select(
            "crypto",
            (col("place") - max_lag).alias("lag_hours"),
            when(is_complete_pair, col("sentiment_1h")).alias("x"),
            when(is_complete_pair, col("moved")).alias("y"),
        )
    )
    is_defined = (
        (count("x") >= MIN_PAIRS)
        & (F.max("x") - F.min("x") > _ZERO_VARIANCE_TOLERANCE)
        & (F.max("y") - F.min("y") > _ZERO_VARIANCE_TOLERANCE)
    )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy("crypto", "lag_hours").agg(
        count("x").alias("pairs"),
        when(is_defined, greatest(lit(-1.0), least(lit(1.0), pearson))).alias(
            "correlation"
        ),
    )


def unified_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's hourly market features joined with same-hour and trailing 24-hour news sentiment."""
    return build_unified_features(spark, data_dir, create_scratch_folder(spark))


def sentiment_lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly sentiment with returns at lags of -6 to +6 hours. A positive lag means sentiment leads."""
    return compute_lagged_correlations(unified_rows(spark, data_dir))


def sentiment_bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns by hourly sentiment bucket: positive, neutral, negative or no news."""
    return (
        unified_rows(spark, data_dir)
        .filter(col(TARGET).isNotNull())
        .groupBy(
            coalesce(sentiment_bucket("sentiment_1h"), lit("No news")).alias("bucket")
        )
        .agg(
            count("*").alias("asset_hours"),
            avg(TARGET).alias("mean_next_return"),
            stddev_samp(TARGET).alias("std_next_return"),
            fraction_where(col(TARGET) > 0).alias("up_share"),
        )
    )
