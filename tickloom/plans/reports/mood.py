"""News sentiment reports for every traded asset, including general market news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from tickloom.functions.text import GENERAL_TAG
from tickloom.functions.times import utc_date
from tickloom.plans.market.prices import normalize_and_filter_assets
from tickloom.plans.news.tallies import (
    aggregate_general_sentiment,
    aggregate_sentiment,
    normalize_news,
    with_sentiment_metrics,
)
from tickloom.sources.tables import load

SENTIMENT_COLUMNS = ("news_count", "sentiment_score", "sentiment_index", "bucket")
SHARE_COLUMNS = ("pos_pct", "neu_pct", "neg_pct")


def traded_assets(ticks: DataFrame) -> DataFrame:
    """Return the distinct assets in the market history."""
    return normalize_and_filter_assets(ticks.select("crypto")).distinct()


def with_latest_sentiment(assets: DataFrame, news: DataFrame) -> DataFrame:
    """Add sentiment metrics to each asset from the latest news batch (the items with the maximum ``ts_utc``)."""
    latest_batch = normalize_news(
        news.filter(col("ts_utc") == news.agg(F.max("ts_utc")).scalar())
    )
    asset_sentiment = latest_batch.groupBy("crypto").agg(
        aggregate_sentiment().alias("own")
    )
    joined = assets.join(asset_sentiment, "crypto", "left").withColumn(
        "general", aggregate_general_sentiment(latest_batch)
    )
    return with_sentiment_metrics(joined).select(
        *assets.columns, *SENTIMENT_COLUMNS, *SHARE_COLUMNS
    )


def compute_daily_sentiment(assets: DataFrame, news: DataFrame) -> DataFrame:
    """Compute sentiment metrics for every asset on every UTC date that has news.

    General news aggregates are collected into an array with one small entry per date, then exploded for each asset.
    """
    dated_news = normalize_news(news.filter(col("ts_utc").isNotNull())).withColumn(
        "utc_date", utc_date("ts_utc")
    )
    asset_sentiment = dated_news.groupBy("crypto", "utc_date").agg(
        aggregate_sentiment().alias("own")
    )
    general_sentiment = dated_news.groupBy("utc_date").agg(
        aggregate_sentiment(col("crypto") == GENERAL_TAG).alias("general")
    )
    general_by_date = general_sentiment.agg(
        collect_list(struct("utc_date", "general"))
    ).scalar()
    asset_dates = assets.select("crypto", inline(general_by_date))
    return with_sentiment_metrics(
        asset_dates.join(asset_sentiment, ["crypto", "utc_date"], "left")
    ).select("crypto", "utc_date", *SENTIMENT_COLUMNS, *SHARE_COLUMNS)


def asset_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sentiment per asset: mean score, 0-100 index, label, and positive/neutral/negative shares."""
    return compute_daily_sentiment(
        traded_assets(load(spark, data_dir, "market_ticks")),
        load(spark, data_dir, "news_history"),
    )


def latest_batch_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current sentiment metrics per asset, using only the latest news batch."""
    return with_latest_sentiment(
        traded_assets(load(spark, data_dir, "market_ticks")),
        load(spark, data_dir, "news_history"),
    )
