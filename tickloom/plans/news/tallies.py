"""Additive sentiment aggregates.

General news applies to every asset. To avoid duplicating those items per asset, each tag is
aggregated once and the general aggregate is added to each asset's aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.labels import NEUTRAL_BAND, sentiment_bucket, sentiment_index
from tickloom.functions.numbers import finite
from tickloom.functions.text import GENERAL_TAG, symbol

_COUNTERS = ("items", "scored", "total", "positive", "negative")


def normalize_news(news: DataFrame) -> DataFrame:
    """Trim and uppercase the tags, and replace non-finite sentiment with null."""
    return news.withColumns(
        {"crypto": symbol("crypto"), "sentiment": finite("sentiment")}
    )


def aggregate_sentiment(condition: Column | None = None) -> Column:
    """Aggregate normalized news into a struct of item, scored, positive and negative counts and the sentiment sum."""
    is_included = lit(True) if condition is None else condition
    sentiment = when(is_included, col("sentiment"))
    aggregates = (
        count_if(is_included),
        F.count(sentiment),
        F.sum(sentiment),
        count_if(sentiment > NEUTRAL_BAND),
        count_if(sentiment < -NEUTRAL_BAND),
    )
    return struct(
        *(aggregate.alias(name) for name, aggregate in zip(_COUNTERS, aggregates))
    )


def aggregate_general_sentiment(news: DataFrame) -> Column:
    """Return the sentiment aggregate of all general items in normalized ``news`` as a scalar subquery."""
    return news.filter(col("crypto") == GENERAL_TAG).agg(aggregate_sentiment()).scalar()


def with_sentiment_metrics(df: DataFrame, share_base: str = "scored") -> DataFrame:
    """Sum the ``own`` and ``general`` aggregates, either of which may be null, and derive the reporting metrics.

    ``share_base`` is the denominator of the three percentages: ``scored`` or ``items``. If no items are scored,
    all metrics except the counts are null.
    """
    totals = {
        name: zeroifnull(col("own")[name]) + zeroifnull(col("general")[name])
        for name in _COUNTERS
    }
    scored_count = col("scored")
    mean_score = try_divide("total", "scored")

    def to_percent(count: Column) -> Column:
        return when(scored_count > 0, count * 100 / col(share_base))

    return df.withColumns(totals).withColumns(
        {
            "news_count": scored_count,
            "sentiment_score": mean_score,
            "sentiment_index": sentiment_index(mean_score),
            "bucket": sentiment_bucket(mean_score),
            "pos_pct": to_percent(col("positive")),
            "neu_pct": to_percent(scored_count - col("positive") - col("negative")),
            "neg_pct": to_percent(col("negative")),
        }
    )
