"""Price reactions to news items, and how well each outlet's sentiment predicted their direction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, signum, when

from tickloom.functions.labels import NEUTRAL_BAND
from tickloom.functions.numbers import finite, relative_change, fraction_where
from tickloom.functions.times import add_hours
from tickloom.operators.asof import join_nearest_values
from tickloom.operators.skew import LookupTable
from tickloom.plans.market.prices import (
    clean_asset_ticks,
    find_hot_assets,
    normalize_and_filter_assets,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import load

HORIZON_HOURS = (1, 24)


def compute_price_reactions(news: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the 1-hour and 24-hour returns after each timestamped, asset-tagged news item.

    An as-of join finds the last price at or before publication and the first price at or after each horizon.
    Prices are looked up once per asset and timestamp, since all items in a news run share a timestamp.
    """
    items = normalize_and_filter_assets(news.filter(col("ts_utc").isNotNull()))
    items = items.select(
        "seq", "crypto", "ts_utc", finite("sentiment").alias("sentiment"), "source"
    )
    lookup_keys = (
        items.select("crypto", col("ts_utc").alias("published"))
        .distinct()
        .withColumn("horizon", explode(lit([0, *HORIZON_HOURS])))
        .withColumn("ts_utc", add_hours("published", col("horizon")))
    )
    hot_assets = find_hot_assets(ticks.select("crypto").union(items.select("crypto")))
    nearest_prices = join_nearest_values(
        lookup_keys, clean_asset_ticks(ticks), "price_usd", hot_assets
    )

    def get_horizon_price(price_col: str, horizon: int) -> Column:
        return F.max(when(col("horizon") == horizon, col(price_col)))

    prices = nearest_prices.groupBy("crypto", col("published").alias("ts_utc")).agg(
        get_horizon_price("at_or_before", 0).alias("price_before"),
        *(
            get_horizon_price("at_or_after", hours).alias(f"price_after_{hours}h")
            for hours in HORIZON_HOURS
        ),
    )
    items_with_prices = LookupTable(materialize(prices), ["crypto", "ts_utc"]).attach(
        items, spread_by=["seq"]
    )
    reaction_cols = {
        f"reaction_{hours}h": relative_change(f"price_after_{hours}h", "price_before")
        for hours in HORIZON_HOURS
    }
    return items_with_prices.select(*items.columns, *prices.columns[2:]).withColumns(
        reaction_cols
    )


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the asset's price change over the hour and the day after each tagged news item."""
    return compute_price_reactions(
        load(spark, data_dir, "news_history"), load(spark, data_dir, "market_ticks")
    ).drop("source")


def outlet_sentiment_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each outlet's mean sentiment and the next-hour directional hit rate of its non-neutral items (calls)."""
    scored_news = load(spark, data_dir, "news_history").filter(
        finite("sentiment").isNotNull()
    )
    signed_reaction = when(
        F.abs("sentiment") > NEUTRAL_BAND, col("reaction_1h") * signum("sentiment")
    )
    return (
        compute_price_reactions(scored_news, load(spark, data_dir, "market_ticks"))
        .groupBy("source")
        .agg(
            count("*").alias("items"),
            avg("sentiment").alias("mean_sentiment"),
            count(signed_reaction).alias("calls"),
            fraction_where(signed_reaction > 0).alias("hit_rate"),
            avg(signed_reaction).alias("mean_signed_reaction"),
        )
    )
