"""Build the price series used by all downstream computations.

Model jobs use raw symbols. Reports normalize them first (:func:`normalize_and_filter_assets`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    max_by,
    percentile_approx,
    struct,
)

from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.numbers import finite_columns, is_finite, relative_change
from tickloom.functions.text import is_asset, symbol
from tickloom.functions.times import floor_hour
from tickloom.operators.ranking import last_per_key
from tickloom.operators.series import apply_series_window
from tickloom.operators.skew import HotKeys, find_hot_keys
from tickloom.schemas import MARKET_NUMERIC_COLUMNS, MARKET_ROW_SCHEMA
from tickloom.sources.tables import load

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def is_priced() -> Column:
    """Return a predicate matching market rows with a symbol, timestamp and finite price. Zero is a valid price."""
    return (
        col("crypto").isNotNull() & col("ts_utc").isNotNull() & is_finite("price_usd")
    )


def normalize_and_filter_assets(df: DataFrame) -> DataFrame:
    """Trim and upper-case ``crypto``, then keep rows with a valid asset symbol."""
    return df.withColumn("crypto", with_pushdown_barrier(symbol("crypto"))).filter(
        is_asset("crypto")
    )


def select_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Filter to priced ticks and select the four price series columns."""
    return ticks.filter(is_priced()).select("crypto", "ts_utc", "price_usd", "seq")


def clean_asset_ticks(ticks: DataFrame) -> DataFrame:
    """Return priced ticks for valid assets, with normalized symbols."""
    return normalize_and_filter_assets(select_priced_ticks(ticks))


def find_hot_assets(ticks: DataFrame) -> HotKeys:
    """Find hot keys: normalized symbols with too many ticks for a single task."""
    return find_hot_keys(normalize_and_filter_assets(ticks))


def closing_value(column: str) -> Column:
    """Return an aggregate that takes ``column`` from the latest tick, breaking timestamp ties by arrival order."""
    return max_by(column, struct("ts_utc", "seq")).alias(column)


def hourly_closes(ticks: DataFrame, *extras: Column) -> DataFrame:
    """Resample to one closing price per symbol and UTC hour, with its ``tick_ts`` and any extra aggregates.

    Missing hours are not filled. The output has at most 8,784 rows per asset per year regardless of
    tick rate, so hourly series can safely use one window partition per asset.
    """
    return (
        ticks.filter(is_priced())
        .groupBy("crypto", floor_hour("ts_utc").alias("hour"))
        .agg(closing_value("price_usd"), F.max("ts_utc").alias("tick_ts"), *extras)
        .withColumnRenamed("hour", "ts_utc")
    )


def with_return(prices: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``return_1h``, the return since the previous row regardless of gaps. It is null after a zero price."""
    return prices.withColumn(
        "return_1h", relative_change("price_usd", lag("price_usd").over(window))
    )


def with_next_return(prices: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the timestamp of the asset's next price (``next_ts``) and the forward return (``actual_1h_ahead``)."""
    return prices.withColumns(
        {
            "next_ts": lead("ts_utc").over(window),
            "actual_1h_ahead": relative_change(
                lead("price_usd").over(window), "price_usd"
            ),
        }
    )


def compute_forward_returns(
    prices: DataFrame, hot_keys: HotKeys, *, use_scratch: bool = True
) -> DataFrame:
    """Deduplicate prices by symbol and timestamp, keeping the last to arrive, and add forward returns."""
    return apply_series_window(
        prices, with_next_return, hot_keys, after=1, use_scratch=use_scratch
    ).drop("seq")


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing price and distinct tick count for each symbol and hour."""
    ticks = (
        load(spark, data_dir, "market_ticks")
        .select("crypto", "ts_utc", "price_usd", "seq")
        .distinct()
    )
    return hourly_closes(ticks, count("*").alias("ticks")).drop("tick_ts")


def latest_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the latest market table from the history by selecting each symbol's latest priced row."""
    latest_ticks = last_per_key(
        load(spark, data_dir, "market_ticks").filter(is_priced()),
        ["crypto"],
        ["ts_utc", "seq"],
    )
    return latest_ticks.withColumns(finite_columns(*MARKET_NUMERIC_COLUMNS)).select(
        *MARKET_ROW_SCHEMA.names
    )


def realized_next_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realized forward return for each price, used as ground truth when evaluating predictions."""
    ticks = load(spark, data_dir, "market_ticks")
    return compute_forward_returns(clean_asset_ticks(ticks), find_hot_assets(ticks))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each asset's tick-to-tick returns using mergeable sketches."""
    ticks = load(spark, data_dir, "market_ticks")
    returns = apply_series_window(
        clean_asset_ticks(ticks), with_return, find_hot_assets(ticks), before=1
    )
    summary = (
        returns.filter(col("return_1h").isNotNull())
        .groupBy("crypto")
        .agg(
            count("*").alias("return_count"),
            percentile_approx(
                "return_1h", list(RETURN_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    return summary.select(
        "crypto",
        "return_count",
        *(col("found")[i].alias(name) for i, name in enumerate(RETURN_QUANTILES)),
    )
