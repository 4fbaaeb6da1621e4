"""Backtest of trading each model's predicted direction, with a fixed position size and no transaction costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    signum,
    zeroifnull,
)

from tickloom.operators.frames import union_all
from tickloom.operators.series import with_time_buckets
from tickloom.operators.skew import HotKeys
from tickloom.plans.evaluation.outcomes import compute_all_outcomes, filter_evaluated
from tickloom.plans.market.prices import find_hot_assets
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import load

_SERIES_KEYS = ("crypto", "model_name", "yhat_type")


def compute_strategy_results(outcomes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute period count, total gain, long-only gain, turnover and maximum drawdown per asset, model and target.

    Each period starts as its own segment, with summary statistics that can be merged across consecutive
    segments. Hot assets are pre-aggregated within each time bucket before the final merge.
    """
    position = signum("yhat").cast("long")
    gain = position * col("actual_1h_ahead")
    periods = filter_evaluated(outcomes).select(
        *_SERIES_KEYS, "ts_utc", "yhat", "actual_1h_ahead"
    )
    segments = (materialize(periods) if hot_keys else periods).withColumns(
        {
            "periods": lit(1),
            "total_gain": gain,
            "long_gain": col("actual_1h_ahead"),
            "first_position": position,
            "last_position": position,
            "turnover": lit(0),
            "highest": gain,
            "lowest": gain,
            "max_drawdown": lit(0.0),
        }
    )
    if hot_keys:
        is_hot = hot_keys.covers("crypto")
        bucket_segments = _merge_segments(
            with_time_buckets(segments.filter(is_hot)), *_SERIES_KEYS, "_cell"
        )
        segments = union_all(segments.filter(~is_hot), bucket_segments)
    return _merge_segments(segments, *_SERIES_KEYS).select(
        *_SERIES_KEYS,
        "periods",
        "total_gain",
        "long_gain",
        (col("turnover") + F.abs("first_position")).alias("turnover"),
        "max_drawdown",
    )


def _merge_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's segments in time order.

    ``highest`` and ``lowest`` are the peak and trough of the cumulative gain since the start of a segment.
    """
    time_window = Window.partitionBy(*keys).orderBy("ts_utc")
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_gain = zeroifnull(F.sum("total_gain").over(preceding_window))
    rebased_segments = segments.withColumns(
        {
            "highest": prior_gain + col("highest"),
            "lowest": prior_gain + col("lowest"),
            "switch": zeroifnull(
                F.abs(col("first_position") - lag("last_position").over(time_window))
            ),
        }
    )
    drawdown = greatest(F.max("highest").over(preceding_window), lit(0.0)) - col(
        "lowest"
    )
    return (
        rebased_segments.withColumn("max_drawdown", greatest("max_drawdown", drawdown))
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("periods", "total_gain", "long_gain")
            ),
            *(F.max(name).alias(name) for name in ("highest", "max_drawdown")),
            *(F.min(name).alias(name) for name in ("lowest", "ts_utc")),
            F.sum(col("turnover") + col("switch")).alias("turnover"),
            min_by("first_position", "ts_utc").alias("first_position"),
            max_by("last_position", "ts_utc").alias("last_position"),
        )
    )


def signal_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's long/short signals per asset over the full history against a long-only baseline."""
    ticks = load(spark, data_dir, "market_ticks")
    hot_keys = find_hot_assets(ticks)
    return compute_strategy_results(
        compute_all_outcomes(load(spark, data_dir, "prediction_log"), ticks, hot_keys),
        hot_keys,
    )
