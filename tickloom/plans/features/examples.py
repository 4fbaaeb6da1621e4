"""Training examples for the return model, built from the raw tick history without resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    inline,
    lead,
    lit,
    stddev_pop,
    struct,
    when,
)

from tickloom.operators.series import apply_series_window
from tickloom.operators.skew import HotKeys, find_hot_keys
from tickloom.plans.features.definitions import (
    TARGET,
    VOLATILITY_WINDOWS,
    with_features,
)
from tickloom.plans.market.prices import select_priced_ticks
from tickloom.sources.tables import load

# The return model's input features. They need only seven prices, so a new deployment can train on little history.
MODEL_INPUTS = ("price_usd", "return_1h", "ma_3", "ma_6", "vol_6")


def build_training_examples(ticks: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build one example per symbol and timestamp, dropping rows with a missing feature or target.

    The target is the next row's return, and ``target_ts`` is the time at which it became known.
    """

    def add_features_and_target(prices: DataFrame, window: WindowSpec) -> DataFrame:
        target_cols = {
            TARGET: lead("return_1h").over(window),
            "target_ts": lead("ts_utc").over(window),
        }
        return with_features(prices, window).withColumns(target_cols)

    labelled_df = apply_series_window(
        select_priced_ticks(ticks),
        add_features_and_target,
        hot_keys,
        before=VOLATILITY_WINDOWS["vol_6"],
        after=1,
    )
    return labelled_df.select(
        "crypto", "ts_utc", *MODEL_INPUTS, TARGET, "target_ts"
    ).dropna()


def compute_scaler_stats(examples: DataFrame) -> DataFrame:
    """Return one row per input feature with its range and the mean and scale used to standardise it."""

    def build_stats_struct(name: str) -> Column:
        stddev = when(F.min(name) == F.max(name), 0.0).otherwise(stddev_pop(name))
        return struct(
            lit(name).alias("feature"),
            count("*").alias("examples"),
            avg(name).alias("mean_value"),
            stddev.alias("std_value"),
            when(stddev == 0, 1.0).otherwise(stddev).alias("scale_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )

    return examples.agg(
        array(*map(build_stats_struct, MODEL_INPUTS)).alias("inputs")
    ).select(inline("inputs"))


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the return model's training set: five input features, with the next row's return as the target."""
    ticks = load(spark, data_dir, "market_ticks")
    return build_training_examples(ticks, find_hot_keys(ticks))


def feature_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each input feature over the full training set."""
    return compute_scaler_stats(training_set_build(spark, data_dir))
