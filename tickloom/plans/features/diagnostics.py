"""Feature diagnostics: training/serving skew and reconciliation against provider data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lag, struct, when

from tickloom.functions.numbers import finite
from tickloom.functions.times import hours_between
from tickloom.operators.series import asset_time_window
from tickloom.plans.features.definitions import RETURN_LAGS, with_features
from tickloom.plans.features.examples import training_set_build
from tickloom.plans.market.prices import closing_value, hourly_closes
from tickloom.sources.tables import load

_COMPARED_INPUTS = ("return_1h", "ma_3", "ma_6", "vol_6")
_ABSOLUTE_TOLERANCE = 1e-12
_RELATIVE_TOLERANCE = 1e-6


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between training features (raw ticks) and serving features (hourly rows) per symbol.

    Each hour is compared with the training example for its closing tick. The two match for assets polled
    hourly; for high-frequency assets, the model trains on much smaller price moves than it sees in serving.
    """
    closes = hourly_closes(load(spark, data_dir, "market_ticks"))
    hourly_df = with_features(closes, asset_time_window()).dropna(
        subset=_COMPARED_INPUTS
    )
    serving_df = hourly_df.select(
        "crypto",
        col("tick_ts").alias("ts_utc"),
        struct(*_COMPARED_INPUTS).alias("serve"),
    )
    training_df = training_set_build(spark, data_dir).select(
        "crypto", "ts_utc", struct(*_COMPARED_INPUTS).alias("train")
    )
    serve, train = col("serve"), col("train")
    exceeds_tolerance = (
        F.abs(train[name] - serve[name])
        > _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs(serve[name])
        for name in _COMPARED_INPUTS
    )
    return (
        serving_df.join(training_df, ["crypto", "ts_utc"])
        .groupBy("crypto")
        .agg(
            count("*").alias("compared"),
            count_if(greatest(*exceeds_tolerance)).alias("differing"),
            avg(train["vol_6"]).alias("train_vol"),
            avg(serve["vol_6"]).alias("serve_vol"),
            avg(F.abs(train["return_1h"])).alias("train_abs_return"),
            avg(F.abs(serve["return_1h"])).alias("serve_abs_return"),
        )
    )


def reported_change_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's 24-hour change with the 24-row return per symbol, in percentage points.

    An hour is ``stretched`` if gaps make its 24 rows span more than a day, which explains most differences.
    """
    lag_rows = RETURN_LAGS["return_24h"]
    hourly_df = hourly_closes(
        load(spark, data_dir, "market_ticks"), closing_value("pct_change_24h")
    )
    diff_df = with_features(hourly_df, asset_time_window()).select(
        "crypto",
        F.abs(finite("pct_change_24h") - finite(col("return_24h") * 100)).alias(
            "difference"
        ),
        (
            hours_between(lag("ts_utc", lag_rows).over(asset_time_window()), "ts_utc")
            > lag_rows
        ).alias("is_stretched"),
    )
    return (
        diff_df.filter(col("difference").isNotNull())
        .groupBy("crypto")
        .agg(
            count("*").alias("compared"),
            count_if("is_stretched").alias("stretched"),
            avg("difference").alias("mean_abs_diff"),
            F.max("difference").alias("max_abs_diff"),
            avg(when(~col("is_stretched"), col("difference"))).alias(
                "mean_abs_diff_unstretched"
            ),
        )
    )
