"""Build the hourly features used for model serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, when

from tickloom.functions.times import floor_hour, epoch_hour, from_epoch_hour
from tickloom.operators.asof import join_hourly_as_of
from tickloom.operators.ranking import top_per_key
from tickloom.operators.series import asset_time_window
from tickloom.operators.skew import filter_by_keys
from tickloom.plans.features.definitions import LOOKBACK_ROWS, with_features
from tickloom.plans.market.prices import closing_value, hourly_closes, is_priced
from tickloom.schemas import FEATURE_ROW_SCHEMA, FEATURES
from tickloom.session import get_slice_rows
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.tables import find, load, load_or_empty
from tickloom.sources.workspace import Workspace

# Covers the feature lookback for any asset that is polled in most hours.
RECENT_HOURS = 48


def build_feature_history(ticks: DataFrame) -> DataFrame:
    """Compute features for every symbol and hour that has a price."""
    return with_features(hourly_closes(ticks), asset_time_window()).select(
        *FEATURE_ROW_SCHEMA.names
    )


def select_lookback_rows(hourly_df: DataFrame) -> DataFrame:
    """Select the hourly rows needed to compute each symbol's latest features. The latest row has ``age`` 1."""
    return top_per_key(
        hourly_df, ["crypto"], [desc("ts_utc")], LOOKBACK_ROWS + 1, "age"
    )


def choose_recent_hours(spark: SparkSession, history_row_count: int) -> int | None:
    """Choose ``recent_hours`` by history size. Return None (full resample) if it fits in one wave of tasks."""
    return (
        RECENT_HOURS
        if history_row_count
        > get_slice_rows(spark) * spark.sparkContext.defaultParallelism
        else None
    )


def build_latest_features(
    history: DataFrame, latest: DataFrame | None = None, recent_hours: int | None = None
) -> DataFrame:
    """Build one feature row per symbol, as of the hour of its last row in ``latest`` (default: ``history``).

    If that row has no timestamp or price, the symbol is excluded to avoid scoring it on stale data.
    ``recent_hours`` avoids resampling a long history in full and never changes the result.
    """
    if latest is None and recent_hours is None:
        closes = _closes_up_to_last_row(history)
    else:
        as_of_ts = max_by(when(is_priced(), col("ts_utc")), "seq").alias("as_of")
        as_of = (history if latest is None else latest).groupBy("crypto").agg(as_of_ts)
        closes = (
            _closes_up_to(history, as_of)
            if recent_hours is None
            else _recent_closes(history, as_of, recent_hours)
        )
    return (
        with_features(select_lookback_rows(closes), asset_time_window())
        .filter(col("age") == 1)
        .select(*FEATURE_ROW_SCHEMA.names)
    )


def _closes_up_to_last_row(history: DataFrame) -> DataFrame:
    """Compute hourly closes up to each symbol's last row in a single scan.

    Rows without a timestamp or price form an extra group, so the last row is detected even if it is invalid.
    """
    hourly_groups = history.groupBy(
        "crypto", when(is_priced(), floor_hour("ts_utc")).alias("hour")
    )
    closes = hourly_groups.agg(
        closing_value("price_usd"), F.max("seq").alias("last_seq")
    ).withColumnRenamed("hour", "ts_utc")
    as_of_ts = max_by("ts_utc", "last_seq").over(Window.partitionBy("crypto"))
    return closes.withColumn("as_of", as_of_ts).filter(col("ts_utc") <= col("as_of"))


def _closes_up_to(history: DataFrame, as_of: DataFrame) -> DataFrame:
    return (
        hourly_closes(history)
        .join(as_of, "crypto")
        .filter(col("ts_utc") <= col("as_of"))
    )


def _recent_closes(history: DataFrame, as_of: DataFrame, hours: int) -> DataFrame:
    """Return closes for the last ``hours``, plus older closes for symbols with too few lookback rows.

    Both predicates are pushed down as literals, so the scan can skip files by their time and symbol ranges.
    """
    [(latest_hour,)] = as_of.agg(F.max(epoch_hour("as_of"))).collect()
    is_recent = col("ts_utc") >= from_epoch_hour(
        lit((latest_hour or 0) - hours).cast("long")
    )
    recent = materialize(_closes_up_to(history.filter(is_recent), as_of))
    complete_symbols = (
        recent.groupBy("crypto").count().filter(col("count") > LOOKBACK_ROWS)
    )
    incomplete_symbols = as_of.dropna().join(complete_symbols, "crypto", "left_anti")
    return recent.unionByName(
        _closes_up_to(
            filter_by_keys(history.filter(~is_recent), incomplete_symbols, "crypto"),
            as_of,
        )
    )


def build_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recent_hours: int | None = None,
) -> None:
    """Overwrite the latest features table, leaving it empty if no symbol has a valid latest row.

    If either ``market_ticks`` or ``market_latest`` is missing from the input, fall back to the other.
    """
    history = load_or_empty(spark, input_dir, "market_ticks", fallback="market_latest")
    latest = find(spark, input_dir, "market_latest")
    features = build_latest_features(history, latest, recent_hours)
    Workspace(spark, output_dir).features_latest.replace(features)


def hourly_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, moving averages and volatilities for every symbol and hour in the history."""
    return build_feature_history(load(spark, data_dir, "market_ticks"))


def live_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return each symbol's serving features, as of its most recently received tick."""
    output_dir = create_scratch_folder(spark)
    build_features(spark, data_dir, output_dir)
    return Workspace(spark, output_dir).features_latest.read()


def features_as_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time features and their staleness in hours for each logged prediction timestamp."""
    targets = load(spark, data_dir, "prediction_log").select(
        "crypto", col("ts_utc").alias("target_ts")
    )
    joined = join_hourly_as_of(
        targets.dropna().distinct(),
        "target_ts",
        hourly_feature_history(spark, data_dir),
    )
    return joined.select(
        "crypto",
        "target_ts",
        col("ts_utc").alias("feature_ts"),
        (epoch_hour("target_ts") - epoch_hour("ts_utc")).alias("hours_stale"),
        *FEATURES,
    )
