"""Data quality checks for the completeness and validity of the market history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    least,
    lit,
    rint,
    struct,
    when,
)

from tickloom.functions.numbers import finite, relative_change
from tickloom.functions.times import add_hours, hours_between, utc_date
from tickloom.operators.frames import union_all
from tickloom.operators.ranking import last_per_key
from tickloom.operators.recency import DEFAULT_WINDOW_HOURS, validate_window
from tickloom.operators.series import asset_time_window
from tickloom.plans.market.prices import (
    hourly_closes,
    is_priced,
    normalize_and_filter_assets,
)
from tickloom.session import run_concurrently
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import load, load_or_empty
from tickloom.sources.workspace import ASSET_TIME_KEY, Workspace


def _rejection_reason() -> Column:
    """Return the reason a tick fails validation, or null if it is valid."""
    return (
        when(col("ts_utc").isNull(), "no_time")
        .when(col("crypto").isNull(), "no_asset")
        .when(finite("price_usd").isNull(), "no_price")
    )


def count_by_verdict(ticks: DataFrame, usable_ticks: DataFrame) -> DataFrame:
    """Count rows and symbols by source, fetch date and verdict, given all ticks and their usable subset.

    Signed counts avoid a join: every valid tick is first counted as superseded, then each usable tick
    subtracts one from the superseded count and adds one to the usable count.
    """

    def emit_count_deltas(df: DataFrame, *deltas: tuple[object, object]) -> DataFrame:
        structs = (
            struct(lit(verdict).alias("verdict"), lit(delta).alias("rows"))
            for verdict, delta in deltas
        )
        return df.select("source", "fetch_date", "crypto", inline(array(*structs)))

    fetch_date = utc_date("fetched_at_utc").alias("fetch_date")
    tick_counts = ticks.groupBy(
        "seq", "source", fetch_date, "crypto", _rejection_reason().alias("defect")
    ).count()
    count_deltas = union_all(
        emit_count_deltas(
            tick_counts,
            (coalesce("defect", lit("superseded")), 1),
            ("repeated", col("count") - 1),
        ),
        emit_count_deltas(
            usable_ticks.select("source", fetch_date, "crypto"),
            ("superseded", -1),
            ("usable", 1),
        ),
    )
    return (
        count_deltas.groupBy("source", "fetch_date", "verdict", "crypto")
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") > 0)
        .groupBy("source", "fetch_date", "verdict")
        .agg(F.sum("rows").alias("row_count"), count("crypto").alias("asset_count"))
    )


def validate_ticks(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish usable ticks, quarantine those missing a timestamp, symbol or price, and count all rows by verdict."""
    workspace = Workspace(spark, output_dir)
    ticks = load(spark, input_dir, "market_ticks")
    deduplicated_ticks = last_per_key(
        ticks.filter(is_priced()), ["ts_utc", "crypto"], ["seq"]
    )
    invalid_ticks = (
        ticks.withColumn("verdict", _rejection_reason())
        .filter(col("verdict").isNotNull())
        .distinct()
    )
    usable_ticks, _ = run_concurrently(
        spark,
        lambda: workspace.publish(
            "usable_ticks", deduplicated_ticks, order=ASSET_TIME_KEY
        ),
        lambda: workspace.publish("quarantine/ticks", invalid_ticks),
    )
    return count_by_verdict(ticks, usable_ticks)


def compute_coverage(ticks: DataFrame, hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Compute each asset's distinct timestamp count, time span and effective window length, capped at ``hours``."""
    return (
        normalize_and_filter_assets(ticks.select("crypto", "ts_utc"))
        .distinct()
        .groupBy("crypto")
        .agg(
            count("*").alias("history_rows"),
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
        )
        .withColumn("hours_covered", hours_between("first_ts", "last_ts"))
        .withColumn(
            "effective_hours",
            least(lit(validate_window(hours)), rint("hours_covered")).cast("int"),
        )
    )


def gaps(hourly_df: DataFrame) -> DataFrame:
    """Find gaps between consecutive rows of an hourly series and compute the return across each gap."""
    previous_hour = lag("ts_utc").over(asset_time_window())
    return hourly_df.select(
        "crypto",
        add_hours(previous_hour, 1).alias("gap_start"),
        add_hours("ts_utc", -1).alias("gap_end"),
        (hours_between(previous_hour, "ts_utc").cast("long") - 1).alias(
            "missing_hours"
        ),
        relative_change("price_usd", lag("price_usd").over(asset_time_window())).alias(
            "return_across"
        ),
    ).filter(col("missing_hours") > 0)


def market_tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw market rows by source, fetch date and verdict (usable, repeated, superseded or a rejection reason)."""
    return validate_ticks(spark, data_dir, create_scratch_folder(spark))


def asset_coverage(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Report row counts and hours covered per asset, falling back to the configured assets if the history has none."""
    ticks = load_or_empty(spark, data_dir, "market_ticks")
    if not normalize_and_filter_assets(ticks).isEmpty():
        return compute_coverage(ticks, hours)
    configured_assets = load_or_empty(spark, data_dir, "assets").withColumn(
        "ts_utc", lit(None).cast("timestamp")
    )
    return compute_coverage(configured_assets, hours).withColumn(
        "history_rows", lit(0).cast("long")
    )


def history_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each symbol's history, which silently extend the time span of row-based returns and windows."""
    return gaps(hourly_closes(load(spark, data_dir, "market_ticks")))
