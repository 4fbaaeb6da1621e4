"""Rebuild the hourly history or backfill its gaps from landed price charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, lag, last, lit, when

from tickloom.functions.numbers import relative_change
from tickloom.functions.times import floor_hour
from tickloom.operators.frames import union_all
from tickloom.operators.ranking import first_per_key, last_per_key
from tickloom.plans.market.ingest import response_ledger
from tickloom.plans.market.prices import hourly_closes
from tickloom.plans.market.quarantine import find_bad_charts, set_aside
from tickloom.schemas import (
    BOOLEAN,
    DOUBLE,
    MARKET_ROW_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from tickloom.session import run_concurrently
from tickloom.sources.charts import parse_chart_points
from tickloom.sources.published import Table
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.tables import load, load_or_empty
from tickloom.sources.workspace import Workspace

# Lag for each percent change column, counted in hourly rows rather than clock hours.
PCT_CHANGE_LAGS = {"pct_change_1h": 1, "pct_change_24h": 24}

_ASSET_HOUR_KEYS = ["crypto", "ts_utc"]
_HOURLY_PRICE_SCHEMA = build_schema(
    crypto=TEXT, ts_utc=TIME, price_usd=DOUBLE, backfilled=BOOLEAN
)


def build_history_from_charts(charts: DataFrame, assets: DataFrame) -> DataFrame:
    """Build one market row per asset and hour, using the latest chart whose last point in that hour has a price.

    Points are taken in listed order. Percent changes are computed within each chart against forward-filled prices.
    """
    points = parse_chart_points(
        charts.select("payload_id", "coin_id", "source", "fetched_at_utc", "body")
    )
    hourly_points = last_per_key(
        points.withColumn("ts_utc", floor_hour("point_ts")),
        ["payload_id", "ts_utc"],
        ["point_no"],
    )
    chart_window = Window.partitionBy("payload_id").orderBy("ts_utc")
    with_changes = hourly_points.withColumn(
        "known_price", last("price_usd", ignorenulls=True).over(chart_window)
    ).withColumns(
        {
            name: relative_change(
                "price_usd", lag("known_price", offset).over(chart_window)
            )
            * 100
            for name, offset in PCT_CHANGE_LAGS.items()
        }
    )
    latest_points = last_per_key(
        with_changes.filter(col("price_usd").isNotNull()),
        ["coin_id", "ts_utc"],
        ["payload_id"],
    )
    return latest_points.join(assets, "coin_id").select(*MARKET_ROW_SCHEMA.names)


def backfill_history(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Overwrite ``market_history`` and ``market_latest`` from the landed charts, and quarantine invalid charts."""
    workspace = Workspace(spark, output_dir)
    charts = load(spark, input_dir, "chart_payloads")
    response_ledger(workspace).forget()
    run_concurrently(
        spark,
        lambda: workspace.market_history.replace(
            build_history_from_charts(charts, load(spark, input_dir, "assets"))
        ),
        lambda: set_aside(workspace.bad_payloads, find_bad_charts(charts)),
    )
    workspace.market_latest.replace(
        last_per_key(workspace.market_history.read(), ["crypto"], ["ts_utc"])
    )
    row_counts = workspace.row_counts("market_latest", "market_history", "bad_payloads")
    return workspace.record_status("backfill", **row_counts)


def hourly_history_table(workspace: Workspace) -> Table:
    """Return the hourly price table maintained by :func:`repair_gaps`."""
    return workspace.history("hourly_history", _HOURLY_PRICE_SCHEMA)


def repair_gaps(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Backfill missing hours in the hourly history from charts, and report each row's origin.

    The first run seeds the table from the input's ``market_ticks``. Existing rows are never updated,
    so reruns are idempotent.
    """

    def insert_missing(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        candidates = union_all(
            stored,
            incoming.withColumns({"backfilled": lit(True), "offered": lit(True)}),
        )
        return first_per_key(candidates, _ASSET_HOUR_KEYS, [asc_nulls_first("offered")])

    table = hourly_history_table(Workspace(spark, output_dir))
    chart_prices = build_history_from_charts(
        load(spark, input_dir, "chart_payloads"), load(spark, input_dir, "assets")
    )
    chart_prices = materialize(chart_prices.select(*_ASSET_HOUR_KEYS, "price_usd"))
    polled_prices = hourly_closes(
        load_or_empty(spark, input_dir, "market_ticks"), lit(False).alias("backfilled")
    )
    table.upsert(chart_prices, insert_missing, seed=polled_prices.drop("tick_ts"))

    joined = table.read().join(
        chart_prices.withColumnRenamed("price_usd", "chart_price"),
        _ASSET_HOUR_KEYS,
        "left",
    )
    is_backfilled = col("backfilled")
    return joined.select(
        *_ASSET_HOUR_KEYS,
        "price_usd",
        when(is_backfilled, "backfill")
        .when(col("chart_price").isNull(), "stored")
        .otherwise("both")
        .alias("origin"),
        when(~is_backfilled, relative_change("chart_price", "price_usd")).alias(
            "chart_deviation"
        ),
    )


def chart_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chart price points at full resolution, with market cap and volume aligned by timestamp."""
    points = parse_chart_points(
        load(spark, data_dir, "chart_payloads").select("payload_id", "coin_id", "body")
    )
    return points.select(
        "payload_id",
        "point_no",
        "coin_id",
        "point_ts",
        "price_usd",
        "mktcap_usd",
        "volume_24h_usd",
    )


def market_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly market history using only the landed charts."""
    output_dir = create_scratch_folder(spark)
    backfill_history(spark, data_dir, output_dir)
    return Workspace(spark, output_dir).market_history.read()


def backfill_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly prices with gaps backfilled from charts, and the price deviation where both sources overlap."""
    return repair_gaps(spark, data_dir, create_scratch_folder(spark))
