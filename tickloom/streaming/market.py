"""Incremental updates to the market history, hourly prices and hourly features from a stream of ticks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import add_hours, floor_hour
from tickloom.operators.series import asset_time_window
from tickloom.operators.skew import LookupTable
from tickloom.plans.features.definitions import LOOKBACK_ROWS, with_features
from tickloom.plans.market.ingest import merge_market_rows
from tickloom.plans.market.prices import (
    closing_value,
    hourly_closes,
    select_priced_ticks,
)
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    DOUBLE,
    FEATURE_ROW_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from tickloom.session import run_concurrently
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import computed_once, create_scratch_folder
from tickloom.sources.workspace import Workspace
from tickloom.streaming.day_index import DayIndex
from tickloom.streaming.runner import (
    with_cached_batch,
    read_stream,
    start_foreach_batch,
)

DEFAULT_LATE_HOURS = 2

_HOURLY_CLOSE_SCHEMA = build_schema(
    crypto=TEXT, ts_utc=TIME, price_usd=DOUBLE, tick_ts=TIME
)
_REJECTED_TICK_SCHEMA = build_schema(
    ARRIVAL_SCHEMA, crypto=TEXT, ts_utc=TIME, price_usd=DOUBLE, newest_seen=TIME
)


def hourly_price_table(workspace: Workspace, name: str = "hourly_prices") -> Table:
    """Return the table of hourly closing prices, with each closing tick's timestamp and ``seq``."""
    return workspace.history(name, build_schema(_HOURLY_CLOSE_SCHEMA, ARRIVAL_SCHEMA))


def closed_hour_table(workspace: Workspace) -> Table:
    """Return the table of finalized hourly closing prices, which are never updated."""
    return workspace.history("closed_hours", _HOURLY_CLOSE_SCHEMA)


def rejected_tick_table(workspace: Workspace) -> Table:
    """Return the table of ticks that arrived after their hour closed, with their asset's latest event time on arrival."""
    return workspace.table(
        "quarantine/refused_ticks", _REJECTED_TICK_SCHEMA, split_by="newest_seen"
    )


def feature_table(workspace: Workspace) -> Table:
    """Return the table of features per symbol and hour."""
    return workspace.history("hourly_features", FEATURE_ROW_SCHEMA)


def _merge_closes(stored: DataFrame, ticks: DataFrame) -> DataFrame:
    """Recompute hourly closes from the new ticks and the stored hours' closing ticks."""
    closing_ticks = stored.withColumn("ts_utc", col("tick_ts")).drop("tick_ts")
    return hourly_closes(closing_ticks.unionByName(ticks), closing_value("seq"))


def start_market_upsert(
    ticks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts ticks into the market history, keeping the highest ``seq`` per timestamp and symbol."""
    history_table = Workspace(ticks.sparkSession, output_dir).market_history

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        history_table.upsert(batch_df, merge_market_rows, mark=mark)

    return start_foreach_batch(ticks, process_batch, output_dir, "market_upsert", every)


def start_hourly_prices(
    ticks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts hourly closing prices, with no limit on how late a tick may arrive."""
    price_table = hourly_price_table(Workspace(ticks.sparkSession, output_dir))

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        price_table.upsert(batch_df, _merge_closes, mark=mark)

    return start_foreach_batch(
        select_priced_ticks(ticks), process_batch, output_dir, "hourly_prices", every
    )


def start_closed_hours(
    ticks: DataFrame,
    output_dir: str,
    every: str | None = None,
    late_hours: int = DEFAULT_LATE_HOURS,
) -> StreamingQuery:
    """Start a stream that appends each hourly close once its asset's latest tick is ``late_hours`` past the hour's end.

    Each hour is written only once, for consumers that can't handle updates. Ticks for an hour closed by an earlier
    batch go to the rejected tick table. Each asset has an independent watermark, and only open hours are kept as state.
    """
    workspace = Workspace(ticks.sparkSession, output_dir)
    open_hour_table = workspace.keyed(
        "state/open_hours", build_schema(_HOURLY_CLOSE_SCHEMA, ARRIVAL_SCHEMA)
    )
    is_closed = coalesce(
        add_hours(floor_hour("ts_utc"), 1 + late_hours) <= col("newest_seen"),
        lit(False),
    )

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        partitions = open_hour_table.parts_of(batch_df)
        existing_df = open_hour_table.read(partitions)
        latest_ts_lookup = LookupTable(
            existing_df.groupBy("crypto").agg(F.max("tick_ts").alias("newest_seen")),
            ["crypto"],
        )
        incoming_df = latest_ts_lookup.attach(batch_df, spread_by=["seq"], how="left")
        closes_df = _merge_closes(
            existing_df, incoming_df.filter(~is_closed).drop("newest_seen")
        )
        latest_tick_ts = F.max("tick_ts").over(Window.partitionBy("crypto"))
        with computed_once(closes_df.withColumn("newest_seen", latest_tick_ts)) as (
            hourly_df,
            _,
        ):
            run_concurrently(
                workspace.spark,
                lambda: rejected_tick_table(workspace).append(
                    incoming_df.filter(is_closed), mark
                ),
                lambda: closed_hour_table(workspace).append(
                    hourly_df.filter(is_closed), mark
                ),
            )
            open_hour_table.replace(hourly_df.filter(~is_closed), partitions, mark)

    return start_foreach_batch(
        select_priced_ticks(ticks), process_batch, output_dir, "closed_hours", every
    )


def start_rolling_features(
    ticks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the hourly features. A late tick updates its own hour and the following 24 rows."""
    workspace = Workspace(ticks.sparkSession, output_dir)
    price_table = hourly_price_table(workspace, "state/feature_closes")
    day_index = DayIndex(workspace, "feature_days", price_table, before=LOOKBACK_ROWS)

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        price_table.upsert(batch_df, _merge_closes, mark=mark)
        with day_index.scope(batch_df) as scope:
            scope.replace(
                feature_table(workspace),
                with_features(scope.context(price_table), asset_time_window()),
                mark,
            )

    return start_foreach_batch(
        select_priced_ticks(ticks),
        with_cached_batch(process_batch),
        output_dir,
        "rolling_features",
        every,
    )


def _run_to_completion(
    start_query: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str
) -> Workspace:
    output_dir = create_scratch_folder(spark)
    start_query(
        read_stream(spark, data_dir, "market_ticks"), output_dir
    ).awaitTermination()
    return Workspace(spark, output_dir)


def stream_market_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks into an empty market history and return the result."""
    return (
        _run_to_completion(start_market_upsert, spark, data_dir)
        .market_history.stored()
        .drop("fetch_id")
    )


def stream_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return each symbol's hourly closing prices, including the most recent hours."""
    return (
        hourly_price_table(_run_to_completion(start_hourly_prices, spark, data_dir))
        .read()
        .drop("seq")
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the finalized hourly closes, those at least two hours behind their asset's latest tick."""
    return closed_hour_table(
        _run_to_completion(start_closed_hours, spark, data_dir)
    ).read()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the hourly returns, moving averages and volatilities."""
    return feature_table(
        _run_to_completion(start_rolling_features, spark, data_dir)
    ).read()
