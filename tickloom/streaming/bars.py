"""Hourly OHLC bars per asset, each emitted once by a stateful event-time aggregation.

A bar must include every tick in its hour exactly once, so tick ids and open bars are kept in the state
store. A global watermark across all assets bounds that state to the last few hours. The trade-off is that
ticks behind the watermark are dropped, and a single tick dated far in the future would close every
earlier window. Future-dated ticks are therefore quarantined before they can advance the watermark, and
every dropped tick is recorded and reconciled against Spark's own count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.operators.frames import union_all
from tickloom.plans.market.prices import (
    closing_value,
    is_priced,
    normalize_and_filter_assets,
)
from tickloom.schemas import DOUBLE, FETCHED_TICK_SCHEMA, LONG, TEXT, TIME, build_schema
from tickloom.session import run_concurrently
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import computed_once, create_scratch_folder
from tickloom.sources.workspace import Workspace
from tickloom.streaming.market import DEFAULT_LATE_HOURS
from tickloom.streaming.runner import read_stream, start_foreach_batch

_STAGE = "price_bars"
_BAR_SCHEMA = build_schema(
    crypto=TEXT,
    ts_utc=TIME,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    ticks=LONG,
)
_MILLIS_PER_HOUR = 3_600_000


def bar_table(workspace: Workspace) -> Table:
    """Return the table of finalized bars."""
    return workspace.history("price_bars", _BAR_SCHEMA)


def rejected_bar_tick_table(workspace: Workspace) -> Table:
    """Return the quarantine table of ticks rejected as ``late`` or ``future_dated``, including redeliveries."""
    return workspace.table(
        "quarantine/unbarred_ticks",
        build_schema(FETCHED_TICK_SCHEMA, reason=TEXT),
        split_by="fetched_at_utc",
    )


def start_price_bars(
    ticks: DataFrame,
    output_dir: str,
    every: str | None = None,
    late_hours: int = DEFAULT_LATE_HOURS,
) -> StreamingQuery:
    """Append each asset's hourly bar once the latest tick of any asset is ``late_hours`` past the hour's end.

    Ticks without an asset, event time, fetch time or finite price are ignored. Each batch writes a status
    record with its counts, and another under ``price_bars_progress`` with the state size. The latter
    reports a failure if Spark's dropped-row count differs from the number of ticks recorded as late.
    """
    workspace = Workspace(ticks.sparkSession, output_dir)
    bars = bar_table(workspace)
    quarantine = rejected_bar_tick_table(workspace)
    valid_ticks = normalize_and_filter_assets(
        ticks.filter(is_priced())
        .dropna(subset="fetched_at_utc")
        .select(*FETCHED_TICK_SCHEMA.names)
    )
    is_future = col("ts_utc") > col("fetched_at_utc")

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        # Computing the batch commits the state store, so it must be computed exactly once, even on replay.
        with computed_once(batch) as (batch, _):
            if quarantine.has_seen(mark):
                return
            # Spark drops late ticks using the previous batch's watermark, which starts at the epoch.
            watermark, late_cutoff = (
                quarantine.position(name) or 0 for name in ("watermark", "late_up_to")
            )
            is_late = col("ts_utc") <= timestamp_millis(lit(late_cutoff))
            reason = when(is_future, "future_dated").when(is_late, "late")
            batch_ticks = batch.filter("seq IS NOT NULL").withColumn("reason", reason)
            summary = batch_ticks.agg(
                F.max(when(~is_future, unix_millis("ts_utc"))).alias("newest"),
                count("*").alias("ticks_seen"),
                *(
                    count_if(reason == name).alias(f"ticks_{name}")
                    for name in ("late", "future_dated")
                ),
            )
            counts, write_counts = run_concurrently(
                workspace.spark,
                lambda: summary.first().asDict(),
                lambda: bars.append(batch.filter("seq IS NULL"), mark, tally={}),
            )
            next_watermark = max(
                watermark, (counts.pop("newest") or 0) - late_hours * _MILLIS_PER_HOUR
            )
            workspace.record_status(
                _STAGE, mark=mark, **counts, bars_written=write_counts["rows"]
            )
            watermark_markers = CommitMarker("watermark", next_watermark), CommitMarker(
                "late_up_to", watermark
            )
            quarantine.append(
                batch_ticks.filter("reason IS NOT NULL"), mark, *watermark_markers
            )

    def reconcile(progress: StreamingQueryProgress) -> None:
        mark = CommitMarker(str(progress.id), progress.batchId)
        dropped_rows = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
        counts_match = dropped_rows == workspace.status_of(_STAGE, mark)["ticks_late"]
        workspace.record_status(
            f"{_STAGE}_progress",
            counts_match,
            mark,
            ticks_dropped=dropped_rows,
            state_rows=state_rows,
        )

    watermarked_ticks = valid_ticks.filter(~is_future).withWatermark(
        "ts_utc", f"{late_hours} hours"
    )
    return start_foreach_batch(
        union_all(valid_ticks, _aggregate_bars(watermarked_ticks)),
        process_batch,
        output_dir,
        _STAGE,
        every,
        reconcile,
    )


def _aggregate_bars(ticks: DataFrame) -> DataFrame:
    hourly_groups = ticks.dropDuplicates(["seq", "ts_utc"]).groupBy(
        "crypto", window("ts_utc", "1 hour")
    )
    bars = hourly_groups.agg(
        min_by("price_usd", struct("ts_utc", "seq")).alias("open"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        closing_value("price_usd").alias("close"),
        count("*").alias("ticks"),
    )
    return bars.withColumn("ts_utc", col("window.start")).select(*_BAR_SCHEMA.names)


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available ticks and return the finalized hourly bars."""
    output_dir = create_scratch_folder(spark)
    start_price_bars(
        read_stream(spark, data_dir, "market_ticks"), output_dir
    ).awaitTermination()
    return bar_table(Workspace(spark, output_dir)).read()
