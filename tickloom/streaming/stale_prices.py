"""Alert when an asset stops receiving prices, so that consumers don't rely on forecasts built on stale data.

``clock`` is the maximum event time accepted so far across all assets. Unlike a Spark watermark, it advances
per tick rather than per batch, so results don't depend on micro-batch boundaries. Ticks too far behind it are
rejected as late. This makes alerts final: once the clock passes an asset's last tick by more than the staleness
threshold plus the allowed lateness, no tick that could invalidate the alert will be accepted.

Accepted ticks are immediately aggregated to the first and last tick per asset and hour. Only the latest few
hourly rows are retained, so state stays bounded regardless of tick rate or how long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.text import is_asset, symbol
from tickloom.functions.times import add_hours, floor_hour
from tickloom.operators.frames import union_all
from tickloom.operators.running import with_global_running_max
from tickloom.plans.market.prices import closing_value, is_priced
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    DOUBLE,
    FETCHED_TICK_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from tickloom.session import run_concurrently
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import computed_once, create_scratch_folder
from tickloom.sources.workspace import Workspace
from tickloom.streaming.market import DEFAULT_LATE_HOURS
from tickloom.streaming.runner import read_stream, start_foreach_batch

DEFAULT_STALE_HOURS = 3

_STAGE = "stale_prices"
_GAP_SCHEMA = build_schema(crypto=TEXT, last_ts=TIME)
_HOURLY_STATE_SCHEMA = build_schema(
    ARRIVAL_SCHEMA,
    crypto=TEXT,
    first_ts=TIME,
    ts_utc=TIME,
    price_usd=DOUBLE,
    next_ts=TIME,
)
_REJECTION_REASONS = ("out_of_order", "future_dated", "late")


def alert_table(workspace: Workspace) -> Table:
    """Return the append-only alert table, which has one row per price gap."""
    return workspace.table(
        "stale_price_alerts",
        build_schema(_GAP_SCHEMA, last_price=DOUBLE),
        split_by="last_ts",
    )


def unmonitored_tick_table(workspace: Workspace) -> Table:
    """Return the quarantine table of rejected ticks, each with its rejection reason and the clock at arrival."""
    schema = build_schema(FETCHED_TICK_SCHEMA, reason=TEXT, clock=TIME)
    return workspace.table(
        "quarantine/unwatched_ticks", schema, split_by="fetched_at_utc"
    )


def read_alerts(workspace: Workspace) -> DataFrame:
    """Read all alerts with ``resumed_ts``, the asset's next accepted event time, or null if the gap is still open."""
    resumed_df = (
        _resumption_table(workspace)
        .read()
        .groupBy(*_GAP_SCHEMA.names)
        .agg(F.min("resumed_ts").alias("resumed_ts"))
    )
    return alert_table(workspace).read().join(resumed_df, _GAP_SCHEMA.names, "left")


def start_stale_price_alerts(
    ticks: DataFrame,
    output_dir: str,
    every: str | None = None,
    silent_hours: int = DEFAULT_STALE_HOURS,
    late_hours: int = DEFAULT_LATE_HOURS,
) -> StreamingQuery:
    """Start a query that alerts when an asset has no price for over ``silent_hours``, even if prices never resume.

    Rows missing an asset, event time, fetch time or finite price are ignored, and duplicate rows are dropped.
    A tick is rejected if its event time is after its fetch time or more than ``late_hours`` behind the clock.
    Batches must arrive in ``seq`` order; a tick below the last processed ``seq`` is rejected as out of order.
    """
    if silent_hours < 1 or late_hours < 0:
        raise ValueError(
            "A silence lasts at least an hour, and the allowed lateness can't be negative."
        )
    workspace = Workspace(ticks.sparkSession, output_dir)
    state_table = workspace.table("state/watched_hours", _HOURLY_STATE_SCHEMA)

    def is_past_deadline(clock: int | None) -> Column:
        return (
            add_hours("ts_utc", silent_hours + late_hours)
            < _timestamp_from_micros(clock)
        ).eqNullSafe(True)

    def publish_alerts(
        hourly_df: DataFrame,
        prev_clock: int | None,
        clock: int | None,
        marker: CommitMarker,
    ) -> None:
        is_gap = col("next_ts").isNull() | (
            col("next_ts") > add_hours("ts_utc", silent_hours)
        )
        gaps_df = hourly_df.filter(is_gap & is_past_deadline(clock)).withColumn(
            "is_new", ~is_past_deadline(prev_clock)
        )
        gaps_df = gaps_df.selectExpr(
            "*", "ts_utc AS last_ts", "price_usd AS last_price", "next_ts AS resumed_ts"
        )
        resumed_df = gaps_df.filter(
            "resumed_ts IS NOT NULL AND (is_new OR NOT resumed_ts <=> known_next_ts)"
        )
        run_concurrently(
            workspace.spark,
            lambda: alert_table(workspace).append(gaps_df.filter("is_new"), marker),
            lambda: _resumption_table(workspace).append(resumed_df, marker),
        )

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        if state_table.has_seen(marker):
            return
        prev_positions = {
            name: state_table.position(name) for name in ("clock", "last_seq")
        }
        with (
            computed_once(batch_df.distinct()) as (deduplicated_df, count),
            computed_once(
                _validate_ticks(deduplicated_df, count, late_hours, **prev_positions)
            ) as (validated_df, _),
            computed_once(
                _build_hourly_state(
                    state_table.read(), validated_df.filter("reason IS NULL")
                )
            ) as (hourly_df, _),
        ):
            metrics = (
                validated_df.agg(*_summary_aggregates(**prev_positions))
                .first()
                .asDict()
            )
            new_positions = {name: metrics.pop(name) for name in prev_positions}
            run_concurrently(
                workspace.spark,
                lambda: unmonitored_tick_table(workspace).append(
                    validated_df.filter(col("reason").isin(*_REJECTION_REASONS)), marker
                ),
                lambda: publish_alerts(
                    hourly_df, prev_positions["clock"], new_positions["clock"], marker
                ),
            )
            workspace.record_status(_STAGE, mark=marker, **metrics)
            is_evictable = is_past_deadline(new_positions["clock"]) & (
                add_hours("next_ts", late_hours)
                <= _timestamp_from_micros(new_positions["clock"])
            )
            position_markers = (
                CommitMarker(name, position)
                for name, position in new_positions.items()
                if position is not None
            )
            state_table.replace(
                hourly_df.filter(~is_evictable.eqNullSafe(True)),
                None,
                marker,
                *position_markers,
            )

    normalized_df = ticks.select(*FETCHED_TICK_SCHEMA.names).withColumn(
        "crypto", with_pushdown_barrier(symbol("crypto"))
    )
    return start_foreach_batch(normalized_df, process_batch, output_dir, _STAGE, every)


def stream_stale_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available ticks and return the finalized alerts, each with its last price and resumption time."""
    output_dir = create_scratch_folder(spark)
    start_stale_price_alerts(
        read_stream(spark, data_dir, "market_ticks"), output_dir
    ).awaitTermination()
    return read_alerts(Workspace(spark, output_dir))


def _resumption_table(workspace: Workspace) -> Table:
    """Return the table of gap end times. A tick within the allowed lateness can shorten a gap, which appends a row."""
    return workspace.table(
        "stale_price_resumptions",
        build_schema(_GAP_SCHEMA, resumed_ts=TIME),
        split_by="last_ts",
    )


def _timestamp_from_micros(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("long"))


def _validate_ticks(
    ticks: DataFrame,
    count: int,
    late_hours: int,
    clock: int | None,
    last_seq: int | None,
) -> DataFrame:
    """Add the ``clock`` at each tick's arrival and the ``reason`` it was ignored or rejected (null if accepted)."""
    is_usable = is_priced() & is_asset("crypto") & col("fetched_at_utc").isNotNull()
    seq = col("seq")
    reason = col("reason")
    last_seq_col = lit(last_seq).cast("long")
    reason_expr = when(~is_usable.eqNullSafe(True), "ignored").when(
        seq < last_seq_col, "out_of_order"
    )
    flagged_df = ticks.filter(~seq.eqNullSafe(last_seq_col)).withColumn(
        "reason",
        reason_expr.when(col("ts_utc") > col("fetched_at_utc"), "future_dated"),
    )
    # Late ticks are already behind the clock, so including them doesn't affect the running max.
    with_clock_df = with_global_running_max(
        flagged_df, count, when(reason.isNull(), col("ts_utc")), "seq", "clock"
    )
    with_clock_df = with_clock_df.withColumn(
        "clock", greatest("clock", _timestamp_from_micros(clock))
    )
    is_late = add_hours("ts_utc", late_hours) < col("clock")
    return with_clock_df.withColumn("reason", coalesce(reason, when(is_late, "late")))


def _summary_aggregates(clock: int | None, last_seq: int | None) -> list[Column]:
    reason = col("reason")
    max_accepted_micros = F.max(when(reason.isNull(), unix_micros("ts_utc")))
    return [
        greatest(max_accepted_micros, lit(clock)).alias("clock"),
        greatest(F.max("seq"), lit(last_seq)).alias("last_seq"),
        F.count("*").alias("ticks_seen"),
        count_if(reason == "ignored").alias("ticks_ignored"),
        count_if(reason.isin(*_REJECTION_REASONS)).alias("ticks_refused"),
        count_if(reason.isNull()).alias("ticks_accepted"),
    ]


def _build_hourly_state(state_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Merge ticks into the state per asset and hour: first timestamp, last tick, and new and previous ``next_ts``."""
    combined_df = union_all(state_df, accepted_df.withColumn("first_ts", col("ts_utc")))
    hourly_df = combined_df.groupBy("crypto", floor_hour("ts_utc").alias("hour")).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("ts_utc").alias("ts_utc"),
        closing_value("seq"),
        closing_value("price_usd"),
        F.max("next_ts").alias("known_next_ts"),
    )
    return hourly_df.withColumn(
        "next_ts", lead("first_ts").over(Window.partitionBy("crypto").orderBy("hour"))
    )
