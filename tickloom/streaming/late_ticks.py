"""Audit of ticks that arrive far behind their asset's latest event time, since they change hours already scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import add_hours, hours_between
from tickloom.operators.running import with_running_max
from tickloom.operators.skew import HotKeys, LookupTable, find_hot_keys
from tickloom.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from tickloom.session import run_concurrently
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.workspace import Workspace
from tickloom.streaming.runner import read_stream, start_foreach_batch

ALLOWED_LATENESS_HOURS = 2

_LATE_TICK_SCHEMA = build_schema(
    seq=LONG, crypto=TEXT, ts_utc=TIME, source=TEXT, newest_seen=TIME, hours_late=DOUBLE
)
_OUT_OF_ORDER_TICK_SCHEMA = build_schema(
    seq=LONG, crypto=TEXT, ts_utc=TIME, source=TEXT, last_seq=LONG, newest_ts=TIME
)
_PROGRESS_SCHEMA = build_schema(crypto=TEXT, last_seq=LONG, newest_ts=TIME)


def audit_table(workspace: Workspace) -> Table:
    """Return the table of ticks flagged as late."""
    return workspace.table("late_ticks", _LATE_TICK_SCHEMA, split_by="newest_seen")


def out_of_order_tick_table(workspace: Workspace) -> Table:
    """Return the table of ticks that couldn't be audited because an earlier batch had already reached their ``seq``."""
    return workspace.table(
        "quarantine/unordered_ticks", _OUT_OF_ORDER_TICK_SCHEMA, split_by="newest_ts"
    )


def late_ticks(
    ticks: DataFrame, hot_keys: HotKeys, allowed_hours: int = ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """Return the distinct ticks more than ``allowed_hours`` behind the latest event time of their asset's earlier ticks.

    Each input tick must include ``newest_ts``, its asset's latest event time from previous batches.
    """
    return (
        with_running_max(ticks, "ts_utc", "seq", "newest_seen", hot_keys)
        .withColumn("newest_seen", greatest("newest_seen", "newest_ts"))
        .filter(add_hours("ts_utc", allowed_hours) < col("newest_seen"))
        .withColumn("hours_late", hours_between("ts_utc", "newest_seen"))
    )


def start_late_tick_audit(
    ticks: DataFrame,
    output_dir: str,
    every: str | None = None,
    allowed_hours: int = ALLOWED_LATENESS_HOURS,
) -> StreamingQuery:
    """Start a stream that appends late ticks to the audit table.

    Batches should arrive in ``seq`` order; order within a batch doesn't matter. A tick at or below its asset's highest
    ``seq`` from previous batches is either a duplicate or out of order, and is written to the out-of-order tick table.
    """
    workspace = Workspace(ticks.sparkSession, output_dir)
    progress_table = workspace.keyed("state/asset_progress", _PROGRESS_SCHEMA)

    def merge_progress(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = existing_df.union(incoming_df.select("crypto", "seq", "ts_utc"))
        return combined_df.groupBy("crypto").agg(
            *(F.max(name).alias(name) for name in ("last_seq", "newest_ts"))
        )

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        progress_lookup = LookupTable(
            progress_table.read(progress_table.parts_of(batch_df)), ["crypto"]
        )
        joined_df = progress_lookup.attach(batch_df, spread_by=["seq"], how="left")
        is_out_of_order = coalesce(col("seq") <= col("last_seq"), lit(False))
        late_df = late_ticks(
            joined_df.filter(~is_out_of_order).distinct(),
            find_hot_keys(batch_df),
            allowed_hours,
        )
        run_concurrently(
            workspace.spark,
            lambda: audit_table(workspace).append(late_df, mark),
            lambda: out_of_order_tick_table(workspace).append(
                joined_df.filter(is_out_of_order), mark
            ),
        )
        progress_table.upsert(batch_df, merge_progress, mark=mark)

    valid_ticks = ticks.select("seq", "crypto", "ts_utc", "source").dropna(
        subset=["crypto", "ts_utc"]
    )
    return start_foreach_batch(
        valid_ticks, process_batch, output_dir, "late_ticks", every
    )


def stream_late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return those that arrived more than two hours behind their asset's latest event time."""
    output_dir = create_scratch_folder(spark)
    start_late_tick_audit(
        read_stream(spark, data_dir, "market_ticks"), output_dir
    ).awaitTermination()
    return audit_table(Workspace(spark, output_dir)).read()
