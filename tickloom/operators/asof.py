"""As-of joins that union the probe rows with the time series to avoid an inequality join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.functions.times import floor_hour
from tickloom.operators.frames import union_all
from tickloom.operators.series import deduplicate_ticks, with_time_buckets
from tickloom.operators.skew import HotKeys
from tickloom.sources.scratch import materialize


def _last_non_null(
    value_col: str, window: WindowSpec, until: int = Window.currentRow
) -> Column:
    """Return the last non-null value in ``window``, up to and including the row offset ``until``."""
    return last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, until)
    )


def join_nearest_values(
    probes_df: DataFrame, ticks_df: DataFrame, value_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Add ``value_col`` from the nearest tick on each side of every probe, matching on ``crypto`` and ``ts_utc``.

    ``at_or_before`` and ``at_or_after`` have no maximum time distance and are null if no such tick exists.
    Timestamp ties are broken by the highest ``seq``. Hot assets are partitioned into time buckets of a
    minute or less, and a probe with no match in its own bucket falls back to the nearest bucket with one.
    """
    partition_cols = ["crypto"]
    ticks_df = ticks_df.withColumn("_probe", lit(False))
    tagged_probes_df = probes_df.withColumn("_probe", lit(True))
    timeline_df = union_all(ticks_df, tagged_probes_df)
    if hot_keys:
        is_hot = hot_keys.covers("crypto")
        hot_df = union_all(
            deduplicate_ticks(ticks_df.filter(is_hot)), tagged_probes_df.filter(is_hot)
        )
        hot_df = with_time_buckets(materialize(hot_df))
        timeline_df = union_all(timeline_df.filter(~is_hot), hot_df)
        partition_cols.append("_cell")
    window = Window.partitionBy(*partition_cols)
    result_df = timeline_df.withColumns(
        {
            "at_or_before": _last_non_null(
                value_col, window.orderBy("ts_utc", "_probe", "seq")
            ),
            "at_or_after": _last_non_null(
                value_col, window.orderBy(desc("ts_utc"), "_probe", "seq")
            ),
        }
    ).filter("_probe")
    if hot_keys:
        result_df = result_df.join(
            _adjacent_bucket_values(hot_df, value_col), partition_cols, "left"
        ).withColumns(
            {
                "at_or_before": coalesce("at_or_before", "_earlier"),
                "at_or_after": coalesce("at_or_after", "_later"),
            }
        )
    return result_df.select(*probes_df.columns, "at_or_before", "at_or_after")


def _adjacent_bucket_values(timeline_df: DataFrame, value_col: str) -> DataFrame:
    """Return the last value before and the first value after each time bucket."""
    tick_ts = when(~col("_probe"), col("ts_utc"))
    asset_window = Window.partitionBy("crypto")
    return (
        timeline_df.groupBy("crypto", "_cell")
        .agg(
            min_by(value_col, tick_ts).alias("_open"),
            max_by(value_col, tick_ts).alias("_close"),
        )
        .select(
            "crypto",
            "_cell",
            _last_non_null("_close", asset_window.orderBy("_cell"), until=-1).alias(
                "_earlier"
            ),
            _last_non_null(
                "_open", asset_window.orderBy(desc("_cell")), until=-1
            ).alias("_later"),
        )
    )


def join_hourly_as_of(
    targets_df: DataFrame, time_col: str, hourly_df: DataFrame
) -> DataFrame:
    """Join each target to its asset's latest ``hourly_df`` row at or before ``time_col``, dropping unmatched targets.

    Only distinct target hours are looked up, so the window partition size doesn't depend on how many
    targets an asset has per hour.
    """
    targets_df = targets_df.withColumn("_hour", floor_hour(time_col))
    row_struct = struct(*(name for name in hourly_df.columns if name != "crypto"))
    timeline_df = union_all(
        hourly_df.select(
            "crypto",
            col("ts_utc").alias("_hour"),
            row_struct.alias("_row"),
            lit(False).alias("_probe"),
        ),
        targets_df.select("crypto", "_hour").distinct().withColumn("_probe", lit(True)),
    )
    lookup_df = timeline_df.withColumn(
        "_row",
        _last_non_null("_row", Window.partitionBy("crypto").orderBy("_hour", "_probe")),
    )
    lookup_df = lookup_df.filter(col("_probe") & col("_row").isNotNull()).select(
        "crypto", "_hour", "_row.*"
    )
    return targets_df.join(lookup_df, ["crypto", "_hour"]).drop("_hour")
