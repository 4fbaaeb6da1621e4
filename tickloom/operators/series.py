"""Row-based windows over tick series, exact even when one asset is too large for one task.

A non-hot asset is a single window partition. A hot asset is split on time bucket boundaries into slices of
about ``spark.tickloom.sliceRows`` rows. A bucket spans one minute, or a fraction of a minute during a burst.
Only an asset's per-bucket row counts are processed in a single task, and their number is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    explode,
    floor,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    unix_micros,
    when,
    xxhash64,
)

from tickloom.functions.times import MICROS_PER_MINUTE, epoch_minute
from tickloom.operators.frames import union_all
from tickloom.operators.skew import HotKeys, find_hot_keys
from tickloom.session import get_slice_rows
from tickloom.sources.scratch import materialize

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

_ASSET_BUCKET_KEYS = ["crypto", "_cell"]


def asset_time_window() -> WindowSpec:
    """Return a per-asset window ordered by time. Use it only on series of bounded frequency, such as hourly ones."""
    return Window.partitionBy("crypto").orderBy("ts_utc")


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the row with the highest ``seq`` per ``crypto`` and ``ts_utc``.

    Partial aggregation collapses heavily duplicated ticks before the shuffle.
    """
    value_cols = [name for name in ticks.columns if name not in ("crypto", "ts_utc")]
    return ticks.groupBy("crypto", "ts_utc").agg(
        *(max_by(name, "seq").alias(name) for name in value_cols)
    )


def with_time_buckets(hot_df: DataFrame) -> DataFrame:
    """Add ``_cell``, the start of each row's time bucket in epoch microseconds, to the rows of hot assets.

    A minute in which an asset exceeds the slice size is subdivided into buckets of ``sliceRows``
    microseconds, so no bucket has more than ``sliceRows`` distinct timestamps. If there are too many such
    minutes to list, only the largest are subdivided; each of the rest holds less than 0.1% of the rows.
    """
    minute = epoch_minute("ts_utc")
    micros_in_minute = pmod(unix_micros("ts_utc"), lit(MICROS_PER_MINUTE))
    asset_minute = xxhash64("crypto", minute)
    is_burst = asset_minute.isin(*find_hot_keys(hot_df, asset_minute).values)
    offset = when(
        is_burst,
        micros_in_minute - micros_in_minute % get_slice_rows(hot_df.sparkSession),
    ).otherwise(0)
    return hot_df.withColumn("_cell", minute * MICROS_PER_MINUTE + offset)


def apply_series_window(
    ticks: DataFrame,
    transform: WindowStep,
    hot_keys: HotKeys,
    before: int = 0,
    after: int = 0,
    *,
    use_scratch: bool = True,
) -> DataFrame:
    """Deduplicate ticks and apply ``transform(df, window)`` to each asset's series.

    The row with the highest ``seq`` is kept per ``crypto`` and ``ts_utc``. ``transform`` adds columns that
    depend on at most ``before`` preceding and ``after`` following rows. Non-hot assets need one shuffle
    and one sort in total. Each slice of a hot asset is padded with copies of the adjacent buckets that
    its boundary rows depend on; the copies are dropped afterwards.

    Ticks of hot assets are read and deduplicated once, then materialized in a scratch table. The table
    lives as long as the application, so streaming jobs disable ``use_scratch`` and re-read them instead.
    """
    partition_cols = ["crypto"]
    if hot_keys:
        is_hot = hot_keys.covers("crypto")
        deduped_df = deduplicate_ticks(ticks.filter(is_hot))
        hot_df = with_time_buckets(
            materialize(deduped_df) if use_scratch else deduped_df
        )
        ticks = union_all(
            ticks.filter(~is_hot), _build_overlapping_slices(hot_df, before, after)
        )
        partition_cols.append("_slice")
    window = Window.partitionBy(*partition_cols)
    is_superseded = (
        lead("ts_utc").over(window.orderBy("ts_utc", "seq")).eqNullSafe(col("ts_utc"))
    )
    series = (
        ticks.withColumn("_superseded", is_superseded)
        .filter(~col("_superseded"))
        .drop("_superseded")
    )
    result_df = transform(series, window.orderBy("ts_utc"))
    return (
        result_df.filter(col("_slice").eqNullSafe(col("_home"))).drop("_slice", "_home")
        if hot_keys
        else result_df
    )


def with_row_numbers(series: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each asset's series, and ``series_rows``, the series' row count."""
    asset_window = Window.partitionBy("crypto")
    numbering_cols = {
        "row_no": row_number().over(asset_time_window()).cast("long"),
        "series_rows": count("*").over(asset_window),
    }
    if not hot_keys:
        return series.withColumns(numbering_cols)
    series = materialize(series)
    slice_window = Window.partitionBy("crypto", "_home")
    hot_df = with_time_buckets(series.filter(hot_keys.covers("crypto")))
    layout = _compute_bucket_layout(hot_df).select(
        *_ASSET_BUCKET_KEYS,
        "_home",
        F.min("_start").over(slice_window).alias("_offset"),
        F.sum("_rows").over(asset_window).alias("series_rows"),
    )
    row_no = col("_offset") + row_number().over(slice_window.orderBy("ts_utc"))
    numbered_hot_df = (
        _join_bucket_layout(hot_df, layout)
        .withColumn("row_no", row_no)
        .drop("_home", "_offset")
    )
    return union_all(
        series.filter(~hot_keys.covers("crypto")).withColumns(numbering_cols),
        numbered_hot_df,
    )


def _build_overlapping_slices(series: DataFrame, before: int, after: int) -> DataFrame:
    """Replicate each row to every ``_slice`` that depends on it. ``_home`` is the slice that outputs the row."""
    # A bucket is needed by any later bucket that starts fewer than ``before`` rows after it ends.
    overlap_window = (
        Window.partitionBy("crypto").orderBy("_end").rangeBetween(0, before - 1)
    )
    target_slices = collect_set("_home").over(_bucket_window().rowsBetween(-after, 0))
    if before:
        target_slices = array_union(
            target_slices, collect_set("_next_home").over(overlap_window)
        )
    layout = (
        _compute_bucket_layout(series)
        .withColumns(
            {
                "_end": col("_start") + col("_rows"),
                "_next_home": lead("_home").over(_bucket_window()),
            }
        )
        .select(*_ASSET_BUCKET_KEYS, "_home", target_slices.alias("_readers"))
    )
    return (
        _join_bucket_layout(series, layout)
        .withColumn("_slice", explode("_readers"))
        .drop("_readers")
    )


def _bucket_window() -> WindowSpec:
    return Window.partitionBy("crypto").orderBy("_cell")


def _compute_bucket_layout(series: DataFrame) -> DataFrame:
    """Compute the row count, starting row offset and assigned slice for each asset and time bucket."""
    return (
        series.groupBy(*_ASSET_BUCKET_KEYS)
        .agg(count("*").alias("_rows"))
        .withColumn("_start", F.sum("_rows").over(_bucket_window()) - col("_rows"))
        .withColumn("_home", floor(col("_start") / get_slice_rows(series.sparkSession)))
    )


def _join_bucket_layout(series: DataFrame, layout: DataFrame) -> DataFrame:
    return series.join(layout, _ASSET_BUCKET_KEYS).drop("_cell")
