"""Cumulative and rolling aggregates that run in linear time and split skewed series across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.times import add_hours, epoch_hour
from tickloom.operators.frames import union_all
from tickloom.operators.series import with_time_buckets
from tickloom.operators.skew import MAX_SALTS, HotKeys
from tickloom.session import get_slice_rows
from tickloom.sources.scratch import materialize


def compute_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    hours: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Replace each of ``value_cols`` with its rolling sum per key over ``[ts_utc - hours, ts_utc]``.

    A sliding frame would recompute the sum for every row, in one task per key. Instead, rows are
    bucketed by time, and each window is a suffix of one bucket, a prefix of another, and the full
    buckets in between. Nothing is subtracted, so an outlier can't degrade the precision of later sums.
    Non-hot assets use buckets as long as the window, so there are no interior buckets. Hot assets use
    one-minute buckets, or smaller ones during a burst.
    """
    df = df.select(struct(*keys).alias("_key"), "ts_utc", *value_cols)
    output_cols = ["_key.*", "ts_utc", *value_cols]
    expanded_df = _with_shifted_copies(
        materialize(df) if hot_keys else df, hours
    ).withColumn("crypto", col("_key.crypto"))
    bucketed_df = expanded_df.withColumn("_cell", floor(epoch_hour("ts_utc") / hours))
    if not hot_keys:
        return _sum_window_edges(bucketed_df, value_cols).select(*output_cols)
    is_hot = hot_keys.covers("crypto")
    hot_df = with_time_buckets(expanded_df.filter(is_hot))
    hot_sums = (
        _sum_window_edges(hot_df, value_cols)
        .join(_sum_window_interiors(hot_df, value_cols, hours), ["_key", "_cell"])
        .withColumns({name: col(name) + col("_middle")[name] for name in value_cols})
    )
    return union_all(
        _sum_window_edges(bucketed_df.filter(~is_hot), value_cols), hot_sums
    ).select(*output_cols)


def _with_shifted_copies(df: DataFrame, hours: int) -> DataFrame:
    """Add a copy of each row, shifted ``hours`` ahead and flagged ``_moved``, so both window edges share a bucket."""
    expanded_df = df.withColumn("_moved", explode(lit([False, True])))
    return expanded_df.withColumn(
        "ts_utc", add_hours("ts_utc", col("_moved").cast("long") * hours)
    )


def _sum_window_edges(expanded_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum each row's bucket up to that row, plus the remainder of the bucket in which its window starts."""
    is_shifted = col("_moved")
    bucket_window = Window.partitionBy("_key", "_cell")
    edge_sums = {
        name: F.sum(when(~is_shifted, col(name))).over(bucket_window.orderBy("ts_utc"))
        + F.sum(when(is_shifted, col(name)).otherwise(0)).over(
            bucket_window.orderBy(desc("ts_utc"))
        )
        for name in value_cols
    }
    return expanded_df.withColumns(edge_sums).filter(~is_shifted)


def _sum_window_interiors(
    expanded_df: DataFrame, value_cols: Sequence[str], hours: int
) -> DataFrame:
    """Compute ``_middle``, the interior sums shared by all windows that end in the same bucket.

    The interior consists of the full hours in the window plus the full buckets on either side of them.
    """
    is_shifted = col("_moved")
    hour_window = Window.partitionBy("_key", "_hour")
    bucket_sums = expanded_df.groupBy(
        "_key", "_cell", epoch_hour("ts_utc").alias("_hour")
    ).agg(
        struct(
            *(F.sum(when(~is_shifted, col(name))).alias(name) for name in value_cols)
        ).alias("_closing"),
        struct(
            *(F.sum(when(is_shifted, col(name))).alias(name) for name in value_cols)
        ).alias("_opening"),
    )
    components = [
        (
            col("_closing"),
            Window.partitionBy("_key").orderBy("_hour").rangeBetween(1 - hours, -1),
        ),
        (
            col("_closing"),
            hour_window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1),
        ),
        (
            col("_opening"),
            hour_window.orderBy(desc("_cell")).rowsBetween(
                Window.unboundedPreceding, -1
            ),
        ),
    ]
    interior_sums = (
        sum(
            zeroifnull(F.sum(sums[name]).over(window)) for sums, window in components
        ).alias(name)
        for name in value_cols
    )
    return bucket_sums.select("_key", "_cell", struct(*interior_sums).alias("_middle"))


def with_running_max(
    df: DataFrame, value_col: str, order_col: str, output_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_col`` per asset, excluding the current row.

    ``order_col`` must be numeric and unique. Hot assets are range-partitioned on its quantiles, and
    each range is seeded with the maximum of the preceding ranges.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    if not hot_keys:
        return df.withColumn(
            output_col,
            F.max(value_col).over(
                Window.partitionBy("crypto")
                .orderBy(order_col)
                .rowsBetween(*preceding_frame)
            ),
        )
    num_ranges = min(
        len(hot_keys.values)
        * (hot_keys.most_rows // get_slice_rows(df.sparkSession) + 1),
        MAX_SALTS,
    )
    quantiles = df.filter(hot_keys.covers("crypto")).approxQuantile(
        order_col, [n / num_ranges for n in range(1, num_ranges)], 0.25 / num_ranges
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted({0.0, *quantiles}), math.inf],
        inputCol=order_col,
        outputCol="_range",
    )
    bucketed_df = bucketizer.transform(df).withColumn(
        "_range", when(hot_keys.covers("crypto"), col("_range").cast("int"))
    )
    preceding_ranges = (
        Window.partitionBy("crypto").orderBy("_range").rowsBetween(*preceding_frame)
    )
    prior_max_df = (
        bucketed_df.filter(hot_keys.covers("crypto"))
        .groupBy("crypto", "_range")
        .agg(F.max(value_col).alias("_start"))
        .withColumn("_start", F.max("_start").over(preceding_ranges))
    )
    range_window = (
        Window.partitionBy("crypto", "_range")
        .orderBy(order_col)
        .rowsBetween(*preceding_frame)
    )
    return (
        bucketed_df.join(prior_max_df, ["crypto", "_range"], "left")
        .withColumn(output_col, greatest("_start", F.max(value_col).over(range_window)))
        .drop("_range", "_start")
    )


def with_global_running_max(
    df: DataFrame, row_count: int, value: Column, order_col: str, output_col: str
) -> DataFrame:
    """Apply :func:`with_running_max` to all rows as one series, splitting it if ``row_count`` exceeds the slice size."""
    series = df.select(
        struct("*").alias("row"),
        lit("").alias("crypto"),
        value.alias("value"),
        order_col,
    )
    hot_keys = (
        HotKeys(("",), row_count)
        if row_count > get_slice_rows(df.sparkSession)
        else HotKeys()
    )
    return with_running_max(series, "value", order_col, output_col, hot_keys).select(
        "row.*", output_col
    )
