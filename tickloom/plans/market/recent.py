"""Recent prices per asset: the time window shown in charts and the summary metrics derived from it.

The window contains the prices at most ``hours`` before the asset's latest price. Recent volatility is
the sample standard deviation of the returns in its last 12 rows, provided that the whole window has
at least six returns. A return requires a non-zero previous price inside the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tickloom.functions.numbers import relative_change
from tickloom.functions.times import add_hours
from tickloom.operators.frames import union_all
from tickloom.operators.recency import DEFAULT_WINDOW_HOURS, RecentWindow
from tickloom.operators.series import (
    asset_time_window,
    deduplicate_ticks,
    apply_series_window,
    with_time_buckets,
)
from tickloom.operators.skew import HotKeys
from tickloom.plans.market.prices import (
    clean_asset_ticks,
    with_next_return,
    with_return,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import load

VOLATILITY_ROWS = 12
MIN_RETURNS = 6


def compute_summary_metrics(
    ticks: DataFrame, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Compute each asset's latest timestamp, price and return, recent volatility, and window row count.

    Returns are computed only for the last 13 prices. The number of returns in the window is a simple count,
    since every non-zero price except the latest is followed by one. Hot keys are first reduced per time bucket.
    """
    clean_ticks = clean_asset_ticks(ticks)
    window = RecentWindow(clean_ticks, hours)
    count_exprs = {
        "window_rows": lit(1),
        "non_zero": (col("price_usd") != 0).cast("int"),
    }
    prices = deduplicate_ticks(window.keep(clean_ticks)).withColumns(count_exprs)
    if hot_keys := window.hot():
        is_hot = hot_keys.covers("crypto")
        hot_prices = with_time_buckets(materialize(prices.filter(is_hot)))
        prices = union_all(
            prices.filter(~is_hot),
            _get_latest_prices(hot_prices, list(count_exprs), "_cell"),
        )
    summary = (
        with_return(_get_latest_prices(prices, list(count_exprs)), asset_time_window())
        .groupBy("crypto")
        .agg(
            F.max("ts_utc").alias("latest_ts"),
            min_by("price_usd", "age").alias("latest_price"),
            min_by("return_1h", "age").alias("last_return"),
            stddev_samp("return_1h").alias("recent_vol"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )
    return_count = col("non_zero") - (col("latest_price") != 0).cast("int")
    return summary.withColumn(
        "recent_vol", when(return_count >= MIN_RETURNS, col("recent_vol"))
    ).drop("non_zero")


def _get_latest_prices(
    prices: DataFrame, count_cols: list[str], *partition_cols: str
) -> DataFrame:
    """Return the last 13 prices per asset and ``partition_cols``, with ``count_cols`` totals on the latest row."""
    newest_first = Window.partitionBy("crypto", *partition_cols).orderBy(desc("ts_utc"))
    unbounded = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = prices.withColumns(
        {"age": row_number().over(newest_first)}
        | {c: F.sum(c).over(unbounded) for c in count_cols}
    )
    totals = {name: when(col("age") == 1, col(name)) for name in count_cols}
    return ranked.filter(col("age") <= VOLATILITY_ROWS + 1).withColumns(totals)


def compute_volatility_history(
    prices: DataFrame, hot_keys: HotKeys, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Compute the trailing-window ``recent_vol`` and the next return for every non-zero price."""
    window_start = add_hours("ts_utc", -hours)
    return_cols = [f"_return_{lag}" for lag in range(VOLATILITY_ROWS)]

    def with_lagged_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        price = [
            col("price_usd"),
            *(
                F.lag("price_usd", lag + 1).over(window)
                for lag in range(VOLATILITY_ROWS)
            ),
        ]
        lagged_returns = {
            name: when(
                F.lag("ts_utc", lag + 1).over(window) >= window_start,
                relative_change(price[lag], price[lag + 1]),
            )
            for lag, name in enumerate(return_cols)
        }
        return with_next_return(df.withColumns(lagged_returns), window)

    def enforce_min_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        has_min_returns = F.lag("ts_utc", MIN_RETURNS).over(window) >= window_start
        return df.withColumn("recent_vol", when(has_min_returns, col("recent_vol")))

    returns_df = apply_series_window(
        prices, with_lagged_returns, hot_keys, before=VOLATILITY_ROWS, after=1
    ).filter(col("price_usd") != 0)
    vol_df = _with_row_stddev(returns_df, return_cols, "recent_vol")
    vol_df = vol_df.select("crypto", "ts_utc", "seq", "actual_1h_ahead", "recent_vol")
    # The second pass excludes zero prices, since any number of them may lie between two returns.
    return apply_series_window(
        materialize(vol_df) if hot_keys else vol_df,
        enforce_min_returns,
        hot_keys,
        before=MIN_RETURNS,
    ).drop("seq")


def _with_row_stddev(df: DataFrame, columns: list[str], output_col: str) -> DataFrame:
    """Add the row-wise sample standard deviation of ``columns``, ignoring nulls."""

    def build_sum_sql(template: str) -> str:
        return " + ".join(f"coalesce({template.format(name)}, 0)" for name in columns)

    return (
        df.withColumn("_count", expr(build_sum_sql("int({} IS NOT NULL)")))
        .withColumn("_mean", try_divide(expr(build_sum_sql("{}")), "_count"))
        .withColumn("_squares", expr(build_sum_sql("({0} - _mean) * ({0} - _mean)")))
        .withColumn(
            output_col,
            when(col("_count") > 1, sqrt(col("_squares") / (col("_count") - 1))),
        )
    )


def price_history_window(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Return each asset's last ``hours`` of prices and observed returns, for the price and return charts."""
    clean_ticks = clean_asset_ticks(load(spark, data_dir, "market_ticks"))
    window = RecentWindow(clean_ticks, hours)
    return apply_series_window(
        window.keep(clean_ticks), with_return, window.hot(), before=1
    ).drop("seq")


def market_kpi_snapshot(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Return each asset's latest price, last return and recent volatility."""
    return compute_summary_metrics(load(spark, data_dir, "market_ticks"), hours)
