"""Feature definitions.

All lags and windows are measured in rows per asset, not clock hours: after a gap, ``return_24h`` spans more
than a day. A feature is null until all of its inputs are available. Returns are fractions, not percentages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, lit, sequence, sqrt, transform

from tickloom.functions.across import row_mean, row_sum_squared_deviations
from tickloom.functions.columns import let
from tickloom.functions.numbers import relative_change

# Feature names mapped to their lag or window size, in rows.
RETURN_LAGS = {"return_1h": 1, "return_24h": 24}
MOVING_AVERAGE_WINDOWS = {"ma_3": 3, "ma_6": 6, "ma_24": 24}
VOLATILITY_WINDOWS = {"vol_6": 6, "vol_24": 24}

# Maximum number of preceding rows that any feature depends on.
LOOKBACK_ROWS = 24

TARGET = "return_1h_ahead"


def with_features(prices: DataFrame, window: WindowSpec) -> DataFrame:
    """Add all feature columns to a price series. They share one sort, and unselected features are pruned.

    Spark recomputes a sliding frame for every row. Lags are several times cheaper, so the 6-row
    features are built from lagged prices, and the 24-row features from four lagged 6-row blocks.
    """
    price_cols = ["price_usd", *(f"_price_{offset}" for offset in range(1, 7))]
    return_cols = ["return_1h", *(f"_return_{offset}" for offset in range(1, 6))]
    block_cols = {
        name: [name, *(f"_{name}_{offset}" for offset in (6, 12, 18))]
        for name in ("ma_6", "_drift", "_scatter")
    }

    def build_lags(names: list[str], stride: int) -> dict[str, Column]:
        return {
            name: F.lag(names[0], n * stride).over(window)
            for n, name in enumerate(names)
            if n
        }

    # The total sum of squares of 24 returns is the within-block plus the between-block sum of squares.
    sum_squares_24 = f"{' + '.join(block_cols['_scatter'])} + 6 * {row_sum_squared_deviations(block_cols['_drift'])}"
    return (
        prices.withColumns(
            build_lags(price_cols, 1) | build_lags(["price_usd", "_price_24"], 24)
        )
        .selectExpr(
            "*",
            *(
                f"try_divide({price_cols[n]}, {price_cols[n + 1]}) - 1 AS {name}"
                for n, name in enumerate(return_cols)
            ),
        )
        .selectExpr(
            *prices.columns,
            "return_1h",
            "try_divide(price_usd, _price_24) - 1 AS return_24h",
            f"{row_mean(price_cols[:3])} AS ma_3",
            f"{row_mean(price_cols[:6])} AS ma_6",
            f"{row_mean(return_cols)} AS _drift",
            f"{row_sum_squared_deviations(return_cols)} AS _scatter",
        )
        .withColumns(
            {
                name: lag
                for names in block_cols.values()
                for name, lag in build_lags(names, 6).items()
            }
        )
        .selectExpr(
            *prices.columns,
            *RETURN_LAGS,
            "ma_3",
            "ma_6",
            f"{row_mean(block_cols['ma_6'])} AS ma_24",
            "sqrt(_scatter / 5) AS vol_6",
            f"sqrt(({sum_squares_24}) / 23) AS vol_24",
        )
    )


def latest_feature_value(name: str, prices: Column) -> Column:
    """Compute one feature for the latest row of a series, given an array of prices ordered newest first."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def build_window_array(size: int, value_at) -> Column:
        return transform(sequence(lit(size - 1), lit(0)), value_at)

    def sample_stddev(values: Column) -> Column:
        squared_deviations = let(
            sum_array(values) / F.size(values),
            lambda mean: transform(values, lambda x: (x - mean) ** 2),
        )
        return sqrt(sum_array(squared_deviations) / (F.size(values) - 1))

    if name in RETURN_LAGS:
        return relative_change(prices[0], get(prices, RETURN_LAGS[name]))
    if name in MOVING_AVERAGE_WINDOWS:
        return (
            sum_array(
                build_window_array(
                    MOVING_AVERAGE_WINDOWS[name], lambda lag: get(prices, lag)
                )
            )
            / MOVING_AVERAGE_WINDOWS[name]
        )
    if name in VOLATILITY_WINDOWS:
        returns = build_window_array(
            VOLATILITY_WINDOWS[name],
            lambda lag: relative_change(get(prices, lag), get(prices, lag + 1)),
        )
        return let(returns, sample_stddev)
    return prices[0]
