"""The market's hourly return, weighted by market value, and how much of each asset's movement is only that."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    lag,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickloom.functions.numbers import finite, relative_change
from tickloom.functions.times import add_hours
from tickloom.operators.skew import LookupTable
from tickloom.plans.market.prices import (
    closing_value,
    hourly_closes,
    is_priced,
    normalize_and_filter_assets,
)
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace


def compute_weighted_returns(ticks: DataFrame) -> DataFrame:
    """Each asset's return since the clock hour just before, none across a gap, and its market value then as ``weight``.

    Only positive prices count, and only positive market values weigh.
    """
    priced = normalize_and_filter_assets(
        ticks.filter(is_priced() & (col("price_usd") > 0))
    )
    earlier = lag(struct("ts_utc", "price_usd", "mktcap_usd")).over(
        Window.partitionBy("crypto").orderBy("ts_utc")
    )
    hours = hourly_closes(priced, closing_value("mktcap_usd")).withColumn(
        "earlier", earlier
    )
    value = finite("earlier.mktcap_usd")
    return hours.filter(add_hours("earlier.ts_utc", 1) == col("ts_utc")).select(
        "crypto",
        "ts_utc",
        relative_change("price_usd", "earlier.price_usd").alias("asset_return"),
        when(value > 0, value).alias("weight"),
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Per hour: the weighted mean of the returns, the number of ``assets`` in it, and their ``market_value``."""
    return (
        returns.dropna(subset="weight")
        .groupBy("ts_utc")
        .agg(
            (F.sum(col("weight") * col("asset_return")) / F.sum("weight")).alias(
                "market_return"
            ),
            count("*").alias("assets"),
            F.sum("weight").alias("market_value"),
        )
    )


def compute_exposures(returns: DataFrame, market: DataFrame) -> DataFrame:
    """Per asset, over the ``hours`` that have both returns: its ``beta`` and its ``correlation`` with the market.

    Both are null if the market never varied. An asset that never varied has a beta of 0 and no correlation.
    """

    def varies(name: str) -> Column:
        return F.min(name) < F.max(name)

    paired = LookupTable(market.select("ts_utc", "market_return"), ["ts_utc"]).attach(
        returns, spread_by=["crypto"]
    )
    covariance = when(
        varies("asset_return"), covar_pop("asset_return", "market_return")
    )
    market_variance = when(varies("market_return"), var_pop("market_return"))
    return paired.groupBy("crypto").agg(
        count("*").alias("hours"),
        try_divide(zeroifnull(covariance), market_variance).alias("beta"),
        try_divide(
            covariance, sqrt(market_variance) * stddev_pop("asset_return")
        ).alias("correlation"),
    )


def report_exposure(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish the hourly market returns as ``market_returns``, and return each asset's exposure to them."""
    returns = materialize(
        compute_weighted_returns(load(spark, data_dir, "market_ticks"))
    )
    market = Workspace(spark, output_dir).publish(
        "market_returns", market_returns(returns), order=["ts_utc"]
    )
    return compute_exposures(returns, market)


def market_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each asset's hourly movement is the market's: its beta and its correlation."""
    return report_exposure(spark, data_dir, create_scratch_folder(spark))
