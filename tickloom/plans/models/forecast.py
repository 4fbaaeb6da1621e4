"""Recursive multi-step forecasting with the one-hour model: each predicted price feeds the next prediction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    lit,
    posexplode,
    reverse,
    sort_array,
    struct,
)

from tickloom.functions.columns import let, with_pushdown_barrier
from tickloom.functions.times import add_hours
from tickloom.operators.ridge import LinearModel
from tickloom.plans.features.definitions import latest_feature_value
from tickloom.plans.features.serving import select_lookback_rows
from tickloom.plans.market.prices import hourly_closes
from tickloom.plans.models.bundles import Bundle, get_current_bundle
from tickloom.plans.models.scoring import zero_filled
from tickloom.sources.tables import load

DEFAULT_STEPS = 24


def forecast(
    hourly_prices: DataFrame, bundle: Bundle, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Forecast ``steps`` returns and prices per symbol. The result is empty if the bundle is not applicable.

    The recursion only needs a symbol's last 25 prices as state, so it runs as an array fold within
    one row, over a price path ordered newest first. Additional steps add no stages to the plan.
    A pipeline can't be called inside a fold, so it is applied once per step, in the same stage.
    """

    def make_point(price: Column, yhat: Column) -> Column:
        return struct(price.alias("price"), yhat.alias("yhat"))

    def make_input_getter(prices: Column) -> Callable[[str], Column]:
        return lambda name: let(latest_feature_value(name, prices), zero_filled)

    def prepend_prediction(path: Column, prediction: Column) -> Column:
        return array_prepend(
            path,
            let(
                prediction, lambda yhat: make_point(path[0]["price"] * (1 + yhat), yhat)
            ),
        )

    def extend_path(path: Column, _: Column) -> Column:
        return prepend_prediction(
            path,
            let(
                path["price"],
                lambda prices: bundle.model.predict(make_input_getter(prices)),
            ),
        )

    observed = struct(
        "age", make_point(col("price_usd"), lit(None).cast("double")).alias("point")
    )
    paths = (
        select_lookback_rows(hourly_prices)
        .filter(lit(bundle.applicable))
        .groupBy("crypto")
        .agg(
            F.max("ts_utc").alias("ts_utc"),
            sort_array(collect_list(observed))["point"].alias("path"),
        )
    )
    if isinstance(bundle.model, LinearModel):
        paths = paths.withColumn(
            "path", aggregate(array_repeat(lit(0), steps), col("path"), extend_path)
        )
    else:
        for _ in range(steps):
            paths = bundle.model.with_prediction(
                paths, "yhat", make_input_getter(col("path.price"))
            )
            paths = paths.select(
                "crypto",
                "ts_utc",
                with_pushdown_barrier(
                    prepend_prediction(col("path"), col("yhat"))
                ).alias("path"),
            )
    steps_df = paths.select(
        "crypto",
        "ts_utc",
        posexplode(reverse(F.slice("path", 1, steps))).alias("done", "next"),
    )
    step_no = col("done") + 1
    return steps_df.select(
        "crypto",
        step_no.alias("step_no"),
        add_hours("ts_utc", step_no).alias("forecast_ts"),
        "next.yhat",
        col("next.price").alias("forecast_price"),
    )


def recursive_return_forecast(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Forecast each symbol's price path for the next ``steps`` hours (24 by default) with the current model."""
    bundle = get_current_bundle(load(spark, data_dir, "model_bundles"))
    return forecast(hourly_closes(load(spark, data_dir, "market_ticks")), bundle, steps)
