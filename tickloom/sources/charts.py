"""Parsing of landed price charts, which hold three arrays of ``[epoch milliseconds, value]`` pairs per coin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    try_variant_get,
    when,
)

from tickloom.functions.columns import let
from tickloom.functions.json_values import (
    as_list,
    as_number,
    parse_object,
    build_untyped_schema,
)
from tickloom.functions.times import from_epoch_millis

CHART_LISTS = ("prices", "market_caps", "total_volumes")
_PRICES, _MARKET_CAPS, _VOLUMES = range(len(CHART_LISTS))


def chart_rejection_reason() -> Column:
    """Return the rejection reason for a chart payload, or null if it is valid."""

    def get_reason(chart: Column) -> Column:
        num_points = coalesce(array_size(as_list(chart["prices"])), lit(0))
        return when(chart.isNull(), "bad_body").when(num_points == 0, "no_data")

    return let(parse_object("body", build_untyped_schema(["prices"])), get_reason)


def parse_chart_points(charts: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per price point, with the market cap and volume at the same millisecond.

    The other columns of ``charts`` are preserved. Payloads are repartitioned by ``payload_id`` while they are
    still compact strings, so aligning the arrays and any later per-payload processing need no further shuffle.
    """
    passthrough_cols = [name for name in charts.columns if name != "body"]
    chart_arrays = let(
        parse_object("body", build_untyped_schema(CHART_LISTS)),
        lambda chart: array(*(as_list(chart[name]) for name in CHART_LISTS)),
    )
    pairs = (
        charts.repartition("payload_id")
        .select(*passthrough_cols, posexplode(chart_arrays).alias("list_no", "pairs"))
        .select(
            *passthrough_cols, "list_no", posexplode("pairs").alias("place", "pair")
        )
        .select(
            *passthrough_cols,
            "list_no",
            "place",
            _pair_element(0).alias("millis"),
            _pair_element(1).alias("value"),
        )
    )

    def get_last_value(list_index: int) -> Column:
        position = when(col("list_no") == list_index, col("place"))
        return max_by("value", position).over(
            Window.partitionBy("payload_id", "millis")
        )

    points = pairs.select(
        *passthrough_cols,
        "list_no",
        (col("place") + 1).alias("point_no"),
        from_epoch_millis("millis").alias("point_ts"),
        col("value").alias("price_usd"),
        get_last_value(_MARKET_CAPS).alias("mktcap_usd"),
        get_last_value(_VOLUMES).alias("volume_24h_usd"),
    )
    return points.filter(
        (col("list_no") == _PRICES) & col("point_ts").isNotNull()
    ).drop("list_no")


def _pair_element(index: int) -> Column:
    return as_number(try_variant_get("pair", f"$[{index}]", "variant"))
