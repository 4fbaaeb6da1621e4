"""Parse landed price responses: ``{coin_id: {"usd": ..., "usd_market_cap": ..., ...}}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    from_json,
    max_by,
    posexplode,
    when,
)
from pyspark.sql.types import MapType

from tickloom.functions.json_values import (
    as_number,
    is_object,
    parse_object,
    build_untyped_schema,
)
from tickloom.functions.times import floor_hour
from tickloom.operators.skew import LookupTable
from tickloom.schemas import TEXT

# Provider field name -> market column name.
QUOTE_FIELDS = {
    "usd": "price_usd",
    "usd_market_cap": "mktcap_usd",
    "usd_24h_vol": "volume_24h_usd",
    "usd_24h_change": "pct_change_24h",
}

HTTP_OK = 200
HTTP_RATE_LIMITED = (403, 429)


def snapshot_rejection_reason() -> Column:
    """Return the reason a response is rejected, or null if it is valid."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_response")
        .when(status.isin(*HTTP_RATE_LIMITED), "rate_limited")
        .when(status != HTTP_OK, "http_error")
        .when(~is_object("body"), "bad_body")
    )


def parse_snapshots(snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one typed market row per valid response and requested symbol, timestamped with the fetch hour.

    A symbol that the provider omitted still gets a row, with null quote values.
    """
    successful = snapshots.filter(col("http_status") == HTTP_OK)
    requested = successful.filter(is_object("body")).select(
        "fetch_id",
        "source",
        "fetched_at_utc",
        explode(array_distinct(array_compact("cryptos"))).alias("crypto"),
    )
    coin_lookup = LookupTable(assets.select("crypto", "coin_id"), ["crypto"])
    return (
        coin_lookup.attach(requested, spread_by=["fetch_id"], how="left")
        .join(_parse_quotes(successful), ["fetch_id", "coin_id"], "left")
        .select(
            "fetch_id",
            "crypto",
            floor_hour("fetched_at_utc").alias("ts_utc"),
            *QUOTE_FIELDS.values(),
            "source",
            "fetched_at_utc",
        )
    )


def _parse_quotes(snapshots: DataFrame) -> DataFrame:
    """Extract one quote per response and coin, keeping the last record if a coin is duplicated."""
    records = snapshots.select(
        "fetch_id",
        posexplode(parse_object("body", MapType(TEXT, TEXT))).alias(
            "place", "coin_id", "record"
        ),
    ).withColumn("record", from_json("record", build_untyped_schema(QUOTE_FIELDS)))
    return records.groupBy("fetch_id", "coin_id").agg(
        *(
            max_by(as_number(col("record")[field]), "place").alias(name)
            for field, name in QUOTE_FIELDS.items()
        )
    )
