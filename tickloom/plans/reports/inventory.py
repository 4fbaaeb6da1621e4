"""Summary statistics for the history tables. Check these first when a report looks stale or incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tickloom.operators.frames import union_all
from tickloom.sources.tables import load_or_empty

HISTORY_TABLES = ("market_ticks", "prediction_log", "news_history")


def history_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null timestamp count and time range of the market, prediction and news histories."""
    aggregates = (
        count("*").alias("row_count"),
        count_if(col("ts_utc").isNull()).alias("undated_rows"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
    )
    return union_all(
        *(
            load_or_empty(spark, data_dir, name).agg(
                lit(name).alias("table_name"), *aggregates
            )
            for name in HISTORY_TABLES
        )
    )
