"""Load CSV files with mixed dialects from multiple installations into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.schemas import PREDICTION_SCHEMA
from tickloom.sources.csv_tables import (
    MARKET_CSV_LAYOUT,
    NEWS_CSV_LAYOUT,
    PREDICTION_CSV_LAYOUT,
)
from tickloom.sources.installations import load_installation_files

MARKET_FILES = ("market_history.csv", "market_latest.csv")
PREDICTION_FILES = ("predictions_history.csv", "predictions_latest.csv")
NEWS_FILE = "news_latest.csv"


def is_usable() -> Column:
    """Return a predicate matching market records with a non-null timestamp, symbol and price."""
    return (
        col("ts_utc").isNotNull()
        & col("crypto").isNotNull()
        & col("price_usd").isNotNull()
    )


def market_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load market CSV files with mixed dialects and schemas into one table.

    The ``usable`` column flags rows that have a timestamp, symbol and price.
    """
    records = load_installation_files(spark, data_dir).records(
        MARKET_CSV_LAYOUT, *MARKET_FILES
    )
    return records.drop("file_id").withColumn("usable", is_usable())


def prediction_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each installation's predictions with standard column names."""
    records = load_installation_files(spark, data_dir).preferred_records(
        PREDICTION_CSV_LAYOUT, *PREDICTION_FILES
    )
    return records.select("folder", "record_no", "file_name", *PREDICTION_SCHEMA.names)


def news_csv_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map news CSV files with varying column names to the news schema. Untagged files default to general news."""
    return (
        load_installation_files(spark, data_dir)
        .records(NEWS_CSV_LAYOUT, NEWS_FILE)
        .drop("file_id", "file_name", "id")
    )
