"""Evaluate each installation's predictions against its own price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json

from tickloom.functions.text import is_asset
from tickloom.operators.recency import DEFAULT_WINDOW_HOURS
from tickloom.plans.evaluation.outcomes import compute_window_outcomes
from tickloom.plans.evaluation.track_record import compute_asset_metrics
from tickloom.plans.installations.loading import PREDICTION_FILES
from tickloom.plans.market.prices import select_priced_ticks
from tickloom.session import run_concurrently
from tickloom.sources.csv_tables import MARKET_CSV_LAYOUT, PREDICTION_CSV_LAYOUT
from tickloom.sources.installations import FILE_KEY, load_installation_files
from tickloom.sources.scratch import materialize


def _as_series(records: DataFrame) -> DataFrame:
    """Key each series by folder and asset, setting ``seq`` so that later records in a file take precedence."""
    valid_records = records.filter(is_asset("crypto") & col("ts_utc").isNotNull())
    keyed_records = valid_records.withColumns(
        {"crypto": to_json(struct("folder", "crypto")), "seq": col("record_no")}
    )
    return keyed_records.drop(*FILE_KEY, "record_no")


def installation_track_records(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Compute each installation's recent hit rate and mean absolute error per asset, using only its own CSV files."""
    files = load_installation_files(spark, data_dir)
    predictions, prices = run_concurrently(
        spark,
        lambda: materialize(
            _as_series(
                files.preferred_records(PREDICTION_CSV_LAYOUT, *PREDICTION_FILES)
            )
        ),
        lambda: materialize(
            select_priced_ticks(
                _as_series(files.records(MARKET_CSV_LAYOUT, "market_history.csv"))
            )
        ),
    )
    metrics = compute_asset_metrics(
        compute_window_outcomes(predictions, prices, hours)
    ).withColumnRenamed("crypto", "series")
    unpacked = metrics.withColumn(
        "series", from_json("series", "folder string, crypto string")
    )
    return unpacked.select("series.*", *metrics.columns[1:])
