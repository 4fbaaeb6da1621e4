"""Report each installation's state from status files whose schema varies by writer.

A status file that is missing, empty or not a JSON object is treated as an empty status.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, nullifzero, when

from tickloom.functions.json_values import as_type, parse_object, build_untyped_schema
from tickloom.sources.installations import (
    STATUS_FILE,
    FilesAsText,
    load_installation_files,
)
from tickloom.sources.tables import find, load_texts

# JSON keys that writers use for the success flag and last run time, in order of precedence.
SUCCESS_KEYS = ("ok", "success", "is_ok", "status_ok")
LAST_RUN_KEYS = ("last_run_utc", "updated_at_utc", "ts_utc", "timestamp_utc")
UPDATE_KEYS = ("ts_utc", "updated_at_utc")

COUNTED_TABLES = (
    "market_history",
    "market_latest",
    "predictions_history",
    "predictions_latest",
    "news_latest",
)


def _with_status(files: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Parse status files into a ``status`` column. Missing keys become SQL NULL, but explicit JSON nulls do not."""
    status = parse_object("body", build_untyped_schema(keys))
    return files.withColumn("status", when(col("file_name") == STATUS_FILE, status))


def _coalesce_status_keys(*keys: str) -> Column:
    return coalesce(*(col("status")[key] for key in keys))


def _non_empty_text(value: Column) -> Column:
    return nullif(as_type(value, "STRING"), lit(""))


def build_status_badges(files: DataFrame) -> DataFrame:
    """Return each folder's status badge, last run time, stage and message.

    The badge is ``OK`` if the success flag is true, ``FAILED`` if it is false, and ``UPDATED`` otherwise.
    """
    succeeded = F.max(as_type(_coalesce_status_keys(*SUCCESS_KEYS), "BOOLEAN"))
    return (
        _with_status(files, [*SUCCESS_KEYS, *LAST_RUN_KEYS, "stage", "message"])
        .groupBy("folder")
        .agg(
            when(succeeded, "OK")
            .when(~succeeded, "FAILED")
            .otherwise("UPDATED")
            .alias("badge"),
            F.max(_non_empty_text(_coalesce_status_keys(*LAST_RUN_KEYS))).alias(
                "last_run"
            ),
            *(
                F.max(as_type(_coalesce_status_keys(key), "STRING")).alias(key)
                for key in ("stage", "message")
            ),
        )
    )


def summarize_folders(files: DataFrame) -> DataFrame:
    """Return each folder's last update time and table row counts.

    If a reported count is missing or zero, fall back to the CSV file's ``records`` count.
    """

    def build_row_count_column(table: str) -> Column:
        reported_count = nullifzero(
            F.max(as_type(_coalesce_status_keys(f"{table}_rows"), "BIGINT"))
        )
        csv_row_count = F.max(when(col("file_name") == f"{table}.csv", col("records")))
        return coalesce(reported_count, csv_row_count).alias(f"{table}_rows")

    updated_at = coalesce(
        *(_non_empty_text(_coalesce_status_keys(key)) for key in UPDATE_KEYS)
    )
    return (
        _with_status(
            files, [*UPDATE_KEYS, *(f"{table}_rows" for table in COUNTED_TABLES)]
        )
        .groupBy("folder")
        .agg(
            F.max(updated_at).alias("updated_at"),
            *map(build_row_count_column, COUNTED_TABLES),
        )
    )


def status_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installation's last run, labelled OK, FAILED or UPDATED."""
    live_files = find(spark, data_dir, "live_files")
    return build_status_badges(
        load_installation_files(spark, data_dir).listing
        if live_files is None
        else live_files
    )


def system_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each installation's last update time and row counts from its status file, falling back to CSV counts."""
    if find(spark, data_dir, "live_files") is None:
        return summarize_folders(load_installation_files(spark, data_dir).counted())
    return summarize_folders(
        FilesAsText(load_texts(spark, data_dir, "live_files")).counted()
    )
