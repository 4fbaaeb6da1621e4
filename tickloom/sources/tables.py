"""Load input tables by name, always with their declared schema.

A table is read from ``<folder>/<name>.parquet``, a file or a folder of files; missing columns are null.
If that path doesn't exist, loading falls back to the table that the jobs published in that folder, and
then to the CSV file of a single-machine installation. Every report therefore supports all three sources.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, unix_micros, when

from tickloom.operators.frames import (
    conform_to_schema,
    create_empty_df,
    create_local_df,
    union_all,
)
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.sources.csv_tables import (
    MARKET_CSV_LAYOUT,
    NEWS_CSV_LAYOUT,
    PREDICTION_CSV_LAYOUT,
)
from tickloom.sources.files import Location
from tickloom.sources.scratch import materialize_with_count
from tickloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

_CSV_FILES = {
    "market_ticks": (MARKET_CSV_LAYOUT, "market_history.csv"),
    "market_latest": (MARKET_CSV_LAYOUT, "market_latest.csv"),
    "prediction_log": (PREDICTION_CSV_LAYOUT, "predictions_history.csv"),
    "predictions_latest": (PREDICTION_CSV_LAYOUT, "predictions_latest.csv"),
    "news_history": (NEWS_CSV_LAYOUT, "news_history.csv", "news_latest.csv"),
}

_MIN_SCAN_TASK_BYTES = 4 * 1024 * 1024


def find(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Return the named table, or None if it is not in the folder."""
    for reader in (_read_landed, _read_published, _read_text_files):
        if (table := reader(Location(spark, folder), name)) is not None:
            if name == "model_bundles":
                return _with_full_paths(table, folder)
            return (
                _with_arrival_seq(table)
                if "seq" in INPUT_SCHEMAS[name].names
                else table
            )
    return None


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the named table, raising ``FileNotFoundError`` if it is missing."""
    table = find(spark, folder, name)
    if table is None:
        raise FileNotFoundError(f"The table {name} is missing from {folder}.")
    return table


def load_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table of expensive-to-process text, repartitioning by id if the scan wouldn't use all cores.

    Spark sizes scan tasks by compressed bytes, so a few megabytes, which may take minutes to parse,
    go to one task. A table large enough to use every core keeps its partitioning.
    """
    table = load(spark, folder, name)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0
        < (Location(spark, folder) / f"{name}.parquet").size()
        < cores * _MIN_SCAN_TASK_BYTES
    )
    return table.repartition(cores, table.columns[0]) if is_small else table


def load_or_empty(
    spark: SparkSession, folder: str, name: str, fallback: str | None = None
) -> DataFrame:
    """Load the named table. If it is missing or empty, return the ``fallback`` table or else an empty DataFrame."""
    table = find(spark, folder, name)
    fallback_table = find(spark, folder, fallback) if fallback else None
    if fallback_table is not None and (table is None or table.isEmpty()):
        return fallback_table
    return create_empty_df(spark, INPUT_SCHEMAS[name]) if table is None else table


def _with_arrival_seq(df: DataFrame) -> DataFrame:
    """Use event time as the arrival order where ``seq`` is null, as in a table with one row per key."""
    return df.withColumn("seq", coalesce("seq", unix_micros("ts_utc"), lit(0)))


def _with_full_paths(bundles: DataFrame, folder: str) -> DataFrame:
    """Resolve pipeline paths against ``folder``. Bundles store relative paths so that the folder can be moved."""
    path = col("pipeline_path")
    full_path = when(path.rlike(r"\A(/|\w+:)"), path).otherwise(
        concat(lit(f"{folder}/"), path)
    )
    return bundles.withColumn("pipeline_path", full_path)


def _read_landed(folder: Location, name: str) -> DataFrame | None:
    path = folder / f"{name}.parquet"
    return (
        folder.spark.read.schema(INPUT_SCHEMAS[name]).parquet(str(path))
        if path.exists()
        else None
    )


def _read_published(folder: Location, name: str) -> DataFrame | None:
    workspace = Workspace(folder.spark, str(folder))
    if name == "model_bundles":
        bundles_dir = workspace.bundles
        return (
            folder.spark.read.schema(INPUT_SCHEMAS[name]).json(str(bundles_dir))
            if bundles_dir.names()
            else None
        )
    if name == "live_files":
        return _status_file(workspace)
    if name == "prediction_log" and workspace.live_predictions.exists():
        return conform_to_schema(
            _merge_batch_and_stream_predictions(workspace), INPUT_SCHEMAS[name]
        )
    table = {
        "market_ticks": workspace.market_history,
        "market_latest": workspace.market_latest,
        "prediction_log": workspace.predictions_history,
        "predictions_latest": workspace.predictions_latest,
        "news_history": workspace.news_history,
        **{
            table_name: workspace.payloads(table_name)
            for table_name in ("price_snapshots", "chart_payloads", "feed_documents")
        },
    }.get(name)
    if not (table and table.exists()):
        return None
    return conform_to_schema(
        table.stored() if name == "news_history" else table.read(), INPUT_SCHEMAS[name]
    )


def _merge_batch_and_stream_predictions(workspace: Workspace) -> DataFrame:
    """Union both prediction tables. The stream gets the higher ``seq`` for an hour, as it sees every price revision."""
    tables = (workspace.predictions_history, workspace.live_predictions)
    return union_all(
        *(
            table.read().withColumn("seq", unix_micros("ts_utc") * 2 + priority)
            for priority, table in enumerate(tables)
        )
    )


def _status_file(workspace: Workspace) -> DataFrame | None:
    """Merge each stage's latest record into one ``status.json`` row with all row counts and the last run's status."""
    latest_statuses = [
        status
        for stage in workspace.stages()
        for status in workspace.statuses(stage, last=1)
    ]
    if not latest_statuses:
        return None
    latest_statuses.sort(key=lambda status: str(status.get("updated_at_utc", "")))
    counts = {
        key: value
        for status in latest_statuses
        for key, value in status.items()
        if key.endswith("_rows")
    }
    body = json.dumps(counts | latest_statuses[-1])
    file = {
        "file_id": 0,
        "folder": str(workspace.folder),
        "file_name": "status.json",
        "body": body,
    }
    return create_local_df(workspace.spark, [file], INPUT_SCHEMAS["live_files"])


def _read_text_files(folder: Location, name: str) -> DataFrame | None:
    layout, *file_names = _CSV_FILES.get(name, (None,))
    for file_name in file_names:
        if (folder / file_name).exists():
            # Materialize so the CSV is parsed only once, since most reports scan a table several times.
            records = layout.read_file(folder / file_name).withColumnRenamed(
                "record_no", "seq"
            )
            table, count = materialize_with_count(
                conform_to_schema(records, INPUT_SCHEMAS[name])
            )
            if not count:
                log.warning(
                    "%s is empty or unreadable, and counts as a table without rows.",
                    folder / file_name,
                )
            return table
    return None
