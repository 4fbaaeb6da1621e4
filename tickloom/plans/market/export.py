"""Export the hourly market history as CSV for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from tickloom.functions.numbers import finite_columns
from tickloom.functions.times import floor_hour, epoch_hour, iso_text
from tickloom.operators.ranking import last_per_key
from tickloom.plans.market.prices import is_priced
from tickloom.schemas import (
    DOUBLE,
    MARKET_NUMERIC_COLUMNS,
    MARKET_ROW_SCHEMA,
    TEXT,
    build_schema,
)
from tickloom.sources.csv_files import CSV_OPTIONS
from tickloom.sources.published import Table
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import load
from tickloom.sources.workspace import ASSET_TIME_KEY, Workspace


def csv_table(workspace: Workspace, name: str, schema: StructType) -> Table:
    """Return a CSV-backed table with a header and multiline support. All non-double columns are typed as strings."""
    csv_schema = build_schema(
        **{field.name: DOUBLE if field.dataType == DOUBLE else TEXT for field in schema}
    )
    options = CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n"}
    return workspace.table(
        name, csv_schema, order=ASSET_TIME_KEY, file_format="csv", options=options
    )


def format_export_rows(ticks: DataFrame) -> DataFrame:
    """Return the closing row per symbol and hour, with ISO timestamps and nulls for empty or non-finite values."""
    valid_ticks = ticks.filter(is_priced() & (col("crypto") != ""))
    return last_per_key(
        valid_ticks, [epoch_hour("ts_utc"), "crypto"], ["ts_utc", "seq"]
    ).withColumns(
        {
            "ts_utc": iso_text(floor_hour("ts_utc")),
            "fetched_at_utc": iso_text("fetched_at_utc"),
            "source": nullif("source", lit("")),
            **finite_columns(*MARKET_NUMERIC_COLUMNS),
        }
    )


def csv_export_table(workspace: Workspace) -> Table:
    """Return the table that holds the published CSV export."""
    return csv_table(workspace, "market_history_csv", MARKET_ROW_SCHEMA)


def export_history(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Atomically overwrite the CSV export and return a status record with the new output folder."""
    workspace = Workspace(spark, output_dir)
    export_table = csv_export_table(workspace)
    export_table.replace(format_export_rows(load(spark, input_dir, "market_ticks")))
    return workspace.record_status("export", folder=export_table.folders()[0])


def market_history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly market history as CSV and return the rows read back from the files."""
    output_dir = create_scratch_folder(spark)
    export_history(spark, data_dir, output_dir)
    return csv_export_table(Workspace(spark, output_dir)).read()
