"""CSV export of a run's output tables, in the layouts used by consumers outside Spark."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, nullif
from pyspark.sql.types import StructField

from tickloom.functions.numbers import finite
from tickloom.functions.times import iso_text, format_utc
from tickloom.operators.frames import union_all
from tickloom.plans.market.export import csv_table
from tickloom.plans.workflows.live import run_all_stages
from tickloom.schemas import DOUBLE, PREDICTION_SCHEMA, TIME
from tickloom.session import run_concurrently
from tickloom.sources.published import Table
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.workspace import Workspace

# Maps each exported table to the table whose schema its CSV files use.
LAYOUTS = {
    "market_latest": "market_latest",
    "features_latest": "features_latest",
    "predictions_latest": "predictions_latest",
    "predictions_history": "predictions_history",
    "news_latest": "news_history",
    "news_history": "news_history",
}


def exported_table(workspace: Workspace, table_name: str) -> Table:
    """Return the CSV export of a table. Each file has a header and is sorted by asset and timestamp."""
    return csv_table(
        workspace, f"csv/{table_name}", getattr(workspace, LAYOUTS[table_name]).schema
    )


def export_outputs(
    spark: SparkSession, output_dir: str, export_dir: str | None = None
) -> dict:
    """Export an output folder's latest tables and its prediction and news histories as CSV. No stage is run.

    Each table atomically replaces its previous export under ``csv/`` in ``export_dir`` (default: ``output_dir``).
    Timestamps are UTC strings with second precision. Nulls, NaN, infinities and empty strings become empty
    fields, and a missing table produces a header-only file. The status record lists the new export folders.
    """
    source = Workspace(spark, output_dir)
    target = Workspace(spark, export_dir or output_dir)

    def export_table(name: str) -> str:
        source_table = getattr(source, name)
        target_table = exported_table(target, name)
        csv_cols = (
            _format_csv_field(
                field, with_offset=source_table.schema == PREDICTION_SCHEMA
            )
            for field in source_table.schema
        )
        target_table.replace(source_table.read().select(*csv_cols))
        return target_table.folders()[0]

    folders = run_concurrently(
        spark, *(partial(export_table, name) for name in LAYOUTS)
    )
    return target.record_status("handoff", folders=dict(zip(LAYOUTS, folders)))


def _format_csv_field(field: StructField, with_offset: bool) -> Column:
    if field.dataType == TIME:
        value = (
            concat(format_utc(field.name), lit("+00:00"))
            if with_offset
            else iso_text(field.name)
        )
    elif field.dataType == DOUBLE:
        value = finite(field.name)
    else:
        value = nullif(col(field.name).cast("string"), lit(""))
    return value.alias(field.name)


def live_outputs_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages, export their tables as CSV, and read all records back, with numeric columns last."""
    workspace = Workspace(spark, create_scratch_folder(spark))
    run_all_stages(spark, data_dir, str(workspace.folder))
    export_outputs(spark, str(workspace.folder))
    tables = (
        exported_table(workspace, name)
        .read()
        .select(lit(name).alias("table_name"), "*")
        for name in LAYOUTS
    )
    records = union_all(*tables)
    return records.select(
        *sorted(
            records.columns, key=lambda name: records.schema[name].dataType == DOUBLE
        )
    )
