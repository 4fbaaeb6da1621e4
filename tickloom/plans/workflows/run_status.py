"""Status report for an output folder's pipeline stages, built from their status records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.functions.times import parse_time
from tickloom.operators.frames import union_all
from tickloom.plans.workflows.live import run_all_stages
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.workspace import Workspace

# Maps each stage to its latest table and the history table whose row count is reported, if any.
STAGE_TABLES = {
    "market": ("market_latest", "market_history"),
    "predict": ("predictions_latest", "predictions_history"),
    "news": ("news_latest", None),
}


def report_stages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Report each stage's status badge, last run time, latest row timestamp and row counts. No stage is run.

    All values except the latest row timestamp come from the stage's latest readable status record. Missing or
    zero counts fall back to counting the table. The badge is ``OK`` or ``FAILED`` if the record has a boolean
    ``ok`` flag, and ``UPDATED`` otherwise. Row counts are null for a failed stage.
    """
    workspace = Workspace(spark, output_dir)
    return union_all(
        *(
            _build_stage_status(workspace, stage, *tables)
            for stage, tables in STAGE_TABLES.items()
        )
    )


def _build_stage_status(
    workspace: Workspace, stage: str, latest_table: str, history_table: str | None
) -> DataFrame:
    [status] = workspace.statuses(stage, last=1) or [{}]
    succeeded = status.get("ok")

    def get_row_count(table: str | None) -> int | None:
        if table is None or succeeded is False:
            return None
        reported_count = status.get(f"{table}_rows")
        return (
            reported_count
            if type(reported_count) is int and reported_count
            else getattr(workspace, table).read().count()
        )

    return (
        getattr(workspace, latest_table)
        .read()
        .select(
            lit(stage).alias("stage"),
            lit(
                "OK"
                if succeeded is True
                else "FAILED" if succeeded is False else "UPDATED"
            ).alias("badge"),
            parse_time(lit(str(status.get("updated_at_utc")))).alias("last_run"),
            F.max("ts_utc").alias("newest_ts"),
            lit(get_row_count(latest_table)).cast("long").alias("latest_rows"),
            lit(get_row_count(history_table)).cast("long").alias("history_rows"),
        )
    )


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market, prediction and news stages in a new output folder, and report the status of each."""
    output_dir = create_scratch_folder(spark)
    run_all_stages(spark, data_dir, output_dir)
    return report_stages(spark, output_dir)
