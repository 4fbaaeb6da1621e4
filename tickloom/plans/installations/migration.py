"""Migrate market CSV files from multiple installations into a single history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, struct

from tickloom.operators.frames import union_all
from tickloom.operators.ranking import last_per_key
from tickloom.plans.installations.loading import MARKET_FILES, is_usable
from tickloom.schemas import MARKET_ROW_SCHEMA
from tickloom.session import run_concurrently
from tickloom.sources.csv_tables import MARKET_CSV_LAYOUT
from tickloom.sources.installations import (
    FILE_KEY,
    load_installation_files,
    filter_by_file_name,
)
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.workspace import Workspace

_QUOTE_COLUMNS = [
    name for name in MARKET_ROW_SCHEMA.names if name not in ("crypto", "ts_utc")
]


def merge_quotes(records: DataFrame) -> DataFrame:
    """Keep the last folder's full quote per asset and timestamp, adding the folder count and price range.

    Each folder contributes its last usable record, ordered by ``file_id`` and then ``record_no``.
    """
    order_columns = [*FILE_KEY, "record_no"]
    quotes = last_per_key(
        records.filter(is_usable()), ["folder", "crypto", "ts_utc"], order_columns
    )
    merged = quotes.groupBy("crypto", "ts_utc").agg(
        max_by(struct("folder", *_QUOTE_COLUMNS), struct(*order_columns)).alias("last"),
        count("*").alias("installations"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
    )
    return merged.select(
        "crypto", "ts_utc", "last.*", "installations", "min_price", "max_price"
    )


def import_installations(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Upsert all installations' market files into the market history, which the hourly cycle can then extend.

    ``input_dir`` contains either the ``live_files`` table or raw CSV files at any depth. Raw files are
    ordered by modification time. There is no limit on file count or size. Imported rows overwrite
    stored rows, except those that came from price responses. The ``imported_quotes`` table shows
    discrepancies between installations. Invalid records and empty or unreadable files are
    quarantined. The import is idempotent.
    """
    workspace = Workspace(spark, output_dir)
    source = load_installation_files(spark, input_dir)
    files = filter_by_file_name(source.listing, *MARKET_FILES).select(*FILE_KEY)
    records = materialize(source.records(MARKET_CSV_LAYOUT, *MARKET_FILES))
    quotes, invalid_record_count, empty_file_count = run_concurrently(
        spark,
        lambda: workspace.publish("imported_quotes", merge_quotes(records)),
        lambda: workspace.publish(
            "quarantine/import_records", records.filter(~is_usable())
        ).count(),
        lambda: workspace.publish(
            "quarantine/import_files",
            files.join(records.filter("record_no = 1"), FILE_KEY, "left_anti"),
        ).count(),
    )

    def merge_imported_rows(stored: DataFrame, imported: DataFrame) -> DataFrame:
        combined = union_all(stored, imported.withColumn("imported", lit(True)))
        return last_per_key(combined, ["ts_utc", "crypto"], ["fetch_id", "imported"])

    workspace.market_history.upsert(
        quotes.select(*MARKET_ROW_SCHEMA.names), merge_imported_rows
    )
    row_counts = workspace.row_counts("market_history")
    return workspace.record_status(
        "import",
        unusable_records=invalid_record_count,
        files_without_records=empty_file_count,
        **row_counts,
    )


def installation_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all installations' market files and return the merged quotes with their price ranges."""
    output_dir = create_scratch_folder(spark)
    import_installations(spark, data_dir, output_dir)
    return Workspace(spark, output_dir).read("imported_quotes")
