"""Corpus table readers and ID handling shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from tickloom.functions.columns import exactly
from tickloom.operators.ranking import last_per_key
from tickloom.operators.skew import LookupTable
from tickloom.sources.files import Location
from tickloom.sources.scratch import materialize

_MIN_SCAN_TASK_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning by its first column if it is too small for the scan to use all cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, f"{data_dir}/{name}.parquet").size()
        < parallelism * _MIN_SCAN_TASK_BYTES
    )
    return df.repartition(parallelism, exactly(df.columns[0])) if is_small else df


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Return one row per ID, dropping rows with a null ID.

    Among duplicates, the row with the greatest ``content_col`` value is kept. The ID column is checked
    on its own first, so the full rows are not shuffled if there are no duplicates.
    """
    df = df.filter(exactly(id_col).isNotNull())
    if df.groupBy(exactly(id_col).alias("id")).count().filter("count > 1").count() == 0:
        return df
    packed_df = df.select(struct("*").alias("row"))
    row = col("row")
    return last_per_key(
        packed_df, [row[id_col]], [row[content_col], xxhash64(to_json(row))]
    ).select("row.*")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with operator columns. Null text becomes ``''``."""
    text = coalesce(exactly(text_col), lit(""))
    return docs.select(exactly(id_col).cast("long").alias("doc_id"), text.alias("text"))


def exclude_ids(docs: DataFrame, id_col: str, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the distinct ``doc_id`` values in ``excluded_ids``, keeping all columns.

    The IDs are broadcast if they are small enough; otherwise the documents are shuffled.
    """
    packed_df = docs.select(
        exactly(id_col).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    id_lookup = LookupTable(materialize(excluded_ids.select("doc_id")), ["doc_id"])
    return id_lookup.attach(packed_df, spread_by=["doc_id"], how="left_anti").select(
        "row.*"
    )
