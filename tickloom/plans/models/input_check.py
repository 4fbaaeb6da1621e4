"""Schema validation before scoring: check that a feature table has the columns the saved models expect."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tickloom.functions.columns import exactly
from tickloom.schemas import FEATURE_ROW_SCHEMA
from tickloom.sources.csv_files import CSV_OPTIONS, detect_separator
from tickloom.sources.files import Location
from tickloom.sources.published import read_parquet
from tickloom.sources.tables import load

log = logging.getLogger(__name__)

SAMPLE_ROWS = 3


def compare_columns(bundles: DataFrame, actual_columns: Sequence[str]) -> DataFrame:
    """For each bundle, classify every column as ``ok``, ``missing`` from the table, or ``extra``.

    Expected columns come from ``features``, falling back to the legacy ``feature_cols``. A bundle with
    neither produces a single ``cannot_compare`` row.
    """
    actual = lit(list(actual_columns))
    expected = col("expected")
    name = col("column_name")
    declared_cols = coalesce(
        *(when(size(c) > 0, array_compact(c)) for c in ("features", "feature_cols"))
    )
    status = (
        when(expected.isNull(), "cannot_compare")
        .when(~array_contains(actual, name), "missing")
        .when(~array_contains(expected, name), "extra")
        .otherwise("ok")
    )
    return (
        bundles.withColumn("expected", declared_cols)
        .withColumn(
            "column_name", explode(coalesce(array_union(actual, expected), lit([""])))
        )
        .select(
            "bundle_id", "column_name", status.alias("status"), "model_name", "target"
        )
    )


def summarize_check(comparison: DataFrame) -> dict:
    """Log and return the missing and extra columns for the current bundle."""

    def collect_names(status: str) -> Column:
        return sort_array(
            collect_list(when(col("status") == status, col("column_name")))
        ).alias(status)

    comparable = bool_and(col("status") != "cannot_compare").alias("comparable")
    per_bundle = comparison.groupBy("bundle_id").agg(
        comparable, collect_names("missing"), collect_names("extra")
    )
    latest = per_bundle.orderBy(desc("bundle_id")).first()
    if latest is None:
        return {}
    log.info(
        "Bundle %s: %d missing and %d extra columns.",
        latest.bundle_id,
        len(latest.missing),
        len(latest.extra),
    )
    counts = {
        "missing_columns": len(latest.missing),
        "extra_columns": len(latest.extra),
    }
    return {"ok": latest.comparable and not latest.missing, **counts, **latest.asDict()}


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table, Parquet, or CSV with a header, without enforcing a schema.

    A CSV column is cast to double if all its non-null values parse as numbers, including ``nan`` and ``inf``.
    """
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(
            f"The feature table {path} is missing; build the features first."
        )
    csv_files = [name for name in location.names() if name.endswith(".csv")]
    if not csv_files:
        return (
            read_parquet(spark, path) if location.names() else spark.range(0).select()
        )
    separator = detect_separator(
        location if path.endswith(csv_files[0]) else location / csv_files[0]
    )
    df = spark.read.options(**CSV_OPTIONS, sep=separator).csv(path)
    casts = {
        name: exactly(name).try_cast("double")
        for name in df.columns
        if name not in ("ts_utc", "crypto")
    }
    if not casts:
        return df
    numeric_flags = df.agg(
        *(count(exactly(name)) == count(expr) for name, expr in casts.items())
    ).first()
    return df.withColumns(
        {
            name: expr
            for (name, expr), is_numeric in zip(casts.items(), numeric_flags)
            if is_numeric
        }
    )


def validate_features(features: DataFrame, bundles: DataFrame) -> dict:
    """Report a table's columns, three sample rows and, if a model is saved, the missing and extra columns."""
    sample = (
        features.limit(SAMPLE_ROWS)
        .select(to_json(struct("*"), {"timeZone": "UTC"}))
        .collect()
    )
    preview = {
        "columns": features.columns,
        "sample_rows": [json.loads(row_json) for (row_json,) in sample],
    }
    return summarize_check(compare_columns(bundles, features.columns)) | preview


def check_feature_table(spark: SparkSession, model_dir: str, table_path: str) -> dict:
    """Report a stored feature table's missing and extra columns for the current model, with three sample rows."""
    bundles = load(spark, model_dir, "model_bundles")
    report = validate_features(read_feature_table(spark, table_path), bundles)
    if "bundle_id" not in report:
        raise FileNotFoundError(f"No model is saved in {model_dir}; train one first.")
    return report


def require_inputs(spark: SparkSession, model_dir: str, table_path: str) -> None:
    """Raise ValueError unless a stored feature table has every input of the current model."""
    report = check_feature_table(spark, model_dir, table_path)
    if not report["ok"]:
        raise ValueError(
            f"The feature table lacks the model's inputs {report['missing']}."
        )


def model_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every saved model's inputs with the live feature schema, listing matching, missing and extra columns."""
    comparison = compare_columns(
        load(spark, data_dir, "model_bundles"), FEATURE_ROW_SCHEMA.names
    )
    summarize_check(comparison)
    return comparison
