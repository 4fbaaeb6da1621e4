"""Validation and scoring of external feature tables with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StringType

from tickloom.functions.columns import exactly
from tickloom.functions.times import parse_time
from tickloom.plans.models.bundles import Bundle, get_current_bundle
from tickloom.plans.models.input_check import validate_features, read_feature_table
from tickloom.plans.models.scoring import score
from tickloom.schemas import PREDICTION_SCHEMA
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace

UNKNOWN_SYMBOL = "UNKNOWN"
PREDICTIONS = "external_predictions"

_STAGE = "external_scoring"


def numeric_columns(features: DataFrame) -> list[str]:
    """Return the numeric columns that can be used as model inputs, in schema order."""
    numeric_cols = (
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in ("ts_utc", "crypto")]


def score_external(features: DataFrame, bundle: Bundle) -> DataFrame:
    """Score each row, passing through non-numeric columns, such as references, ahead of the prediction columns.

    A missing ``ts_utc`` column defaults to null, and a missing ``crypto`` column to ``UNKNOWN``.
    """
    dtypes = {field.name: field.dataType for field in features.schema}
    timestamp = col("ts_utc") if "ts_utc" in dtypes else lit(None)
    timestamp = (
        parse_time(timestamp)
        if dtypes.get("ts_utc") == StringType()
        else timestamp.cast("timestamp")
    )
    crypto = col("crypto").cast("string") if "crypto" in dtypes else lit(UNKNOWN_SYMBOL)
    excluded_cols = {
        *numeric_columns(features),
        *PREDICTION_SCHEMA.names,
        "used_fallback",
    }
    return score(
        features.withColumns({"ts_utc": timestamp, "crypto": crypto}), bundle
    ).select(
        *(exactly(name) for name in features.columns if name not in excluded_cols),
        *PREDICTION_SCHEMA.names,
        lit(bundle.used_fallback).alias("used_fallback"),
    )


def score_feature_table(
    spark: SparkSession, model_dir: str, table_path: str, output_dir: str
) -> dict:
    """Score a Parquet or CSV feature table with the current model and publish ``external_predictions``.

    If a model input isn't among the table's numeric columns, fall back to all numeric columns in
    schema order. The status record reports the table's columns, the missing and extra columns,
    and three sample rows. If the table is missing or empty, or the model is not applicable to
    it, a failed status is recorded and no predictions are written.
    """
    workspace = Workspace(spark, output_dir)
    bundles = load(spark, model_dir, "model_bundles")
    try:
        features = read_feature_table(spark, table_path)
    except FileNotFoundError as exc:
        return workspace.record_status(
            _STAGE, ok=False, table=table_path, message=str(exc)
        )
    validation = validate_features(features, bundles)
    bundle = get_current_bundle(bundles, numeric_columns(features))
    report = {
        "table": table_path,
        "check": validation,
        "used_fallback": bundle.used_fallback,
    }
    if not validation["sample_rows"]:
        return workspace.record_status(
            _STAGE, ok=False, message="There are no feature rows to score.", **report
        )
    if not bundle.applicable:
        message = f"Bundle {bundle.bundle_id} can't be applied."
        return workspace.record_status(_STAGE, ok=False, message=message, **report)
    predictions = workspace.publish(PREDICTIONS, score_external(features, bundle))
    return workspace.record_status(
        _STAGE, predictions=predictions.count(), model_name=bundle.model_name, **report
    )
