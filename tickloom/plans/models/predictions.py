"""Prediction tables: live scoring, rescoring after a model change, and log compaction."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from tickloom.functions.numbers import finite
from tickloom.operators.frames import conform_to_schema, union_all
from tickloom.operators.ranking import last_per_key
from tickloom.plans.features.serving import build_features, build_feature_history
from tickloom.plans.models.bundles import get_current_bundle
from tickloom.plans.models.scoring import score
from tickloom.schemas import INPUT_SCHEMAS, INT, PREDICTION_SCHEMA, build_schema
from tickloom.session import run_concurrently
from tickloom.sources.published import Table
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import load, load_or_empty
from tickloom.sources.workspace import ASSET_TIME_KEY, Workspace

PREDICTION_KEY = ("ts_utc", "crypto", "model_name", "yhat_type")


def last_logged(prediction_log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest ``seq`` and its ``yhat`` (null unless finite) per prediction key. Null is a valid key value."""
    return prediction_log.groupBy(*PREDICTION_KEY).agg(
        F.max("seq").alias("seq"),
        max_by(finite("yhat"), "seq").alias("yhat"),
        *extra_aggs,
    )


def merge_predictions(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return one row per prediction key, preferring the ``fresh`` row over the latest ``stored`` row."""
    combined = union_all(
        conform_to_schema(stored, INPUT_SCHEMAS["prediction_log"]),
        fresh.withColumn("is_fresh", lit(True)),
    )
    return last_per_key(combined, PREDICTION_KEY, ["is_fresh", "seq"]).withColumn(
        "yhat", finite("yhat")
    )


def predict(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> dict:
    """Score the latest features in ``output_dir`` with the current model and publish the predictions there.

    The latest predictions are overwritten and the history is upserted; the first run seeds it from the
    ``prediction_log`` in ``data_dir``, if present. If there are no rows to score or no applicable
    model, a failed status is recorded and both tables are left unchanged.
    """
    workspace = Workspace(spark, output_dir)
    if not workspace.features_latest.count():
        return workspace.record_status(
            "predict", ok=False, message="There are no feature rows to score."
        )
    bundle = get_current_bundle(load(spark, model_dir, "model_bundles"))
    if not bundle.applicable:
        return workspace.record_status(
            "predict", ok=False, message=f"Bundle {bundle.bundle_id} can't be applied."
        )
    predictions = score(workspace.features_latest.read(), bundle).select(
        *PREDICTION_SCHEMA.names
    )
    prediction_log = load_or_empty(spark, data_dir, "prediction_log")
    run_concurrently(
        spark,
        lambda: workspace.predictions_history.upsert(
            predictions, merge_predictions, seed=prediction_log
        ),
        lambda: workspace.predictions_latest.replace(predictions),
    )
    return workspace.record_status(
        "predict",
        **workspace.row_counts("predictions_latest", "predictions_history"),
        model_name=bundle.model_name,
        target=bundle.yhat_type,
    )


def rescored_predictions_table(workspace: Workspace, model_name: str) -> Table:
    """Return a model's full-history prediction table. Separate tables keep models from overwriting each other."""
    name = f"rescored_predictions/model-{quote(model_name, safe='')}"
    return workspace.table(name, build_schema(PREDICTION_SCHEMA, filled_inputs=INT))


def rescore_history(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score every hour of the history with the current model and overwrite its previous predictions."""
    bundle = get_current_bundle(load(spark, model_dir, "model_bundles"))
    filled_count = sum(
        (finite(name).isNull().cast("int") for name in bundle.model.inputs), lit(0)
    )
    predictions = score(
        build_feature_history(load(spark, data_dir, "market_ticks")), bundle
    ).withColumn("filled_inputs", filled_count)
    table = rescored_predictions_table(Workspace(spark, output_dir), bundle.model_name)
    if bundle.applicable:
        table.replace(predictions)
    return table.read()


def compact_predictions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Deduplicate the log by prediction key and publish it; ``versions`` counts how often each key was scored."""
    prediction_log = load(spark, input_dir, "prediction_log").distinct()
    compacted = last_logged(prediction_log, count("*").alias("versions"))
    return Workspace(spark, output_dir).publish(
        "predictions_compacted", compacted, order=ASSET_TIME_KEY
    )


def live_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's latest features and return the prediction history; ``is_new`` flags this run's rows."""
    output_dir = create_scratch_folder(spark)
    build_features(spark, data_dir, output_dir)
    predict(spark, data_dir, data_dir, output_dir)
    workspace = Workspace(spark, output_dir)
    if workspace.predictions_history.exists():
        history = workspace.predictions_history.read()
    else:
        history = last_logged(load_or_empty(spark, data_dir, "prediction_log"))
    new_keys = workspace.predictions_latest.read().select(
        *PREDICTION_KEY, lit(True).alias("is_new")
    )
    return history.join(new_keys, list(PREDICTION_KEY), "left").select(
        *PREDICTION_SCHEMA.names, col("is_new").isNotNull().alias("is_new")
    )


def history_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every symbol and hour with the current model; ``filled_inputs`` counts the zero-filled inputs."""
    rescored = rescore_history(spark, data_dir, data_dir, create_scratch_folder(spark))
    return rescored.select(
        "crypto", "ts_utc", "yhat", "yhat_type", "model_name", "filled_inputs"
    )


def prediction_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction log compacted to the latest row per key."""
    return compact_predictions(spark, data_dir, create_scratch_folder(spark))
