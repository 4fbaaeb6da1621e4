"""Model promotion and rollback: a challenger must outperform the incumbent, and any earlier model can be restored.

Both models are evaluated on the hours after the challenger's training cutoff, using the hourly serving features.
Asset returns are correlated, so examples from the same hour are not independent samples. The squared errors are
therefore averaged by hour, and the *evidence* is the t-statistic of the hourly differences. An incumbent that was
trained on the holdout hours has an advantage, which biases the decision towards keeping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lead,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
)

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import floor_hour
from tickloom.operators.ridge import LinearModel
from tickloom.operators.series import asset_time_window
from tickloom.plans.features.definitions import TARGET
from tickloom.plans.features.serving import build_feature_history
from tickloom.plans.models.bundles import (
    Model,
    get_current_bundle,
    republish_bundle,
    save_bundle,
    list_bundle_ids,
)
from tickloom.plans.models.scoring import zero_filled
from tickloom.plans.models.training import materialize_examples
from tickloom.plans.models.trees import (
    DEFAULT_DEPTH,
    DEFAULT_STEP_SIZE,
    DEFAULT_TREES,
    MODEL_NAME,
    fit_and_evaluate_trees,
)
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import load, load_or_empty
from tickloom.sources.workspace import Workspace

DEFAULT_MIN_EVIDENCE = 2.0

_ZERO_BASELINE = LinearModel([], [], [], [], 0.0)


def hourly_errors(
    examples: DataFrame, incumbent: Model, challenger: Model
) -> DataFrame:
    """Compute the count of ``examples`` with a finite target, both models' MSE, and the ``gain`` per ``hour``."""
    models = {"incumbent": incumbent, "challenger": challenger}
    scored = examples.filter(is_finite(TARGET))
    for role, model in models.items():
        scored = model.with_prediction(scored, role, zero_filled)
    mse_exprs = (
        avg((col(role) - col(TARGET)) ** 2).alias(f"{role}_mse") for role in models
    )
    hourly_df = scored.groupBy(floor_hour("ts_utc").alias("hour")).agg(
        count("*").alias("examples"), *mse_exprs
    )
    return hourly_df.withColumn("gain", col("incumbent_mse") - col("challenger_mse"))


def summarize_gains(hourly_df: DataFrame) -> dict:
    """Summarize finite gains as ``hours``, ``hours_won`` and ``evidence`` (t-statistic, None unless the gains vary)."""
    gain = col("gain")
    t_statistic = try_divide(avg(gain) * sqrt(count(gain)), stddev_samp(gain))
    agg_exprs = (
        count(gain).alias("hours"),
        count_if(gain > 0).alias("hours_won"),
        t_statistic.alias("evidence"),
    )
    return hourly_df.filter(is_finite(gain)).agg(*agg_exprs).first().asDict()


def challenge_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    min_evidence: float = DEFAULT_MIN_EVIDENCE,
    trees: int = DEFAULT_TREES,
    depth: int = DEFAULT_DEPTH,
    step: float = DEFAULT_STEP_SIZE,
) -> dict:
    """Train a boosted-tree challenger and promote it if its t-statistic against the incumbent reaches ``min_evidence``.

    The incumbent is loaded from ``output_dir`` if one was saved there, otherwise from ``data_dir``. Without an
    applicable incumbent, the challenger is compared with a zero baseline and always saved. Hourly errors are published
    as ``model_challenge``, and the decision as a status record. Insufficient history raises an error and saves nothing.
    """
    workspace = Workspace(spark, output_dir)
    model_dir = output_dir if workspace.bundles.names() else data_dir
    incumbent = get_current_bundle(load_or_empty(spark, model_dir, "model_bundles"))
    challenger = fit_and_evaluate_trees(
        materialize_examples(spark, data_dir), trees, depth, step
    )
    serving_features = build_feature_history(load(spark, data_dir, "market_ticks"))
    labeled = serving_features.withColumn(
        TARGET, lead("return_1h").over(asset_time_window())
    )
    holdout = labeled.filter(col("ts_utc") > lit(challenger.cut))
    errors = hourly_errors(
        holdout,
        incumbent.model if incumbent.applicable else _ZERO_BASELINE,
        challenger.model,
    )
    summary = summarize_gains(
        workspace.publish("model_challenge", errors, order=["hour"])
    )

    promoted = not incumbent.applicable or (
        summary["evidence"] is not None and summary["evidence"] >= min_evidence
    )
    bundle_id = incumbent.bundle_id
    if promoted:
        bundle_id = save_bundle(
            workspace.bundles, challenger.model, MODEL_NAME, TARGET, challenger.metrics
        )
    return workspace.record_status(
        "challenge", promoted=promoted, bundle_id=bundle_id, **summary
    )


def restore_model(
    spark: SparkSession, model_dir: str, bundle_id: int | None = None
) -> dict:
    """Roll back to an earlier bundle, by default the one before the current bundle.

    It is republished under a new id, so a replay still scores each past hour with the model active at that time.
    """
    workspace = Workspace(spark, model_dir)
    if bundle_id is None:
        previous_ids = list_bundle_ids(workspace.bundles)[:-1]
        if not previous_ids:
            raise FileNotFoundError(f"There is no earlier bundle in {model_dir}.")
        bundle_id = previous_ids[-1]
    return workspace.record_status(
        "restore",
        bundle_id=republish_bundle(workspace.bundles, bundle_id),
        restored_id=bundle_id,
    )


def model_challenge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly holdout errors for a new tree model and the incumbent, with the promotion decision."""
    output_dir = create_scratch_folder(spark)
    status = challenge_model(spark, data_dir, output_dir)
    decision_cols = {
        "evidence": lit(status["evidence"]).cast("double"),
        "promoted": lit(status["promoted"]),
    }
    return (
        Workspace(spark, output_dir).read("model_challenge").withColumns(decision_cols)
    )
