"""Train the return model: either a single ridge regression for all assets or one per asset."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, lit, when

from tickloom.functions.metrics import error_metrics
from tickloom.operators.frames import create_local_df
from tickloom.operators.ridge import (
    DEFAULT_ALPHA,
    LinearModel,
    compute_moments_by_group,
    predict_from_columns,
    fit_ridge_per_key,
)
from tickloom.operators.series import with_row_numbers
from tickloom.operators.skew import LookupTable, find_hot_keys
from tickloom.operators.splits import (
    TEST_SPLIT_DENOMINATOR,
    is_random_test,
    find_time_split,
)
from tickloom.plans.features.definitions import TARGET
from tickloom.plans.features.examples import (
    MODEL_INPUTS,
    build_training_examples,
    training_set_build,
)
from tickloom.plans.models.bundles import Model, get_current_bundle, save_bundle
from tickloom.schemas import DOUBLE, LONG, TIME, build_schema
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace

MODEL_NAME = "hourly_ridge_coldstart_v1"
MIN_EXAMPLES = 60
DEFAULT_SEED = 42

WEIGHT_COLUMNS = tuple(f"w_{name}" for name in MODEL_INPUTS)
_FIT_REPORT_SCHEMA = build_schema(
    cut_ts=TIME,
    n_train=LONG,
    n_test=LONG,
    **dict.fromkeys(("intercept", *WEIGHT_COLUMNS, "mae", "rmse", "r2"), DOUBLE),
)


class NotEnoughExamples(RuntimeError):
    """Raised when the history yields too few examples to train on."""

    def __init__(self, examples: int) -> None:
        super().__init__(
            f"Training needs at least {MIN_EXAMPLES} examples, and the history gives {examples}."
        )


@dataclass(frozen=True)
class Training:
    """A training result: the fitted model, its test metrics, and the examples with their ``split`` column."""

    model: Model
    metrics: dict
    examples: DataFrame
    cut: datetime | None = None


def materialize_examples(spark: SparkSession, history_dir: str) -> DataFrame:
    """Materialize the training set, since fitting and evaluation make several passes over it."""
    return materialize(training_set_build(spark, history_dir))


def fit_and_evaluate(
    examples: DataFrame, is_test: Column, alpha: float = DEFAULT_ALPHA
) -> tuple[LinearModel, dict]:
    """Fit the scaler and model on the training split only, and evaluate on the test split."""
    moments_by_split = compute_moments_by_group(
        examples, [*MODEL_INPUTS, TARGET], is_test
    )
    total_count = sum(moments.count for moments in moments_by_split.values())
    if total_count < MIN_EXAMPLES:
        raise NotEnoughExamples(total_count)
    train_moments = moments_by_split[False]
    model = train_moments.ridge(MODEL_INPUTS, TARGET, alpha)
    [test_metrics] = (
        examples.filter(is_test)
        .agg(*error_metrics(model.predict(), TARGET, "mae", "rmse", "r2"))
        .collect()
    )
    return model, test_metrics.asDict() | {
        "n_train": train_moments.count,
        "n_test": total_count - train_moments.count,
    }


def train_model(
    spark: SparkSession,
    history_dir: str,
    model_dir: str,
    by_time: bool = False,
    seed: int = DEFAULT_SEED,
    alpha: float = DEFAULT_ALPHA,
) -> Training:
    """Train the return model on the market history and save it as the active bundle.

    A random 20% of the examples is held out, or the latest 20% with ``by_time``. Adjacent examples share
    prices, so a random split leaks data and only the time-based split reflects live performance.
    Raises :class:`NotEnoughExamples` without saving anything if the history is too short.
    """
    examples = materialize_examples(spark, history_dir)
    split = find_time_split(examples) if by_time else None
    is_test = split.is_test if split else is_random_test(seed)
    model, metrics = fit_and_evaluate(examples, is_test, alpha)
    workspace = Workspace(spark, model_dir)
    bundle_id = save_bundle(workspace.bundles, model, MODEL_NAME, TARGET, metrics)
    workspace.record_status(
        "train", bundle_id=bundle_id, model_name=MODEL_NAME, **metrics
    )
    examples_with_split = examples.withColumn(
        "split", when(is_test, "test").otherwise("train")
    )
    return Training(model, metrics, examples_with_split, split.cut if split else None)


def train_asset_models(
    spark: SparkSession, history_dir: str, model_dir: str
) -> DataFrame:
    """Fit and evaluate one model per symbol with enough examples, and publish the models and scalers as one table.

    The latest 20% of each symbol's examples is held out. Examples are aggregated into moments map-side, so a
    large asset needs no more memory than a small one.
    """
    ticks = load(spark, history_dir, "market_ticks")
    hot_keys = find_hot_keys(ticks)
    row_count = col("series_rows")
    examples = materialize(
        with_row_numbers(
            build_training_examples(ticks, hot_keys).drop("target_ts"), hot_keys
        )
        .filter(row_count >= MIN_EXAMPLES)
        .withColumn(
            "is_test",
            col("row_no") > row_count - ceil(row_count / TEST_SPLIT_DENOMINATOR),
        )
        .drop("row_no", "series_rows")
    )
    models = materialize(
        fit_ridge_per_key(
            examples.filter(~col("is_test")), "crypto", MODEL_INPUTS, TARGET
        )
    )
    test_metrics = (
        LookupTable(models, ["crypto"])
        .attach(examples.filter("is_test"), spread_by=["ts_utc"])
        .withColumn("yhat", predict_from_columns(MODEL_INPUTS))
        .groupBy("crypto")
        .agg(
            count("*").alias("n_test"),
            *error_metrics("yhat", TARGET, "mae", "rmse", "zero_rmse"),
        )
    )
    models_with_metrics = models.withColumn("features", lit(list(MODEL_INPUTS))).join(
        test_metrics, "crypto"
    )
    return Workspace(spark, model_dir).publish("asset_models", models_with_metrics)


def return_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a random 80% split, save the model, and score every example with the reloaded bundle."""
    model_dir = create_scratch_folder(spark)
    examples = train_model(spark, data_dir, model_dir).examples
    bundle = get_current_bundle(load(spark, model_dir, "model_bundles"))
    return examples.drop("target_ts").withColumn("yhat", bundle.model.predict())


def ridge_time_split_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights and test metrics for an 80/20 time-based split, or no rows if there are too few examples."""
    try:
        result = train_model(
            spark, data_dir, create_scratch_folder(spark), by_time=True
        )
    except NotEnoughExamples:
        return create_local_df(spark, [], _FIT_REPORT_SCHEMA)
    parameters = {
        "intercept": result.model.intercept,
        **dict(zip(WEIGHT_COLUMNS, result.model.weights)),
    }
    return create_local_df(
        spark,
        [{"cut_ts": result.cut, **parameters, **result.metrics}],
        _FIT_REPORT_SCHEMA,
    )


def per_asset_ridge_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a return model for each symbol with enough history, and report its weights and test metrics."""
    weight_cols = (
        col("weights")[i].alias(name) for i, name in enumerate(WEIGHT_COLUMNS)
    )
    models = train_asset_models(spark, data_dir, create_scratch_folder(spark))
    return models.select(
        "crypto",
        "n_train",
        "n_test",
        "intercept",
        *weight_cols,
        "mae",
        "rmse",
        "zero_rmse",
    )
