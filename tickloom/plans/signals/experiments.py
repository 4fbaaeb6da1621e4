"""Model experiments with sentiment features. All models train on the oldest 80% of the same hourly examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tickloom.functions.metrics import error_metrics
from tickloom.operators.frames import create_local_df
from tickloom.operators.logistic import fit_logistic, sigmoid
from tickloom.operators.ridge import compute_moments_by_group
from tickloom.operators.splits import find_time_split
from tickloom.plans.features.definitions import TARGET
from tickloom.plans.features.examples import MODEL_INPUTS
from tickloom.plans.models.bundles import save_bundle
from tickloom.plans.models.training import MIN_EXAMPLES
from tickloom.plans.models.validation import TIE_TOLERANCE
from tickloom.plans.signals.unified import SENTIMENT_FEATURES, unified_rows
from tickloom.schemas import (
    BOOLEAN,
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    TEXT,
    TIME,
    build_schema,
)
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.workspace import Workspace

CANDIDATE_FEATURES = (*FEATURES, *SENTIMENT_FEATURES)
VARIANTS = {
    "market": MODEL_INPUTS,
    "market_and_news": (*MODEL_INPUTS, *SENTIMENT_FEATURES),
}
DIRECTION_INPUTS = ("return_1h", "return_24h", "vol_6", "vol_24", *SENTIMENT_FEATURES)
NUM_SELECTED_INPUTS = 5

_VARIANT_REPORT_SCHEMA = build_schema(
    variant=TEXT, n_train=LONG, n_test=LONG, mae=DOUBLE, rmse=DOUBLE, r2=DOUBLE
)
_SELECTION_REPORT_SCHEMA = build_schema(round_no=INT, feature=TEXT, test_rmse=DOUBLE)
_DIRECTION_REPORT_SCHEMA = build_schema(
    crypto=TEXT, ts_utc=TIME, went_up=BOOLEAN, p_up=DOUBLE
)


def load_hourly_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unified rows, fill null sentiment with 0 and drop incomplete rows. ``is_test`` marks the latest 20%."""
    unified = unified_rows(spark, data_dir).select(
        "crypto", "ts_utc", *CANDIDATE_FEATURES, TARGET
    )
    examples = materialize(unified.fillna(0.0, SENTIMENT_FEATURES).dropna())
    return examples.withColumn("is_test", find_time_split(examples).is_test)


def compare_variants(examples: DataFrame) -> DataFrame:
    """Compute the return model's test metrics with and without sentiment. Returns no rows with too few examples."""
    moments = compute_moments_by_group(
        examples, [*VARIANTS["market_and_news"], TARGET], "is_test"
    )
    if sum(split_moments.count for split_moments in moments.values()) < MIN_EXAMPLES:
        return create_local_df(examples.sparkSession, [], _VARIANT_REPORT_SCHEMA)
    train_moments = moments[False]

    def build_metrics_struct(variant: str) -> Column:
        return struct(
            lit(variant).alias("variant"),
            lit(train_moments.count).cast("long").alias("n_train"),
            count("*").alias("n_test"),
            *error_metrics(variant, TARGET, "mae", "rmse", "r2"),
        )

    predictions = {
        variant: train_moments.ridge(feature_cols, TARGET).predict()
        for variant, feature_cols in VARIANTS.items()
    }
    scored_test_set = examples.filter("is_test").withColumns(predictions)
    return scored_test_set.agg(
        array(*map(build_metrics_struct, VARIANTS)).alias("reports")
    ).select(inline("reports"))


def run_forward_selection(
    examples: DataFrame,
    candidates: Sequence[str] = CANDIDATE_FEATURES,
    max_features: int = NUM_SELECTED_INPUTS,
) -> DataFrame:
    """Greedily select up to ``max_features`` features by lowest test RMSE, breaking ties by candidate order.

    Every candidate model is fitted and evaluated from the train and test moments, so the examples are scanned once.
    """
    moments = compute_moments_by_group(examples, [*candidates, TARGET], "is_test")
    selected, steps = [], []
    while len(moments) == 2 and len(selected) < min(max_features, len(candidates)):
        rmse_by_feature = {
            feature: moments[True].rmse(
                moments[False].ridge([*selected, feature], TARGET), TARGET
            )
            for feature in candidates
            if feature not in selected
        }
        tie_threshold = min(rmse_by_feature.values()) * (1 + TIE_TOLERANCE)
        selected.append(
            next(
                feature
                for feature, rmse in rmse_by_feature.items()
                if rmse <= tie_threshold
            )
        )
        steps.append(
            {
                "round_no": len(selected),
                "feature": selected[-1],
                "test_rmse": rmse_by_feature[selected[-1]],
            }
        )
    return create_local_df(examples.sparkSession, steps, _SELECTION_REPORT_SCHEMA)


def train_direction_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Fit the direction model, save it under ``direction_models``, and return its test set predictions."""
    examples = load_hourly_examples(spark, data_dir).withColumn(
        "went_up", col(TARGET) > 0
    )
    model = fit_logistic(examples.filter(~col("is_test")), DIRECTION_INPUTS, "went_up")
    if model is None:
        return create_local_df(spark, [], _DIRECTION_REPORT_SCHEMA)
    save_bundle(
        Workspace(spark, model_dir).folder / "direction_models",
        model,
        "direction_logistic",
        "went_up",
        {},
    )
    return (
        examples.filter("is_test")
        .withColumn("p_up", sigmoid(model.predict()))
        .select(*_DIRECTION_REPORT_SCHEMA.names)
    )


def sentiment_added_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the predictive value of news sentiment by fitting the return model with and without it."""
    return compare_variants(load_hourly_examples(spark, data_dir))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five of the market and sentiment features by forward selection on test error."""
    return run_forward_selection(load_hourly_examples(spark, data_dir))


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that the next return is positive, and the actual label, for each test hour."""
    return train_direction_model(spark, data_dir, create_scratch_folder(spark))
