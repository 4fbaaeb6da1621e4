"""Train and deploy gradient-boosted regression trees as the return model.

Trees capture non-linear effects, such as a rebound that follows only large drops. Once saved, the
bundle becomes active, and all batch and streaming jobs score with it just as they do with a linear model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id, when, xxhash64

from tickloom.functions.metrics import error_metrics
from tickloom.functions.numbers import is_finite
from tickloom.operators.frames import union_all
from tickloom.operators.splits import find_time_split
from tickloom.plans.features.definitions import TARGET
from tickloom.plans.features.examples import MODEL_INPUTS, compute_scaler_stats
from tickloom.plans.features.serving import build_features
from tickloom.plans.models.bundles import get_current_bundle, save_bundle
from tickloom.plans.models.input_check import require_inputs
from tickloom.plans.models.pipelines import FittedPipeline
from tickloom.plans.models.predictions import predict
from tickloom.plans.models.scoring import score, zero_filled
from tickloom.plans.models.training import (
    DEFAULT_SEED,
    MIN_EXAMPLES,
    NotEnoughExamples,
    Training,
    materialize_examples,
)
from tickloom.session import run_concurrently, get_slice_rows
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace

MODEL_NAME = "hourly_boosted_trees_v1"
DEFAULT_TREES = 8
DEFAULT_DEPTH = 3
DEFAULT_STEP_SIZE = 0.15

# Returns are mostly noise, so each leaf must average over many examples.
_MIN_LEAF_FRACTION = 0.01
_MIN_INSTANCES_PER_NODE = 5

# Boosting caches about 300 bytes per example, in one block per task, and scans them for every level of every tree.
_SLICES_PER_TASK = 5
_MAX_EXAMPLES_PER_TASK = 500_000

# A tree splits on one feature at a time. These ratios capture feature interactions independently of price scale.
_RATIO_FEATURES = {
    "above_ma_3": "try_divide(price_usd, ma_3) - 1",
    "above_ma_6": "try_divide(price_usd, ma_6) - 1",
    "surprise": "try_divide(return_1h, vol_6)",
}


def fit_trees(
    examples: DataFrame,
    trees: int = DEFAULT_TREES,
    depth: int = DEFAULT_DEPTH,
    step: float = DEFAULT_STEP_SIZE,
) -> FittedPipeline:
    """Fit a single model on all examples. Each level of each tree takes one distributed aggregation."""
    examples = examples.filter(is_finite(TARGET)).withColumns(
        {name: zero_filled(name) for name in MODEL_INPUTS}
    )
    ratios_sql = ", ".join(
        f"zeroifnull({formula}) AS {name}" for name, formula in _RATIO_FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {ratios_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[*MODEL_INPUTS, *_RATIO_FEATURES], outputCol="features"
        ),
        GBTRegressor(
            labelCol=TARGET,
            maxIter=trees,
            maxDepth=depth,
            stepSize=step,
            minWeightFractionPerNode=_MIN_LEAF_FRACTION,
            minInstancesPerNode=_MIN_INSTANCES_PER_NODE,
            seed=DEFAULT_SEED,
        ),
    ]

    def fit_pipeline() -> PipelineModel:
        with _bounded_partitions(examples) as train_df:
            return Pipeline(stages=stages).fit(train_df)

    pipeline_model, scaler_stats = run_concurrently(
        examples.sparkSession, fit_pipeline, compute_scaler_stats(examples).collect
    )
    means = [row.mean_value for row in scaler_stats]
    scales = [row.scale_value for row in scaler_stats]
    return FittedPipeline(list(MODEL_INPUTS), means, scales, pipeline_model)


@contextmanager
def _bounded_partitions(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield the examples, repartitioned if any partition has too many rows. Spark sizes scans by compressed bytes.

    Rows are partitioned and sorted by hash, so every run samples the same split thresholds.
    """
    spark = examples.sparkSession
    row_limit = min(_SLICES_PER_TASK * get_slice_rows(spark), _MAX_EXAMPLES_PER_TASK)
    parallelism = spark.sparkContext.defaultParallelism
    [(total_rows, largest_partition_rows)] = (
        examples.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    if not total_rows or largest_partition_rows <= row_limit:
        yield examples
        return
    num_partitions = math.ceil(total_rows / (row_limit * parallelism)) * parallelism
    hashed = examples.select(
        xxhash64(*examples.columns).alias("_hash"), *MODEL_INPUTS, TARGET
    )
    repartitioned = (
        hashed.repartition(num_partitions, "_hash")
        .sortWithinPartitions("_hash")
        .drop("_hash")
    )
    # The estimator plans its input twice, repeating the shuffle. Persist to disk to leave memory for its own caches.
    try:
        yield repartitioned.persist(StorageLevel.DISK_ONLY)
    finally:
        repartitioned.unpersist()


def fit_and_evaluate_trees(
    examples: DataFrame, trees: int, depth: int, step: float
) -> Training:
    """Fit trees on the oldest 80% of the examples and evaluate on the rest, without saving anything."""
    split = find_time_split(examples)
    if split.examples < MIN_EXAMPLES:
        raise NotEnoughExamples(split.examples)
    model = fit_trees(examples.filter(~split.is_test), trees, depth, step)
    predictions = model.with_prediction(
        examples.filter(split.is_test), "yhat", zero_filled
    )
    [test_metrics] = predictions.agg(
        *error_metrics("yhat", TARGET, "mae", "rmse", "r2"), count("*").alias("n_test")
    ).collect()
    metrics = test_metrics.asDict() | {"n_train": split.examples - test_metrics.n_test}
    examples_with_split = examples.withColumn(
        "split", when(split.is_test, "test").otherwise("train")
    )
    return Training(model, metrics, examples_with_split, split.cut)


def train_tree_model(
    spark: SparkSession,
    history_dir: str,
    model_dir: str,
    trees: int = DEFAULT_TREES,
    depth: int = DEFAULT_DEPTH,
    step: float = DEFAULT_STEP_SIZE,
) -> Training:
    """Train and evaluate boosted trees on an 80/20 time-based split, and save them as the active bundle.

    Raises :class:`NotEnoughExamples` without saving anything if the history is too short.
    """
    result = fit_and_evaluate_trees(
        materialize_examples(spark, history_dir), trees, depth, step
    )
    workspace = Workspace(spark, model_dir)
    bundle_id = save_bundle(
        workspace.bundles, result.model, MODEL_NAME, TARGET, result.metrics
    )
    workspace.record_status(
        "train", bundle_id=bundle_id, model_name=MODEL_NAME, **result.metrics
    )
    return result


def roll_out_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trees: int = DEFAULT_TREES,
    depth: int = DEFAULT_DEPTH,
    step: float = DEFAULT_STEP_SIZE,
) -> Training:
    """Deploy boosted trees: train and save the model, validate its inputs against the live features, and predict."""
    result, _ = run_concurrently(
        spark,
        lambda: train_tree_model(spark, data_dir, output_dir, trees, depth, step),
        lambda: build_features(spark, data_dir, output_dir),
    )
    require_inputs(spark, output_dir, Workspace(spark, output_dir).features_latest.path)
    predict(spark, data_dir, output_dir, output_dir)
    return result


def tree_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy boosted trees to a scratch folder, and score all examples and live rows with the saved model."""
    output_dir = create_scratch_folder(spark)
    examples = roll_out_trees(spark, data_dir, output_dir).examples
    live_features = (
        Workspace(spark, output_dir)
        .features_latest.read()
        .withColumn("split", lit("live"))
    )
    scored = score(
        union_all(examples, live_features),
        get_current_bundle(load(spark, output_dir, "model_bundles")),
    )
    return scored.select("split", "crypto", "ts_utc", *MODEL_INPUTS, TARGET, "yhat")
