"""Cross-validate and backtest the return model: one pass computes moments for all fits, a second evaluates them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit, pmod

from tickloom.functions.metrics import error_metrics
from tickloom.functions.times import epoch_day, utc_date
from tickloom.operators.frames import create_local_df
from tickloom.operators.ridge import (
    MODEL_COLUMNS,
    compute_moments_by_group,
    predict_from_columns,
)
from tickloom.plans.features.definitions import TARGET
from tickloom.plans.features.examples import MODEL_INPUTS
from tickloom.plans.models.training import MIN_EXAMPLES, materialize_examples
from tickloom.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, build_schema
from tickloom.session import run_concurrently

ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0, 100000.0)
FOLDS = 5

# Errors within this relative tolerance of the minimum count as ties.
TIE_TOLERANCE = 1e-6

_SEARCH_REPORT_SCHEMA = build_schema(
    alpha=DOUBLE, examples=LONG, cv_rmse=DOUBLE, cv_mae=DOUBLE, is_best=BOOLEAN
)


def _score_examples(examples: DataFrame, models: DataFrame, join_key: str) -> DataFrame:
    """Score each example with the models for its key. They were fitted on the driver, so are safe to broadcast."""
    return examples.join(broadcast(models), join_key).withColumn(
        "yhat", predict_from_columns(MODEL_INPUTS)
    )


def cross_validate_alphas(
    examples: DataFrame, alphas: Sequence[float] = ALPHAS, num_folds: int = FOLDS
) -> DataFrame:
    """Cross-validate each alpha on folds of whole days. Flag the lowest RMSE, breaking ties by the largest alpha."""
    spark = examples.sparkSession
    examples = examples.withColumn("fold", pmod(epoch_day("ts_utc"), lit(num_folds)))
    moments_by_fold = compute_moments_by_group(
        examples, [*MODEL_INPUTS, TARGET], "fold"
    )
    if len(moments_by_fold) < 2:
        return create_local_df(spark, [], _SEARCH_REPORT_SCHEMA)

    model_rows = []
    for fold in moments_by_fold:
        train_moments = reduce(
            add,
            (
                moments_by_fold[other]
                for other in sorted(moments_by_fold)
                if other != fold
            ),
        )
        for alpha in alphas:
            model_rows.append(
                {
                    "fold": fold,
                    "alpha": alpha,
                    **asdict(train_moments.ridge(MODEL_INPUTS, TARGET, alpha)),
                }
            )
    models = create_local_df(
        spark, model_rows, build_schema(MODEL_COLUMNS, fold=INT, alpha=DOUBLE)
    )
    cv_metrics = (
        _score_examples(examples, models, "fold")
        .groupBy("alpha")
        .agg(*error_metrics("yhat", TARGET, "evaluated", "rmse", "mae"))
        .toDF("alpha", "examples", "cv_rmse", "cv_mae")
        .collect()
    )
    rmse_threshold = min(row.cv_rmse for row in cv_metrics) * (1 + TIE_TOLERANCE)
    best_alpha = max(row.alpha for row in cv_metrics if row.cv_rmse <= rmse_threshold)
    return create_local_df(
        spark,
        [
            row.asDict() | {"is_best": row.alpha == best_alpha}
            for row in sorted(cv_metrics)
        ],
        _SEARCH_REPORT_SCHEMA,
    )


def validate_walk_forward(examples: DataFrame) -> DataFrame:
    """Evaluate each UTC day with a model fitted on the examples whose target was known before that day began."""
    spark = examples.sparkSession
    examples = examples.withColumn("test_date", utc_date("ts_utc"))
    moments_by_target_date, test_dates = run_concurrently(
        spark,
        lambda: compute_moments_by_group(
            examples, [*MODEL_INPUTS, TARGET], utc_date("target_ts")
        ),
        examples.select("test_date").distinct().collect,
    )
    target_dates = sorted(moments_by_target_date)
    cumulative_moments = list(
        accumulate(moments_by_target_date[date] for date in target_dates)
    )

    model_rows = []
    for (date,) in test_dates:
        num_prior_days = bisect_left(target_dates, date)
        if (
            num_prior_days
            and (train_moments := cumulative_moments[num_prior_days - 1]).count
            >= MIN_EXAMPLES
        ):
            model_rows.append(
                {
                    "test_date": date,
                    "n_train": train_moments.count,
                    **asdict(train_moments.ridge(MODEL_INPUTS, TARGET)),
                }
            )
    models = create_local_df(
        spark, model_rows, build_schema(MODEL_COLUMNS, test_date=DATE, n_train=LONG)
    )
    return (
        _score_examples(examples, models, "test_date")
        .groupBy("test_date", "n_train")
        .agg(
            count("*").alias("n_test"),
            *error_metrics("yhat", TARGET, "mae", "rmse", "zero_rmse", "hit_rate"),
        )
    )


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return model's five-fold cross-validation errors for seven alphas, flagging the best one."""
    return cross_validate_alphas(materialize_examples(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return model's daily errors, refitting each day without look-ahead bias."""
    return validate_walk_forward(materialize_examples(spark, data_dir))
