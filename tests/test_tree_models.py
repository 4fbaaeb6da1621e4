"""Tests for gradient-boosted tree bundles: training, save/load round trips and support in downstream jobs."""

from __future__ import annotations

import random
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, udf

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    make_input_df,
    records,
    settings,
    make_tick,
    write_tables,
)
from tests.test_jobs import PRICE_MODEL, make_response
from tests.test_streaming import run_stream_with_restarts
from tickloom.plans.features.definitions import TARGET
from tickloom.plans.features.examples import MODEL_INPUTS
from tickloom.plans.features.serving import build_feature_history
from tickloom.plans.market.prices import hourly_closes
from tickloom.plans.models.bundles import get_current_bundle
from tickloom.plans.models.drift import compute_daily_drift
from tickloom.plans.models.forecast import forecast
from tickloom.plans.models.scoring import score, score_as_of, score_with_all_bundles
from tickloom.plans.models.training import NotEnoughExamples
from tickloom.plans.models.trees import fit_trees, roll_out_trees, train_tree_model
from tickloom.session import SLICE_ROWS_CONF
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace
from tickloom.streaming.predictions import start_live_predictions
from tickloom.streaming.runner import read_stream

HOURS = 400
SMALL_MODEL_PARAMS = {"trees": 2, "depth": 2}


def make_nonlinear_ticks() -> list[dict]:
    """Build ticks that no linear model can fit: the price rises after a small move and falls after a large one."""
    rng = random.Random(1)
    price = 100.0
    hourly_return = 0.0
    ticks = []
    for hour in range(HOURS):
        ticks.append(make_tick(hour, "A", hour, price))
        hourly_return = (0.02 if abs(hourly_return) < 0.02 else -0.02) + rng.uniform(
            -0.005, 0.005
        )
        price *= 1 + hourly_return
    return ticks


def make_single_partition_examples(spark, count: int) -> DataFrame:
    """Build training examples with sequential ids in a single partition."""
    return spark.range(count, numPartitions=1).withColumns(
        dict.fromkeys([*MODEL_INPUTS, TARGET], col("id") % 7.0)
    )


@contextmanager
def boosting_in_small_tasks(spark) -> Iterator[list[int]]:
    """Limit partitions to about 50 examples and record the partition sizes passed to ``GBTRegressor.fit``."""
    partition_sizes = []
    original_fit = GBTRegressor.fit

    def fit_spy(estimator, examples):
        partition_sizes.extend(
            collect_column(examples.groupBy(spark_partition_id()).count(), "count")
        )
        return original_fit(estimator, examples)

    with settings(spark, {SLICE_ROWS_CONF: "10"}), mock.patch.object(
        GBTRegressor, "fit", fit_spy
    ):
        yield partition_sizes


@pytest.fixture(scope="module")
def rollout(spark, tmp_path_factory):
    """Return the input directory, a relocated copy of the output directory and the in-memory training result."""
    base_dir = tmp_path_factory.mktemp("trees")
    raw_tables = {
        "assets": [{"crypto": "A", "coin_id": "a"}],
        "price_snapshots": [make_response(1, HOURS, 90)],
    }
    data_dir = write_tables(
        base_dir / "in", market_ticks=make_nonlinear_ticks(), **raw_tables
    )
    training = roll_out_trees(
        spark, data_dir, str(base_dir / "out"), **SMALL_MODEL_PARAMS
    )
    return data_dir, str(shutil.copytree(base_dir / "out", base_dir / "copy")), training


@pytest.fixture
def bundle(spark, rollout):
    return get_current_bundle(load(spark, rollout[1], "model_bundles"))


def test_rollout_returns_the_examples_and_live_rows_unchanged(answer):
    rows, [fit] = answer("tree_model_rollout").to_pandas(), records(
        answer("ridge_time_split_fit")
    )
    examples, live = (
        answer(name).to_pandas()
        for name in ("training_set_build", "live_features_build")
    )
    assert (
        len(rows[rows.split != "live"].merge(examples))
        == len(examples)
        == len(rows) - len(live)
    )
    assert len(rows[rows.split == "live"].merge(live)) == len(live)
    assert (
        (rows.split == "test")
        == ((rows.ts_utc > fit["cut_ts"]) & (rows.split != "live"))
    ).all()
    assert (
        rows.yhat.abs().lt(10).all()
        and rows.groupby(list(MODEL_INPUTS)).yhat.nunique().max() == 1
    )


def test_trees_beat_the_mean_baseline_on_sample_data(all_runs, sample_dir):
    rows = all_runs(sample_dir)["tree_model_rollout"].result().rows.to_pandas()
    mean = rows[rows.split == "train"].return_1h_ahead.mean()
    for split in (rows[rows.split == "train"], rows[rows.split == "test"]):
        assert ((split.yhat - split.return_1h_ahead) ** 2).mean() < 0.99 * (
            (mean - split.return_1h_ahead) ** 2
        ).mean()


def test_trees_fit_nonlinear_data_and_report_test_metrics(rollout, bundle):
    training = rollout[2]
    held_out = (
        score(training.examples.where("split = 'test'"), bundle).toArrow().to_pandas()
    )
    errors = held_out.yhat - held_out.return_1h_ahead
    r2 = 1 - (errors**2).mean() / held_out.return_1h_ahead.var(ddof=0)
    expected = {
        "mae": errors.abs().mean(),
        "rmse": (errors**2).mean() ** 0.5,
        "r2": r2,
        "n_test": 78,
        "n_train": 315,
    }
    assert training.metrics == pytest.approx(expected)
    assert r2 > 0.7 and abs(held_out.return_1h.corr(held_out.return_1h_ahead)) < 0.3


def test_saving_and_relocating_a_bundle_preserves_predictions(rollout, bundle):
    _, model_dir, training = rollout
    expected = training.model.with_prediction(training.examples, "yhat")
    assert bundle.model.stages is not training.model.stages
    assert collect_column(
        score(training.examples, bundle), "yhat", "ts_utc"
    ) == collect_column(expected, "yhat", "ts_utc")
    assert "/out/" not in Path(model_dir, "model_bundles/0000000001.json").read_text()


def test_held_out_examples_do_not_leak_into_training(spark, tmp_path, rollout):
    perturbed = [
        row | {"price_usd": 1e6 * row["seq"]} if row["seq"] > 330 else row
        for row in make_nonlinear_ticks()
    ]
    retrained = train_tree_model(
        spark,
        write_tables(tmp_path, market_ticks=perturbed),
        str(tmp_path),
        **SMALL_MODEL_PARAMS,
    ).model
    examples = rollout[2].examples
    model = rollout[2].model
    assert_same_rows(
        retrained.with_prediction(examples, "yhat"),
        model.with_prediction(examples, "yhat"),
    )


def test_rollout_trains_on_all_examples_in_bounded_tasks_regardless_of_input_partitioning(
    spark, tmp_path, rollout
):
    with boosting_in_small_tasks(spark) as partition_sizes:
        training = roll_out_trees(
            spark, rollout[0], str(tmp_path), **SMALL_MODEL_PARAMS
        )
        assert (
            sum(partition_sizes) == training.metrics["n_train"] == 315
            and max(partition_sizes) < 75
        )
        examples = training.examples
        retrained = fit_trees(
            examples.where("split = 'train'").drop("split").repartition(2),
            **SMALL_MODEL_PARAMS,
        )
    assert training.metrics["r2"] > 0.7
    assert_same_rows(
        retrained.with_prediction(examples, "yhat"),
        training.model.with_prediction(examples, "yhat"),
    )
    assert_same_rows(
        retrained.with_prediction(examples, "yhat"),
        rollout[2].model.with_prediction(examples, "yhat"),
    )


def test_training_partition_size_stays_capped_with_large_slices(spark):
    with boosting_in_small_tasks(spark) as partition_sizes, settings(
        spark, {SLICE_ROWS_CONF: "3000000"}
    ):
        fit_trees(make_single_partition_examples(spark, 600_000), trees=1, depth=1)
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) <= 500_000


def test_examples_are_repartitioned_only_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    # Only the partitioning hash reads the id column.
    count_reads_udf = udf(lambda row_id: read_count.add(1) or row_id, "long")
    with settings(spark, {SLICE_ROWS_CONF: "10"}):
        fit_trees(
            make_single_partition_examples(spark, 300).withColumn(
                "id", count_reads_udf("id")
            ),
            **SMALL_MODEL_PARAMS,
        )
    assert read_count.value == 300


def test_batch_and_streaming_predictions_use_the_tree_model(
    spark, tmp_path, rollout, bundle
):
    data_dir, model_dir, _ = rollout
    batch = Workspace(spark, model_dir)
    streamed = Workspace(spark, str(tmp_path))
    snapshots = read_stream(spark, data_dir, "price_snapshots")
    run_stream_with_restarts(
        lambda out: start_live_predictions(
            snapshots, data_dir, out, model_dir=model_dir
        ),
        str(tmp_path),
    )
    features = build_feature_history(load(spark, str(tmp_path), "market_ticks"))
    *_, previous_yhat, latest_yhat = collect_column(
        score(features, bundle), "yhat", "ts_utc"
    )
    tables = (
        batch.predictions_latest,
        batch.predictions_history,
        streamed.live_predictions,
    )
    assert [collect_column(table.read(), "yhat") for table in tables] == [
        [previous_yhat],
        [previous_yhat],
        [latest_yhat],
    ]


def test_all_bundles_and_as_of_scoring_support_mixed_linear_and_tree_bundles(
    spark, rollout, bundle
):
    data_dir, model_dir, _ = rollout
    tree_bundles = load(spark, model_dir, "model_bundles").withColumn(
        "saved_at", lit(at(200))
    )
    bundles = tree_bundles.union(
        make_input_df(
            spark, "model_bundles", [PRICE_MODEL | {"bundle_id": 0, "saved_at": at(0)}]
        )
    )
    features = build_feature_history(load(spark, data_dir, "market_ticks"))
    linear_yhat = [
        price / 2 for price in collect_column(features, "price_usd", "ts_utc")
    ]
    tree_yhat = collect_column(score(features, bundle), "yhat", "ts_utc")
    assert (
        collect_column(
            score_with_all_bundles(features, bundles), "yhat", "bundle_id", "ts_utc"
        )
        == linear_yhat + tree_yhat
    )
    assert (
        collect_column(score_as_of(features, bundles), "yhat", "ts_utc")
        == linear_yhat[:200] + tree_yhat[200:]
    )


def test_forecast_and_drift_support_tree_models(spark, bundle):
    ticks = make_nonlinear_ticks()
    steps = records(
        forecast(hourly_closes(make_input_df(spark, "market_ticks", ticks)), bundle),
        "step_no",
    )
    ticks += [
        make_tick(HOURS + n, "A", HOURS + n, row["forecast_price"])
        for n, row in enumerate(steps)
    ]
    features = build_feature_history(make_input_df(spark, "market_ticks", ticks))
    assert [row["yhat"] for row in steps] == collect_column(
        score(features, bundle), "yhat", "ts_utc"
    )[HOURS - 1 : -1]
    assert set(
        collect_column(compute_daily_drift(features, bundle.model), "feature")
    ) == set(MODEL_INPUTS)


def test_pipeline_requires_its_input_columns_and_ignores_others(spark, rollout, bundle):
    assert not get_current_bundle(
        load(spark, rollout[1], "model_bundles"), ["close", *MODEL_INPUTS[1:]]
    ).applicable
    extra_columns_df = spark.range(3).withColumns(
        {name: lit("mine") for name in ("features", "prediction", "surprise")}
    )
    edge_values = lit([0.0, None, float("inf")])[col("id").cast("int")]
    rows = records(
        score(
            extra_columns_df.withColumns(dict.fromkeys(MODEL_INPUTS, edge_values)),
            bundle,
        )
    )
    assert len({(row["yhat"], row["features"], row["prediction"]) for row in rows}) == 1


def test_training_with_too_few_examples_raises_and_writes_no_output(spark, tmp_path):
    with pytest.raises(NotEnoughExamples, match="gives 59"):
        train_tree_model(
            spark,
            write_tables(tmp_path, market_ticks=make_nonlinear_ticks()[:66]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()
