"""A challenger replaces the current model only with enough evidence, and earlier models can be restored."""

from __future__ import annotations

import pytest

from tests.support import at, records, write_tables
from tests.test_jobs import PRICE_MODEL
from tests.test_tree_models import boosting_in_small_tasks, make_nonlinear_ticks
from tickloom.operators.frames import create_local_df
from tickloom.operators.ridge import LinearModel
from tickloom.plans.models.bundles import get_current_bundle, save_bundle
from tickloom.plans.models.promotion import (
    challenge_model,
    hourly_errors,
    restore_model,
    summarize_gains,
)
from tickloom.schemas import DOUBLE, TIME, build_schema
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace

EXAMPLE_SCHEMA = build_schema(ts_utc=TIME, return_1h_ahead=DOUBLE)
SINGLE_TREE_PARAMS = {"trees": 1, "depth": 2}


def make_constant_model(value: float) -> LinearModel:
    return LinearModel(["price_usd"], [0.0], [1.0], [0.0], value)


def compute_hourly_errors(spark, outcomes: list[tuple[float, float | None]]):
    examples_df = create_local_df(
        spark,
        [{"ts_utc": at(hours), "return_1h_ahead": y} for hours, y in outcomes],
        EXAMPLE_SCHEMA,
    )
    return hourly_errors(
        examples_df.selectExpr("*", "double(null) AS price_usd"),
        make_constant_model(0.0),
        make_constant_model(1.0),
    )


def test_hours_are_weighted_equally_regardless_of_row_count(spark):
    errors_df = compute_hourly_errors(
        spark,
        [
            *[(0.5, 2.0)] * 1000,
            (1, 0.0),
            (2, 0.0),
            (2.9, 2.0),
            (3, None),
            (3, float("nan")),
        ],
    )
    assert [tuple(row.values()) for row in records(errors_df, "hour")] == [
        (at(0), 1000, 4, 1, 3),
        (at(1), 1, 0, 1, -1),
        (at(2), 2, 2, 1, 1),
    ]
    assert summarize_gains(errors_df) == pytest.approx(
        {"hours": 3, "hours_won": 2, "evidence": 3**0.5 / 2}
    )


def test_evidence_is_none_for_single_hour(spark):
    assert summarize_gains(compute_hourly_errors(spark, [(0, 2.0)] * 50)) == {
        "hours": 1,
        "hours_won": 1,
        "evidence": None,
    }


def test_tree_model_is_promoted_only_when_better(spark, tmp_path):
    # This model uses a feature that is only computed at serving time.
    constant_bundle = PRICE_MODEL | {
        "bundle_id": 7,
        "features": ["vol_24"],
        "coefficients": [0.0],
    }
    data_dir = write_tables(
        tmp_path / "in",
        market_ticks=make_nonlinear_ticks(),
        model_bundles=[constant_bundle],
    )
    first, second = (
        challenge_model(spark, data_dir, str(tmp_path), **SINGLE_TREE_PARAMS)
        for _ in range(2)
    )
    assert (first["promoted"], first["bundle_id"], first["hours"]) == (
        True,
        1,
        78,
    ) and first["evidence"] > 2
    assert (second["promoted"], second["bundle_id"], second["hours_won"]) == (
        False,
        1,
        0,
    )
    assert len(Workspace(spark, str(tmp_path)).bundles.names()) == 1


@pytest.mark.parametrize("bundles, promoted", [([PRICE_MODEL], False), ([], True)])
def test_insufficient_evidence_blocks_promotion_if_usable_model_exists(
    spark, tmp_path, bundles, promoted
):
    data_dir = write_tables(
        tmp_path / "in", market_ticks=make_nonlinear_ticks(), model_bundles=bundles
    )
    assert (
        challenge_model(
            spark, data_dir, str(tmp_path), min_evidence=1e9, **SINGLE_TREE_PARAMS
        )["promoted"]
        == promoted
    )
    assert bool(Workspace(spark, str(tmp_path)).bundles.names()) == promoted


def test_challenger_trains_on_all_examples_with_bounded_task_size(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", market_ticks=make_nonlinear_ticks())
    with boosting_in_small_tasks(spark) as task_sizes:
        status = challenge_model(spark, data_dir, str(tmp_path), **SINGLE_TREE_PARAMS)
    assert sum(task_sizes) == 315 and max(task_sizes) < 75
    assert status["hours"] == 78 and status["evidence"] > 2


def test_restore_model_sets_current_bundle_and_preserves_history(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no earlier bundle"):
        restore_model(spark, folder)
    for value in (1.0, 2.0, 3.0):
        save_bundle(
            Workspace(spark, folder).bundles,
            make_constant_model(value),
            f"always {value}",
            "return_1h_ahead",
            {},
        )
    assert [
        restore_model(spark, folder, bundle_id)["restored_id"]
        for bundle_id in (None, 1)
    ] == [2, 1]
    with pytest.raises(FileNotFoundError, match="no bundle 9"):
        restore_model(spark, folder, 9)
    bundles_df = load(spark, folder, "model_bundles")
    assert [row["intercept"] for row in records(bundles_df, "bundle_id")] == [
        1,
        2,
        3,
        2,
        1,
    ]
    current = get_current_bundle(bundles_df)
    assert (current.bundle_id, current.model_name, current.model) == (
        5,
        "always 1.0",
        make_constant_model(1.0),
    )
