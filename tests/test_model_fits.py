"""Tests that compare each fitted model with a NumPy reference fitted separately on the raw examples."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, run_sql_definition
from tickloom.plans.features.definitions import TARGET
from tickloom.schemas import FEATURES

PRICE_FEATURE_COLS = ["price_usd", "return_1h", "ma_3", "ma_6", "vol_6"]
SENTIMENT_FEATURE_COLS = ["sentiment_1h", "sentiment_24h"]
FIT_TOLERANCE = 1e-7


@dataclass
class ReferenceRidge:
    """Ridge regression solved as least squares on standardised examples, augmented with one penalty row per feature."""

    train: pd.DataFrame
    inputs: list[str]
    alpha: float = 1.0

    def __post_init__(self) -> None:
        penalty = math.sqrt(self.alpha) * np.eye(len(self.inputs) + 1)[1:]
        targets = np.concatenate([self.train[TARGET], np.zeros(len(self.inputs))])
        self.parameters = np.linalg.lstsq(
            np.vstack([self.design(self.train), penalty]), targets, rcond=None
        )[0]

    def design(self, rows: pd.DataFrame) -> np.ndarray:
        train_features = self.train[self.inputs]
        scaled = (rows[self.inputs] - train_features.mean()) / train_features.std(
            ddof=0
        ).where(train_features.min() < train_features.max(), 1)
        return np.column_stack([np.ones(len(rows)), scaled])

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.design(rows) @ self.parameters

    def named_parameters(self) -> dict:
        return dict(
            zip(["intercept", *(f"w_{name}" for name in self.inputs)], self.parameters)
        )

    def report(self, test: pd.DataFrame, *metric_names: str) -> dict:
        y_true = test[TARGET].to_numpy()
        error = self.predict(test) - y_true
        metrics = {
            "mae": np.abs(error).mean(),
            "rmse": np.sqrt((error**2).mean()),
            "r2": 1 - (error**2).mean() / y_true.var() if np.ptp(y_true) else None,
            "zero_rmse": np.sqrt((y_true**2).mean()),
            "hit_rate": (self.predict(test) * y_true > 0).mean(),
        }
        return {"n_train": len(self.train), "n_test": len(test)} | {
            name: metrics[name] for name in metric_names
        }


def split_by_time(examples: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    cumulative_counts = examples.groupby("ts_utc").size().cumsum()
    cutoff_ts = cumulative_counts[cumulative_counts * 5 >= len(examples) * 4].index[0]
    return examples[examples.ts_utc <= cutoff_ts], examples[examples.ts_utc > cutoff_ts]


@pytest.fixture
def examples(data_dir) -> pd.DataFrame:
    return run_sql_definition("training_set_build", data_dir).to_pandas()


@pytest.fixture
def hourly_examples(data_dir) -> pd.DataFrame:
    rows = (
        run_sql_definition("unified_feature_set", data_dir)
        .to_pandas()
        .sort_values("ts_utc")
    )
    rows[TARGET] = rows.groupby("crypto").return_1h.shift(-1)
    return rows.fillna(dict.fromkeys(SENTIMENT_FEATURE_COLS, 0.0)).dropna()


def test_random_split(answer, data_dir, examples):
    result = answer("return_model_train")
    rows = examples.drop(columns="target_ts").merge(
        result.select(["crypto", "ts_utc", "split"]).to_pandas()
    )
    assert len(rows) == len(examples)
    assert abs((rows.split == "test").sum() - len(rows) / 5) <= 2 * math.sqrt(len(rows))
    rows["yhat"] = ReferenceRidge(
        rows[rows.split == "train"], PRICE_FEATURE_COLS
    ).predict(rows)
    assert_same_rows(result, rows.to_dict("records"), FIT_TOLERANCE)


def test_time_split(answer, data_dir, examples):
    train, test = split_by_time(examples)
    model = ReferenceRidge(train, PRICE_FEATURE_COLS)
    expected = {
        "cut_ts": train.ts_utc.max(),
        **model.named_parameters(),
        **model.report(test, "mae", "rmse", "r2"),
    }
    assert_same_rows(answer("ridge_time_split_fit"), [expected], FIT_TOLERANCE)


def test_model_per_asset(answer, data_dir, examples):
    expected = []
    for crypto, rows in examples.sort_values("ts_utc").groupby("crypto"):
        if len(rows) >= 60:
            n_test = math.ceil(len(rows) / 5)
            model = ReferenceRidge(rows[:-n_test], PRICE_FEATURE_COLS)
            report = model.report(rows[-n_test:], "mae", "rmse", "zero_rmse")
            expected.append({"crypto": crypto, **model.named_parameters(), **report})
    assert_same_rows(answer("per_asset_ridge_models"), expected, FIT_TOLERANCE)


def test_penalty_search(answer, data_dir, examples):
    folds = (examples.ts_utc - pd.Timestamp(0, tz="UTC")).dt.days % 5
    expected = []
    for alpha in (0.1, 1.0, 10.0, 100.0, 1e3, 1e4, 1e5):
        errors = pd.concat(
            ReferenceRidge(examples[folds != fold], PRICE_FEATURE_COLS, alpha).predict(
                rows
            )
            - rows[TARGET]
            for fold, rows in examples.groupby(folds)
        )
        scores = {
            "cv_rmse": math.sqrt((errors**2).mean()),
            "cv_mae": errors.abs().mean(),
        }
        expected.append(
            {"alpha": alpha, "examples": len(errors), **scores, "is_best": False}
        )
    min_rmse = min(row["cv_rmse"] for row in expected)
    [row for row in expected if row["cv_rmse"] <= min_rmse * (1 + 1e-6)][-1][
        "is_best"
    ] = True
    assert_same_rows(answer("ridge_penalty_search"), expected, FIT_TOLERANCE)


def test_walk_forward(answer, data_dir, examples):
    expected = [
        {
            "test_date": day.date(),
            **ReferenceRidge(train, PRICE_FEATURE_COLS).report(
                test, "mae", "rmse", "zero_rmse", "hit_rate"
            ),
        }
        for day, test in examples.groupby(examples.ts_utc.dt.floor("D"))
        if len(train := examples[examples.target_ts < day]) >= 60
    ]
    assert_same_rows(answer("walk_forward_backtest"), expected, FIT_TOLERANCE)


def test_sentiment_feature_ablation(answer, data_dir, hourly_examples):
    train, test = split_by_time(hourly_examples)
    expected = [
        {
            "variant": variant,
            **ReferenceRidge(train, feature_cols).report(test, "mae", "rmse", "r2"),
        }
        for variant, feature_cols in [
            ("market", PRICE_FEATURE_COLS),
            ("market_and_news", PRICE_FEATURE_COLS + SENTIMENT_FEATURE_COLS),
        ]
    ]
    assert_same_rows(answer("sentiment_added_value"), expected, FIT_TOLERANCE)


def test_forward_selection(answer, data_dir, hourly_examples):
    train, test = split_by_time(hourly_examples)
    selected, expected = [], []
    for round_no in range(1, 6):
        candidates = [
            name
            for name in (*FEATURES, *SENTIMENT_FEATURE_COLS)
            if name not in selected
        ]
        errors = np.array(
            [
                ReferenceRidge(train, [*selected, name]).report(test, "rmse")["rmse"]
                for name in candidates
            ]
        )
        best_idx = np.argmax(errors <= errors.min() * (1 + 1e-6))
        selected.append(candidates[best_idx])
        expected.append(
            {
                "round_no": round_no,
                "feature": candidates[best_idx],
                "test_rmse": errors[best_idx],
            }
        )
    assert_same_rows(answer("forward_feature_selection"), expected, FIT_TOLERANCE)


def test_direction_classifier(answer, data_dir, hourly_examples):
    train, test = split_by_time(
        hourly_examples.assign(went_up=hourly_examples[TARGET] > 0)
    )
    scaler = ReferenceRidge(
        train, ["return_1h", "return_24h", "vol_6", "vol_24", *SENTIMENT_FEATURE_COLS]
    )
    design = scaler.design(train)
    parameters = np.zeros(7)
    penalty = np.diag([0.0] + [1.0] * 6)
    for _ in range(25):
        p_up = 1 / (1 + np.exp(-design @ parameters))
        gradient = design.T @ (p_up - train.went_up) + penalty @ parameters
        parameters -= np.linalg.solve(
            design.T * (p_up * (1 - p_up)) @ design + penalty, gradient
        )
    expected = test[["crypto", "ts_utc", "went_up"]].assign(
        p_up=1 / (1 + np.exp(-scaler.design(test) @ parameters))
    )
    assert_same_rows(
        answer("direction_classifier"), expected.to_dict("records"), FIT_TOLERANCE
    )


def reference_features(prices: pd.Series) -> pd.DataFrame:
    divisors = prices.replace(0, np.nan)
    returns = prices / divisors.shift(1) - 1

    def build_rolling_windows(values: pd.Series, window_size: int) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(
            np.concatenate([np.full(window_size - 1, np.nan), values]), window_size
        )

    return pd.DataFrame(
        {
            "price_usd": prices,
            "return_1h": returns,
            "return_24h": prices / divisors.shift(24) - 1,
        }
        | {
            f"ma_{window_size}": build_rolling_windows(prices, window_size).mean(axis=1)
            for window_size in (3, 6, 24)
        }
        | {
            f"vol_{window_size}": build_rolling_windows(returns, window_size).std(
                axis=1, ddof=1
            )
            for window_size in (6, 24)
        }
    )


def test_cold_start(answer, data_dir):
    history = (
        run_sql_definition("market_history_backfill", data_dir)
        .to_pandas()
        .sort_values("ts_utc")
    )
    features = pd.concat(
        reference_features(prices) for _, prices in history.groupby("crypto").price_usd
    )
    rows = history[["crypto", "ts_utc"]].join(features[PRICE_FEATURE_COLS])
    train, test = split_by_time(
        rows.assign(**{TARGET: rows.groupby("crypto").return_1h.shift(-1)}).dropna()
    )
    latest_rows = rows.groupby("crypto").tail(1)
    expected = latest_rows.assign(
        yhat=ReferenceRidge(train, PRICE_FEATURE_COLS).predict(latest_rows.fillna(0)),
        n_train=len(train),
        n_test=len(test),
    )
    expected = expected.astype(object).where(expected.notna(), None)
    assert_same_rows(
        answer("cold_start_bootstrap"), expected.to_dict("records"), FIT_TOLERANCE
    )


def test_recursive_forecast(answer, data_dir):
    terms = [
        term
        for term in run_sql_definition("bundle_terms", data_dir).to_pylist()
        if term["in_use"]
    ]
    expected = []
    for crypto, rows in (
        run_sql_definition("hourly_prices", data_dir)
        .to_pandas()
        .sort_values("ts_utc")
        .groupby("crypto")
    ):
        prices = list(rows.price_usd)
        for step in range(1, 25):
            features = reference_features(pd.Series(prices)).iloc[-1].fillna(0)
            contributions = (
                term["weight"]
                * (features[term["feature"]] - term["mean"])
                / term["scale"]
                for term in terms
            )
            yhat = terms[0]["intercept"] + sum(contributions)
            prices.append(prices[-1] * (1 + yhat))
            forecast_ts = rows.ts_utc.max() + timedelta(hours=step)
            expected.append(
                {
                    "crypto": crypto,
                    "step_no": step,
                    "forecast_ts": forecast_ts,
                    "yhat": yhat,
                    "forecast_price": prices[-1],
                }
            )
    assert_same_rows(answer("recursive_return_forecast"), expected)
