"""Tests that sketch-based queries stay within their documented error bounds."""

import numpy as np

from tests.support import run_sql_definition, records
from tickloom.plans.evaluation.comparison import ERROR_QUANTILES
from tickloom.plans.market.prices import RETURN_QUANTILES


def group_values(rows, key_func, value_col) -> dict:
    groups = {}
    for row in rows:
        if row[value_col] is not None:
            groups.setdefault(key_func(row), []).append(row[value_col])
    return groups


def assert_quantiles(estimates: dict, quantiles: dict, values: list) -> None:
    sorted_values = np.sort(values)
    count = len(values)
    for name, quantile in quantiles.items():
        ranks = np.flatnonzero(sorted_values == estimates[name]) + 1
        assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_return_quantiles(answer, data_dir):
    returns = group_values(
        run_sql_definition("realized_next_returns", data_dir).to_pylist(),
        lambda row: row["crypto"],
        "actual_1h_ahead",
    )
    result = records(answer("return_quantiles_approx"), "crypto")
    assert [row["crypto"] for row in result] == sorted(returns)
    for row in result:
        assert row["return_count"] == len(returns[row["crypto"]])
        assert_quantiles(row, RETURN_QUANTILES, returns[row["crypto"]])


def test_error_bands(answer, data_dir):
    outcomes = run_sql_definition("prediction_outcomes", data_dir).to_pylist()
    errors = group_values(
        outcomes, lambda row: (row["model_name"], row["ts_utc"].date()), "error"
    )
    for row in records(answer("forecast_error_bands_approx")):
        values = errors.pop((row["model_name"], row["utc_date"]))
        assert row["evaluated"] == len(values)
        assert_quantiles(row, ERROR_QUANTILES, values)
    assert not errors


def test_distinct_links(answer, data_dir):
    links = group_values(
        run_sql_definition("clean_entries", data_dir).to_pylist(),
        lambda row: (row["source"], row["run_ts"].date()),
        "link",
    )
    result = records(answer("distinct_links_approx"), "source", "utc_date")
    assert [(row["source"], row["utc_date"]) for row in result] == sorted(links)
    cumulative_links = {}
    for row in result:
        daily_links = links[row["source"], row["utc_date"]]
        nonempty_links = [link for link in daily_links if link]
        cumulative_links.setdefault(row["source"], set()).update(nonempty_links)
        assert (row["entries"], row["linked_entries"]) == (
            len(daily_links),
            len(nonempty_links),
        )
        exact_counts = {
            "distinct_links": len(set(nonempty_links)),
            "distinct_links_so_far": len(cumulative_links[row["source"]]),
        }
        for name, exact in exact_counts.items():
            assert abs(row[name] - exact) <= (max(2, 0.05 * exact) if exact else 0)
