"""Tests that an asset's burst of rows within one minute is split across tasks without changing the results."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, at, make_input_df, records
from tickloom.operators.frames import create_local_df
from tickloom.operators.running import compute_rolling_sums
from tickloom.operators.skew import find_hot_keys
from tickloom.plans.evaluation.backtest import compute_strategy_results
from tickloom.plans.market.recent import compute_summary_metrics
from tickloom.schemas import DOUBLE, TEXT, TIME, build_schema

HOURS = 24
BURST_ROWS = 1200
SERIES_KEYS = ("crypto", "model_name", "yhat_type")


@pytest.fixture(scope="module")
def outcomes() -> list[dict]:
    """Build time-ordered series: two bursts exactly one window apart among sparse rows, and a low-volume asset."""
    rng = random.Random(11)
    burst_times = {
        at(hour, minutes=30, microseconds=n)
        for hour in (5, 5 + HOURS)
        for n in range(BURST_ROWS)
    }
    sparse_times = {at(minutes=rng.randrange(29 * 60)) for _ in range(60)} | {
        at(5.2),
        at(5.9),
        at(29.2),
    }
    asset_times = [("HOT", ts) for ts in sorted(burst_times | sparse_times)] + [
        ("QUIET", at(hour)) for hour in range(30)
    ]
    rows = []
    for crypto, ts in asset_times:
        yhat = rng.choice([-1.0, 0.0, 1.0])
        actual = rng.gauss(0, 0.01)
        series_key = {"crypto": crypto, "model_name": None, "yhat_type": "return"}
        rows.append(
            {
                **series_key,
                "ts_utc": ts,
                "yhat": yhat,
                "actual_1h_ahead": actual,
                "error": yhat - actual,
            }
        )
    return rows


@pytest.fixture(scope="module")
def table(spark, outcomes) -> DataFrame:
    metric_types = {"yhat": DOUBLE, "actual_1h_ahead": DOUBLE, "error": DOUBLE}
    return create_local_df(
        spark,
        outcomes,
        build_schema(**dict.fromkeys(SERIES_KEYS, TEXT), ts_utc=TIME, **metric_types),
    )


def max_window_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest window partition in the plan."""
    spark, partition_sizes = df.sparkSession, []
    classic = spark._jvm.org.apache.spark.sql.classic
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Window":
            input_df = DataFrame(
                classic.Dataset.ofRows(spark._jsparkSession, node.child()), spark
            )
            partition_keys = [
                node.partitionSpec().apply(n).name()
                for n in range(node.partitionSpec().size())
            ]
            partition_sizes.append(
                input_df.groupBy(*partition_keys)
                .count()
                .agg({"count": "max"})
                .first()[0]
            )
    return max(partition_sizes)


def test_rolling_sums_with_window_bounds_inside_bursts(table, outcomes, strained):
    def window_sum(current_row: dict) -> float:
        window_start = current_row["ts_utc"] - timedelta(hours=HOURS)
        asset_rows = (row for row in outcomes if row["crypto"] == current_row["crypto"])
        return sum(
            row["error"]
            for row in asset_rows
            if window_start <= row["ts_utc"] <= current_row["ts_utc"]
        )

    sums_df = compute_rolling_sums(
        table, SERIES_KEYS, ["error"], HOURS, find_hot_keys(table)
    )
    expected = [
        {name: row[name] for name in (*SERIES_KEYS, "ts_utc")}
        | {"error": window_sum(row)}
        for row in outcomes
    ]
    assert_same_rows(sums_df, expected)
    assert max_window_partition_rows(sums_df) < BURST_ROWS / 4


def test_backtest_aggregates_burst_across_partitions(table, outcomes, strained):
    results_df = compute_strategy_results(table, find_hot_keys(table))
    results = records(results_df, "crypto")
    assert [result["crypto"] for result in results] == ["HOT", "QUIET"]
    for result in results:
        asset_rows = [row for row in outcomes if row["crypto"] == result["crypto"]]
        gains = list(
            accumulate(
                (row["yhat"] * row["actual_1h_ahead"] for row in asset_rows),
                initial=0.0,
            )
        )
        turnover = sum(
            abs(current - previous)
            for previous, current in pairwise([0, *(row["yhat"] for row in asset_rows)])
        )
        drawdown = max(peak - gain for peak, gain in zip(accumulate(gains, max), gains))
        assert (result["periods"], result["turnover"]) == (len(asset_rows), turnover)
        assert [result["total_gain"], result["max_drawdown"]] == pytest.approx(
            [gains[-1], drawdown]
        )
    assert max_window_partition_rows(results_df) < BURST_ROWS / 4


def test_summary_metrics_for_window_ending_in_burst(spark, strained):
    rng = random.Random(5)
    times = [at(hour) for hour in range(20)] + [
        at(20, microseconds=n) for n in range(BURST_ROWS + 5)
    ]
    prices = [rng.uniform(1, 2) for _ in times]
    ticks = [
        {"seq": n, "crypto": "HOT", "ts_utc": times[n], "price_usd": price}
        for n, price in enumerate(prices)
    ]
    metrics_df = compute_summary_metrics(
        make_input_df(spark, "market_ticks", ticks), HOURS
    )
    returns = [current / previous - 1 for previous, current in pairwise(prices[-13:])]
    latest_metrics = {
        "latest_ts": times[-1],
        "latest_price": prices[-1],
        "last_return": returns[-1],
    }
    window_metrics = {
        "recent_vol": statistics.stdev(returns),
        "window_rows": len(times),
    }
    assert_same_rows(
        metrics_df, [{"crypto": "HOT", **latest_metrics, **window_metrics}]
    )
    assert max_window_partition_rows(metrics_df) < BURST_ROWS / 2
