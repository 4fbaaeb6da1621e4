"""Tests for market exposure, model consensus and the bucketed consensus inputs, using hand-calculated cases."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    collect_column,
    get_physical_plan,
    records,
    make_tick,
    write_tables,
)
from tickloom.plans.evaluation.colocated import (
    colocate_histories,
    colocated_outcomes,
    consensus_outcomes,
)
from tickloom.plans.market.exposure import report_exposure
from tickloom.sources.workspace import Workspace


def test_exposure(spark, tmp_path):
    series = {
        "BIG": ([100, 110, 99, 99], 3.0),
        "PEG": ([1, 1, 1, 1], 1.0),
        "HEDGE": ([10, 8.5, 9.775, 9.775], None),
        "GAP": ([5, 0, 7, 14], -1.0),
        "ONCE": ([5], 9.0),
    }
    rows = [
        (symbol, hour, price, mktcap)
        for symbol, (prices, mktcap) in series.items()
        for hour, price in enumerate(prices)
    ]
    ticks = [
        make_tick(seq, symbol, hour, price, mktcap_usd=mktcap)
        for seq, (symbol, hour, price, mktcap) in enumerate(rows)
    ]
    report_df = report_exposure(
        spark, write_tables(tmp_path, market_ticks=ticks), str(tmp_path)
    )
    market_returns = collect_column(
        Workspace(spark, str(tmp_path)).read("market_returns"),
        "market_return",
        "ts_utc",
    )
    assert market_returns == pytest.approx([0.075, -0.075, 0])
    expected = [
        ("BIG", 3, 4 / 3, 1),
        ("GAP", 1, None, None),
        ("HEDGE", 3, -2, -1),
        ("PEG", 3, 0, None),
    ]
    assert [tuple(row.values()) for row in records(report_df, "crypto")] == list(
        map(pytest.approx, expected)
    )


def test_colocated_histories_join_without_shuffle_and_distribute_skewed_key(
    spark, tmp_path
):
    ticks = [make_tick(hour, "HOT", hour, 2.0 + hour % 2) for hour in range(800)]
    predictions = [
        (0, "a", 0.25),
        (0, "b", 9.0),
        (0, "b", 0.5),
        (0, "c", None),
        (1, "a", 0.5),
        (1, "b", -0.25),
    ]
    prediction_log = [
        {
            "seq": seq,
            "crypto": "hot",
            "ts_utc": at(hour),
            "model_name": model,
            "yhat": yhat,
        }
        for seq, (hour, model, yhat) in enumerate(predictions)
    ]
    output_dir = str(tmp_path / "it's out")
    colocate_histories(
        spark,
        write_tables(tmp_path, market_ticks=ticks, prediction_log=prediction_log),
        output_dir,
        buckets=4,
    )
    for table in spark.catalog.listTables(pattern="tickloom_*"):
        # Simulate a new Spark application, which has the data files but no catalog entries.
        spark.sql(f"DROP TABLE {table.name}")

    consensus_df = consensus_outcomes(spark, output_dir)
    outcomes_df = colocated_outcomes(spark, output_dir)
    assert [tuple(row.values())[2:] for row in records(consensus_df, "ts_utc")] == [
        (2, True, 0.25, 0.375, 0.5, -0.125, True),
        pytest.approx((2, False, 0.75, 0.125, -1 / 3, 11 / 24, False)),
    ]
    assert collect_column(outcomes_df, "direction_hit", "seq") == [
        True,
        True,
        None,
        False,
        True,
    ]
    assert "Exchange" not in get_physical_plan(consensus_df) + get_physical_plan(
        outcomes_df
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(output_dir).glob("colocated/returns/*/*.parquet")
    ]
    assert len(row_counts) == 4 and max(row_counts) < 250
