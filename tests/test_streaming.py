"""Streaming output matches the batch definition regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.stops import run_with_injected_failures
from tests.support import (
    STRESS_CONF,
    make_arrow_table,
    assert_same_rows,
    at,
    run_sql_definition,
    collect_column,
    read_rows,
    records,
    settings,
    run_concurrently,
    make_tick,
    write_tables,
)
from tickloom.sources.workspace import Workspace
from tickloom.streaming import late_ticks, market, news, outcomes, predictions
from tickloom.streaming.runner import read_stream


def write_batch_files(folder: Path, name: str, *batches: list[dict]) -> None:
    """Append one Parquet file per batch to a table, with increasing modification times."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"part-{file_index}.parquet"
        )
        os.utime(
            table_dir / f"part-{file_index}.parquet",
            (1e9 + file_index, 1e9 + file_index),
        )


def run_stream_with_restarts(start_stream, *args, stops=()) -> None:
    """Run a stream, injecting failures around the second commit of each table in `stops`; `args[-1]` is the output folder."""
    run_with_injected_failures(
        lambda: start_stream(*args).awaitTermination(), args[-1], stops, version=2
    )


class ReplayCase(NamedTuple):
    """A streaming job with its input tables, failure injection points and output table accessor."""

    start: Callable
    inputs: list[str]
    stops: list[str]
    result: Callable
    order: str | None = None
    needs_data_dir: bool = False


TICK_TABLES = ["market_ticks"]
REPLAYS = {
    "stream_prediction_outcomes": ReplayCase(
        outcomes.start_prediction_outcomes,
        ["prediction_log", "market_ticks"],
        ["state/outcome_prices", "state/daily_record"],
        outcomes.record_table,
    ),
    "stream_live_predictions": ReplayCase(
        predictions.start_live_predictions,
        ["price_snapshots"],
        ["market_history", "live_predictions"],
        attrgetter("live_predictions"),
        needs_data_dir=True,
    ),
    "stream_news_ingest": ReplayCase(
        news.start_news_ingest,
        ["feed_entries"],
        ["news_history", "state/poll_progress"],
        attrgetter("news_history"),
        order="entry_id",
        needs_data_dir=True,
    ),
    "stream_rolling_features": ReplayCase(
        market.start_rolling_features,
        TICK_TABLES,
        ["state/feature_closes", "state/feature_days"],
        market.feature_table,
    ),
    "stream_late_tick_audit": ReplayCase(
        late_ticks.start_late_tick_audit,
        TICK_TABLES,
        ["late_ticks", "state/asset_progress"],
        late_ticks.audit_table,
        "seq",
    ),
    "stream_sentiment_windows": ReplayCase(
        news.start_sentiment_windows,
        ["news_history"],
        ["sentiment_windows"],
        news.window_table,
    ),
    "stream_market_upsert": ReplayCase(
        market.start_market_upsert,
        TICK_TABLES,
        ["market_history"],
        attrgetter("market_history"),
    ),
    "stream_hourly_prices": ReplayCase(
        market.start_hourly_prices,
        TICK_TABLES,
        ["hourly_prices"],
        market.hourly_price_table,
    ),
}


@pytest.fixture(scope="module")
def replayed(spark, awkward_dir, tmp_path_factory):
    """Each job's workspace after replaying the edge-case data in three uneven batches, sorted only if the job requires it."""

    def run_replay(name: str) -> Workspace:
        replay, folder = REPLAYS[name], folders[name]
        for table in replay.inputs:
            rows = read_rows(awkward_dir, table)
            if replay.order:
                rows.sort(key=lambda row: row[replay.order])
            batch_boundaries = [0, len(rows) * 2 // 3, len(rows) - 4, len(rows)]
            write_batch_files(
                folder,
                table,
                *(rows[start:end] for start, end in pairwise(batch_boundaries)),
            )
        args = [
            read_stream(spark, str(folder), table, files_per_batch=1)
            for table in replay.inputs
        ]
        if replay.needs_data_dir:
            args.append(awkward_dir)
        run_stream_with_restarts(
            replay.start, *args, str(folder / "out"), stops=replay.stops
        )
        return Workspace(spark, str(folder / "out"))

    folders = {name: tmp_path_factory.mktemp(name) for name in REPLAYS}
    with settings(spark, STRESS_CONF):
        return run_concurrently(run_replay, REPLAYS)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.mark.parametrize("name", REPLAYS)
def test_replay_matches_batch_result(replayed, awkward_dir, name):
    expected = run_sql_definition(name, awkward_dir)
    stored_df = REPLAYS[name].result(replayed[name].result()).stored()
    if name == "stream_news_ingest":
        assert stored_df.where("entry_id IS NULL").count() == len(
            read_rows(awkward_dir, "news_history")
        )
        stored_df = stored_df.where("entry_id IS NOT NULL")
    assert_same_rows(stored_df.select(expected.column_names), expected)


def test_news_ingest_counts_each_batch_once(replayed, awkward_dir):
    statuses = replayed["stream_news_ingest"].result().statuses("news_stream")
    counters = run_sql_definition("news_run_counters", awkward_dir).to_pandas()
    assert [status["batch"] for status in statuses] == [0, 1, 2]
    assert sum(status["items_seen"] for status in statuses) == counters.seen.sum()
    assert sum(status["items_kept"] for status in statuses) == counters.kept.sum()


def test_live_predictions_write_history_status_and_quarantine(replayed, awkward_dir):
    workspace = replayed["stream_live_predictions"].result()
    assert_same_rows(
        workspace.market_history.read(),
        run_sql_definition("market_snapshot_ingest", awkward_dir),
    )
    assert [status["batch"] for status in workspace.statuses("predict_stream")] == [
        0,
        1,
        2,
    ]
    quarantined_ids = collect_column(workspace.bad_payloads.read(), "landed_id")
    assert len(quarantined_ids) == len(set(quarantined_ids)) > 0


def test_late_tick_updates_features_across_gap_and_rewrites_only_affected_partitions(
    spark, tmp_path, workspace
):
    hours = [*range(0, 72), *range(480, 600)]
    write_batch_files(
        tmp_path,
        "market_ticks",
        [make_tick(n, "A", hour, 10.0 + n % 7) for n, hour in enumerate(hours)],
    )
    ticks = read_stream(spark, str(tmp_path), "market_ticks")
    features = market.feature_table(workspace)
    run_stream_with_restarts(
        market.start_rolling_features, ticks, str(workspace.folder)
    )
    initial_folders = set(features.folders())

    write_batch_files(tmp_path, "market_ticks", [make_tick(999, "A", 70.5, 99.0)])
    run_stream_with_restarts(
        market.start_rolling_features, ticks, str(workspace.folder)
    )

    assert_same_rows(
        features.read(), run_sql_definition("hourly_feature_history", str(tmp_path))
    )
    rewritten_partitions = {
        folder.rpartition("=")[2]
        for folder in set(features.folders()) - initial_folders
    }
    assert rewritten_partitions == {str(at(70).date()), str(at(480).date())}


def test_prediction_is_evaluated_when_price_arrives_weeks_later(
    spark, tmp_path, workspace
):
    write_batch_files(
        tmp_path,
        "prediction_log",
        [{"seq": 1, "crypto": "A", "ts_utc": at(0), "yhat": 0.25, "model_name": "m"}],
    )
    write_batch_files(tmp_path, "market_ticks", [make_tick(1, "A", 0, 8.0)])
    streams = [
        read_stream(spark, str(tmp_path), name)
        for name in ("prediction_log", "market_ticks")
    ]

    def ingest_and_get_metrics(*ticks: dict) -> tuple:
        write_batch_files(tmp_path, "market_ticks", list(ticks))
        run_stream_with_restarts(
            outcomes.start_prediction_outcomes, *streams, str(workspace.folder)
        )
        [row] = records(outcomes.record_table(workspace).read())
        return row["evaluated"], row["unevaluated"], row["hits"], row["mae"]

    assert ingest_and_get_metrics() == (0, 1, 0, None)
    assert ingest_and_get_metrics(make_tick(2, "A", 500, 12.0)) == (1, 0, 1, 0.25)
    assert ingest_and_get_metrics(make_tick(3, "A", 200, 4.0)) == (1, 0, 0, 0.75)


def test_refetch_without_price_retracts_prediction(spark, tmp_path, workspace):
    bundle = {
        "bundle_id": 1,
        "features": ["price_usd"],
        "coefficients": [0.5],
        "intercept": 0.0,
    }
    data_dir = write_tables(
        tmp_path, assets=[{"crypto": "A", "coin_id": "a"}], model_bundles=[bundle]
    )

    def ingest_and_get_predictions(fetch_id: int, body: str, status: int = 200) -> list:
        response = {
            "fetched_at_utc": at(0.5),
            "source": "s",
            "cryptos": ["A"],
            "http_status": status,
            "body": body,
        }
        write_batch_files(
            tmp_path, "price_snapshots", [response | {"fetch_id": fetch_id}]
        )
        snapshots = read_stream(spark, data_dir, "price_snapshots")
        run_stream_with_restarts(
            predictions.start_live_predictions,
            snapshots,
            data_dir,
            str(workspace.folder),
        )
        return collect_column(workspace.live_predictions.read(), "yhat")

    assert ingest_and_get_predictions(1, '{"a": {"usd": 4}}') == [2.0]
    assert ingest_and_get_predictions(2, "{}", status=429) == [2.0]
    assert ingest_and_get_predictions(3, "{}") == []


def test_closed_hours_are_written_once_and_never_updated(spark, tmp_path, workspace):
    batches = (
        [make_tick(1, "A", 0.5, 1.0), make_tick(2, "A", 3, 2.0)],
        [make_tick(3, "A", 3.5, 3.0)],
        [make_tick(4, "A", 0.9, 9.0)],
    )
    write_batch_files(tmp_path, "market_ticks", *batches, [make_tick(5, "A", 6, 5.0)])
    ticks = read_stream(spark, str(tmp_path), "market_ticks", files_per_batch=1)
    run_stream_with_restarts(
        market.start_closed_hours, ticks, str(workspace.folder), stops=["closed_hours"]
    )
    assert collect_column(
        market.closed_hour_table(workspace).read(), "price_usd", "ts_utc"
    ) == [1.0, 3.0]
