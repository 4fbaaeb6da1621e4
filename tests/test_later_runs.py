"""Tests for jobs and streams that reuse the output directory of earlier batch or streaming runs. All payloads are synthetic."""

from __future__ import annotations

import json
from unittest import mock

import pytest

from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    collect_column,
    read_rows,
    records,
    settings,
    make_tick,
    write_tables,
)
from tests.test_jobs import PRICE_MODEL, feed, make_response
from tests.test_streaming import run_stream_with_restarts, write_batch_files
from tickloom.plans.evaluation.track_record import track_record_report
from tickloom.plans.market.backfill import backfill_history
from tickloom.plans.market.ingest import ingest_snapshots
from tickloom.plans.models.training import NotEnoughExamples
from tickloom.plans.news.browsing import news_front_page
from tickloom.plans.news.ingest import ingest_feeds
from tickloom.plans.workflows.live import bootstrap
from tickloom.schemas import build_schema
from tickloom.session import DAY_BUCKETS_CONF
from tickloom.sources.published import Table
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace
from tickloom.streaming import late_ticks, market, news, outcomes, predictions
from tickloom.streaming.runner import read_stream

ASSETS = [{"crypto": "A", "coin_id": "a"}, {"crypto": "B", "coin_id": "b"}]


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def workspace(spark, out) -> Workspace:
    return Workspace(spark, out)


@pytest.fixture
def lookups(awkward_dir) -> dict:
    return {
        name: read_rows(awkward_dir, name)
        for name in ("tag_rules", "sentiment_lexicon")
    }


def make_response_for_b(fetch_id: int, hours: float, price: float) -> dict:
    return make_response(fetch_id, hours, price) | {
        "cryptos": ["B"],
        "body": json.dumps({"b": {"usd": price}}),
    }


def test_ingest_rewrites_only_partitions_with_new_responses(
    spark, tmp_path, out, workspace
):
    input_dir = write_tables(tmp_path / "in", assets=ASSETS, chart_payloads=[])

    def ingest_and_count_rewritten_partitions(*responses: dict) -> int:
        partitions_before = set(workspace.market_history.folders())
        write_batch_files(tmp_path / "in", "price_snapshots", list(responses))
        ingest_snapshots(spark, input_dir, out)
        return len(set(workspace.market_history.folders()) - partitions_before)

    assert (
        ingest_and_count_rewritten_partitions(
            *(make_response(10 + day, 24 * day, day) for day in range(4))
        )
        == 4
    )
    assert ingest_and_count_rewritten_partitions() == 0
    assert ingest_and_count_rewritten_partitions(make_response_for_b(5, 25, 9)) == 1
    assert collect_column(workspace.market_latest.read(), "price_usd", "crypto") == [
        3.0,
        9.0,
    ]
    backfill_history(spark, input_dir, out)
    assert ingest_and_count_rewritten_partitions() == 4


def test_batch_ingest_between_stream_runs_preserves_predictions(
    spark, tmp_path, out, workspace
):
    data_dir = write_tables(
        tmp_path / "streamed", assets=ASSETS, model_bundles=[PRICE_MODEL]
    )
    batch_dir = write_tables(
        tmp_path / "batch",
        assets=ASSETS,
        price_snapshots=[make_response_for_b(3, 1, 5)],
    )

    def stream_responses(*responses: dict) -> None:
        write_batch_files(tmp_path / "streamed", "price_snapshots", list(responses))
        run_stream_with_restarts(
            predictions.start_live_predictions,
            read_stream(spark, data_dir, "price_snapshots"),
            data_dir,
            out,
        )

    stream_responses(make_response(1, 0, 2), make_response(2, 1, 4))
    ingest_snapshots(spark, batch_dir, out)
    stream_responses(make_response(4, 2, 6))
    assert collect_column(workspace.live_predictions.read(), "yhat", "ts_utc") == [
        1.0,
        2.0,
        3.0,
    ]
    assert records(track_record_report(spark, out, as_text=True)) == [
        {
            "crypto": "A",
            "hit_rate_text": "100.0%",
            "mae_text": "0.750000",
            "evaluated_text": "2",
        }
    ]


def test_late_and_empty_polls(spark, tmp_path, out, workspace, lookups):
    input_dir = write_tables(tmp_path / "in", **lookups)

    def ingest_and_get_latest_links(*feeds: dict) -> list[str]:
        write_batch_files(tmp_path / "in", "feed_documents", list(feeds))
        ingest_feeds(spark, input_dir, out)
        return collect_column(workspace.news_latest.read(), "link", "item_no")

    assert ingest_and_get_latest_links(feed(5, "a", "")) == ["a", ""]
    assert ingest_and_get_latest_links(feed(4, "a", "late")) == ["late"]
    assert ingest_and_get_latest_links(feed(6), feed(7) | {"body": "<rss>"}) == []
    assert ingest_and_get_latest_links() == []
    assert collect_column(load(spark, out, "news_history"), "link", "seq") == [
        "a",
        "",
        "late",
    ]
    assert collect_column(workspace.bad_feeds.read(), "reason", "landed_id") == [
        "no_data",
        "bad_body",
    ]


@pytest.mark.parametrize("step, fresh", [(1, ["z", "a", "m"]), (-1, ["z", "m", "a"])])
def test_batch_and_streaming_news_share_deduplication_and_arrival_order(
    spark, tmp_path, out, lookups, step, fresh
):
    existing_rows = [
        {"seq": seq, "ts_utc": at(1), "link": link}
        for seq, link in [(9, "second"), (2, "first")]
    ]
    entries = [
        {"entry_id": n, "run_ts": at(1), "source": "Daily", "link": link}
        for n, link in enumerate(["z", "m", "first"])
    ]
    tables = {
        "news_history": existing_rows,
        "feed_documents": [feed(1, "z", "a", "second")],
        "feed_entries": entries,
    }
    input_dir = write_tables(tmp_path / "in", **tables, **lookups)
    batch_then_stream = [
        lambda: ingest_feeds(spark, input_dir, out),
        lambda: run_stream_with_restarts(
            news.start_news_ingest,
            read_stream(spark, input_dir, "feed_entries"),
            input_dir,
            out,
        ),
    ]
    for ingest in batch_then_stream[::step]:
        ingest()
    front_page_rows = records(news_front_page(spark, out))
    assert [row["link"] for row in front_page_rows] == ["first", "second", *fresh]
    assert (
        len({row["seq"] for row in front_page_rows})
        == load(spark, out, "news_history").count()
        == 5
    )


def test_bootstrap_succeeds_once_enough_chart_data_is_available(
    spark, tmp_path, out, awkward_dir
):
    charts = read_rows(awkward_dir, "chart_payloads")
    peg_charts = [chart for chart in charts if chart["coin_id"] == "peg"]
    insufficient_data_dir = write_tables(
        tmp_path / "in",
        chart_payloads=peg_charts,
        assets=read_rows(awkward_dir, "assets"),
    )
    with pytest.raises(NotEnoughExamples):
        bootstrap(spark, insufficient_data_dir, out)
    assert bootstrap(spark, awkward_dir, out)["ok"]


def test_future_tick_does_not_close_hours_for_other_assets(
    spark, tmp_path, out, workspace
):
    first_batch = [make_tick(1, "A", 0, 1.0), make_tick(2, "B", 500, 9.0)]
    second_batch = [make_tick(3, "A", 1, 2.0), make_tick(4, "B", 1, 8.0)]
    write_batch_files(
        tmp_path,
        "market_ticks",
        first_batch,
        [*second_batch, make_tick(5, "A", 4, 3.0)],
    )
    run_stream_with_restarts(
        market.start_closed_hours,
        read_stream(spark, str(tmp_path), "market_ticks", files_per_batch=1),
        out,
    )
    assert collect_column(
        market.closed_hour_table(workspace).read(), "price_usd", "ts_utc"
    ) == [1.0, 2.0]
    assert collect_column(market.rejected_tick_table(workspace).read(), "seq") == [4]


def test_out_of_order_ticks_are_recorded(spark, tmp_path, out, workspace):
    write_batch_files(
        tmp_path,
        "market_ticks",
        [make_tick(1, "A", 10, 1.0), make_tick(9, "A", 11, 1.0)],
        [make_tick(5, "A", 0, 1.0)],
    )
    run_stream_with_restarts(
        late_ticks.start_late_tick_audit,
        read_stream(spark, str(tmp_path), "market_ticks", files_per_batch=1),
        out,
    )
    [out_of_order_tick] = records(late_ticks.out_of_order_tick_table(workspace).read())
    assert (out_of_order_tick["seq"], out_of_order_tick["last_seq"]) == (5, 9)


def test_single_row_batch_rewrites_at_most_one_partition_per_table(
    spark, tmp_path, out, workspace
):
    history = [
        make_tick(100 * n + day, f"C{n}", 24 * day, 1.0 + day)
        for n in range(12)
        for day in range(3)
    ]
    write_batch_files(tmp_path, "market_ticks", history)
    write_batch_files(
        tmp_path,
        "prediction_log",
        [row | {"yhat": 0.1, "model_name": "m"} for row in history],
    )
    streams = [
        read_stream(spark, str(tmp_path), name)
        for name in ("prediction_log", "market_ticks")
    ]
    with settings(spark, {DAY_BUCKETS_CONF: "3"}):
        run_stream_with_restarts(outcomes.start_prediction_outcomes, *streams, out)
    table_names = (
        "state/outcome_prices",
        "state/outcome_days",
        "state/outcome_predictions",
        "model_record",
    )
    partitions_before = {
        name: set(workspace.table(name, build_schema()).folders())
        for name in table_names
    }

    write_batch_files(tmp_path, "market_ticks", [make_tick(9999, "C3", 1, 0.5)])
    run_stream_with_restarts(outcomes.start_prediction_outcomes, *streams, out)

    assert min(map(len, partitions_before.values())) > 5
    assert [
        len(
            set(workspace.table(name, build_schema()).folders())
            - partitions_before[name]
        )
        for name in table_names
    ] == [1, 1, 0, 1]
    assert_same_rows(
        outcomes.record_table(workspace).read(),
        run_sql_definition("stream_prediction_outcomes", str(tmp_path)),
    )


def test_micro_batch_prunes_partitions_outside_lookback(
    spark, tmp_path, out, workspace
):
    write_batch_files(
        tmp_path,
        "market_ticks",
        [make_tick(hour, "A", hour, 10.0 + hour % 7) for hour in range(24 * 30)],
    )
    ticks = read_stream(spark, str(tmp_path), "market_ticks")
    run_stream_with_restarts(market.start_rolling_features, ticks, out)
    write_batch_files(tmp_path, "market_ticks", [make_tick(9999, "A", 24 * 30, 5.0)])
    with mock.patch.object(
        Table, "_load", autospec=True, side_effect=Table._load
    ) as load_spy:
        run_stream_with_restarts(market.start_rolling_features, ticks, out)
    partition_dirs = [
        path
        for call in load_spy.call_args_list
        for path in call.args[0].folders(call.args[2])
    ]
    assert min(path.rpartition("=")[2] for path in partition_dirs) == str(
        at(24 * 28).date()
    )
    assert_same_rows(
        market.feature_table(workspace).read(),
        run_sql_definition("hourly_feature_history", str(tmp_path)),
    )


def test_all_status_records_are_returned(workspace):
    for number in range(120):
        workspace.record_status("stage", number=number)
    assert [status["number"] for status in workspace.statuses("stage")] == list(
        range(120)
    )
