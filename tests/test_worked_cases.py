"""Edge-case tests for the queries, with hand-computed expected results."""

from __future__ import annotations

from statistics import mean, pstdev, stdev

import pytest

from tests.support import at, records, make_tick, write_tables
from tickloom.catalog import QUERIES

MICROSECOND_IN_HOURS = 1 / 3.6e9


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        result = QUERIES[name](spark, write_tables(tmp_path, **tables)).select(
            *columns.split()
        )
        return [tuple(row.values()) for row in records(result, *result.columns)]

    return run_query


def make_price_ticks(*hour_price_pairs: tuple[float, float]) -> list[dict]:
    return [
        make_tick(seq, "A", hours, price)
        for seq, (hours, price) in enumerate(hour_price_pairs)
    ]


def make_prediction_log(*hour_yhat_pairs: tuple[float, float]) -> list[dict]:
    series_key = {"crypto": "A", "model_name": "m"}
    return [
        series_key | {"seq": seq, "ts_utc": at(hours), "yhat": yhat}
        for seq, (hours, yhat) in enumerate(hour_yhat_pairs)
    ]


def make_story(
    seq: int,
    tag: str,
    sentiment: float | None,
    hours: float | None = 0,
    link: str | None = None,
) -> dict:
    timestamp = None if hours is None else at(hours)
    return {
        "seq": seq,
        "crypto": tag,
        "sentiment": sentiment,
        "ts_utc": timestamp,
        "link": link or f"link {seq}",
    }


def make_bundle(bundle_id: int, saved_hours: float, weights: int = 1) -> dict:
    model = {
        "features": ["price_usd"],
        "coefficients": [float(bundle_id)] * weights,
        "intercept": 0.0,
    }
    return model | {"bundle_id": bundle_id, "saved_at": at(saved_hours)}


def test_kpi_window_includes_exactly_72_hours(run):
    ticks = make_price_ticks((1 - MICROSECOND_IN_HOURS, 9.0), (1, 2.0), (73, 3.0))
    assert run(
        "market_kpi_snapshot", "window_rows last_return", market_ticks=ticks
    ) == [(2, 0.5)]


def test_volatility_skips_the_undefined_return_after_a_zero_price(run):
    ticks = make_price_ticks(*enumerate([1.0, 2.0, 0.0, 4.0, 2.0, 4.0, 8.0, 4.0]))
    expected = stdev([1, -1, -0.5, 1, 1, -0.5])
    assert run("market_kpi_snapshot", "recent_vol", market_ticks=ticks) == [
        (pytest.approx(expected),)
    ]
    assert run("market_kpi_snapshot", "recent_vol", market_ticks=ticks[:-1]) == [
        (None,)
    ]


def test_rolling_track_record_lookback_is_exactly_72_hours(run):
    ticks = make_price_ticks((0, 1.0), (72, 2.0), (73, 1.0), (74, 2.0))
    log = make_prediction_log((0, 0.5), (72, 0.5), (73, 1.0))
    actual = run(
        "rolling_track_record",
        "ts_utc evaluated hit_rate mae",
        market_ticks=ticks,
        prediction_log=log,
    )
    assert actual == [
        (at(0), 1, 1.0, 0.5),
        (at(72), 2, 0.5, 0.75),
        (at(73), 2, 0.5, 0.5),
    ]


def test_backtest_computes_gains_turnover_and_drawdown(run):
    ticks = make_price_ticks(*enumerate([8.0, 4.0, 8.0, 4.0, 6.0, 3.0, 6.0]))
    log = make_prediction_log(*enumerate([0.1, 0.1, -0.1, -0.1, 0.1, 0.0, 0.1]))
    columns = "periods total_gain long_gain turnover max_drawdown"
    assert run(
        "signal_strategy_backtest", columns, market_ticks=ticks, prediction_log=log
    ) == [(6, 0.0, 1.0, 6, 1.0)]


def test_signal_strength_requires_six_returns(run):
    # Returns alternating between 1 and -0.5 have a standard deviation of 0.82 over six values and 0.80 over seven.
    ticks = make_price_ticks(*enumerate([1.0, 2.0] * 5))
    log = make_prediction_log((5, -0.9), (6, 0.7), (7, 0.3), (8, 0.0))
    actual = run(
        "signal_strength_hit_rates",
        "direction strength hit_rate",
        market_ticks=ticks,
        prediction_log=log,
    )
    assert actual == [
        ("DOWN", "Low", 1.0),
        ("FLAT", "Low", 0.0),
        ("UP", "High", 1.0),
        ("UP", "Medium", 0.0),
    ]


def test_point_in_time_scoring_uses_the_active_bundle_for_each_hour(run):
    bundles = [
        make_bundle(3, 1),
        make_bundle(2, 1),
        make_bundle(1, 2 + MICROSECOND_IN_HOURS),
        make_bundle(9, 3.5, weights=2),
        make_bundle(5, 5),
    ]
    ticks = make_price_ticks(*enumerate([1.0] * 6))
    actual = run(
        "point_in_time_scoring",
        "ts_utc yhat",
        market_ticks=ticks,
        model_bundles=bundles,
    )
    assert actual == [(at(1), 3.0), (at(2), 3.0), (at(3), 1.0), (at(5), 5.0)]


def test_scoring_scales_to_many_bundles(run):
    bundles = [make_bundle(n, n / 1000) for n in range(25_000)]
    tables = {
        "market_ticks": make_price_ticks((1, 1.0), (30, 2.0)),
        "model_bundles": bundles,
    }
    assert run("point_in_time_scoring", "bundle_id", **tables) == [(1000,), (24_999,)]
    assert run("all_bundles_scoring", "bundle_id yhat", **tables) == [
        (n, 2.0 * n) for n in range(25_000)
    ]


def test_histogram_bin_edges(run):
    news = [
        make_story(n, "A", value)
        for n, value in enumerate([0.2, 0.1999, -1.5, -0.9, 1.0, None])
    ]
    news.append(make_story(9, "ALL", 0.2))
    non_empty_bins = [
        row
        for row in run("sentiment_histogram", "bin_no items", news_history=news)
        if row[1]
    ]
    assert non_empty_bins == [(0, 1), (1, 1), (11, 1), (12, 2), (19, 1)]


def test_news_report_keeps_the_first_item_per_link_and_sorts_null_timestamps_last(run):
    news = [
        make_story(1, "a ", 0, None),
        make_story(2, "ALL", 0, 1, "x"),
        make_story(3, "A", 0, 9, "x"),
        make_story(4, "A", 0, 1),
    ]
    actual = run(
        "news_report",
        "crypto list_no seq",
        news_history=[*news, make_story(5, "B", 0, 2)],
    )
    assert actual == [("A", 1, 2), ("A", 2, 4), ("A", 3, 1), ("B", 1, 5), ("B", 2, 2)]


def test_latest_batch_counts_general_news_for_every_asset(run):
    news = [
        make_story(1, "A", -1.0, 0),
        make_story(2, "A", 0.3, 1),
        make_story(3, "ALL", 0.1, 1),
        make_story(4, "A", None, 1),
    ]
    ticks = [make_tick(1, "A", 0, 1.0), make_tick(2, "B", 0, 1.0)]
    actual = run(
        "latest_batch_sentiment",
        "crypto news_count bucket pos_pct",
        news_history=news,
        market_ticks=ticks,
    )
    assert actual == [("A", 2, "Positive", 50.0), ("B", 1, "Slightly positive", 0.0)]


def test_null_status_key_takes_precedence_over_fallback_keys(run):
    bodies = [
        '{"ok": null, "success": true, "last_run_utc": null, "ts_utc": "t"}',
        '{"success": false, "ts_utc": "t"}',
    ]
    files = [
        {"folder": str(n), "file_name": "status.json", "body": body}
        for n, body in enumerate(bodies)
    ]
    actual = run("status_badges", "folder badge last_run", live_files=files)
    assert actual == [("0", "UPDATED", None), ("1", "FAILED", "t")]


def test_price_reaction_uses_the_nearest_prices_regardless_of_time_gap(run):
    news = [
        make_story(1, "a", 0.5, 1),
        make_story(2, "A", 0.5, -1),
        make_story(3, "ALL", 0.5, 1),
        make_story(4, "A", 0.5, 500),
    ]
    ticks = make_price_ticks((0, 2.0), (2, 3.0), (500, 1.0))
    actual = run(
        "news_price_reaction",
        "seq reaction_1h reaction_24h",
        news_history=news,
        market_ticks=ticks,
    )
    assert actual == [(1, 0.5, -0.5), (2, None, None), (4, None, None)]


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_long_window_features_are_null_until_the_24th_and_25th_rows(run):
    prices = [1e9 + hour * hour for hour in range(26)]
    returns = [current / previous - 1 for previous, current in zip(prices, prices[1:])]
    actual = run(
        "hourly_feature_history",
        "price_usd ma_24 vol_24",
        market_ticks=make_price_ticks(*enumerate(prices)),
    )
    assert [row[1] for row in actual[22:]] == [
        None,
        *(mean(prices[start : start + 24]) for start in range(3)),
    ]
    assert [row[2] for row in actual[23:]] == [
        None,
        *approx_rows(stdev(returns[:24]), stdev(returns[1:])),
    ]


def test_evaluation_with_one_hit_one_miss_and_one_pending_prediction(run):
    tables = {
        "market_ticks": make_price_ticks((0, 1.0), (1, 2.0), (2, 1.0)),
        "prediction_log": make_prediction_log((0, 0.5), (1, 1), (2, 1)),
    }
    leaderboard = run(
        "model_leaderboard",
        "predictions evaluated mae rmse bias r2 hit_rate zero_mae",
        **tables,
    )
    assert leaderboard == approx_rows(
        (3, 2, 1.0, 1.25**0.5, 0.5, 1 - 2.5 / 1.125, 0.5, 0.75)
    )
    assert run("recent_evaluated_predictions", "list_no ts_utc error") == [
        (1, at(1), 1.5),
        (2, at(0), -0.5),
    ]
    assert run("track_record_series", "ts_utc actual_1h_ahead error") == [
        (at(0), 1.0, -0.5),
        (at(1), -0.5, 1.5),
    ]


def test_history_gap_is_reported_and_causes_stale_features(run):
    tables = {
        "market_ticks": make_price_ticks((0.5, 2.0), (4, 3.0)),
        "prediction_log": make_prediction_log((-1, 1), (0.25, 1), (3.9, 1)),
    }
    gaps = run(
        "history_gap_report", "gap_start gap_end missing_hours return_across", **tables
    )
    assert gaps == [(at(1), at(3), 3, 0.5)]
    as_of_features = run(
        "features_as_of_predictions", "target_ts feature_ts hours_stale price_usd"
    )
    assert as_of_features == [(at(0.25), at(0), 0, 2.0), (at(3.9), at(0), 3, 2.0)]


def test_second_tick_in_an_hour_causes_train_serve_skew(run):
    ticks = make_price_ticks(
        *((hour, 1.0) for hour in range(6)), (6, 2.0), (6.5, 1.0), (7, 1.0)
    )
    skew = run(
        "train_serve_skew",
        "compared differing train_vol serve_vol train_abs_return",
        market_ticks=ticks,
    )
    assert skew == approx_rows((1, 1, stdev([0, 0, 0, 0, 1, -0.5]), 0, 0.5))
    stats = run(
        "feature_scaler_stats", "feature examples mean_value std_value scale_value"
    )
    expected = [
        ("ma_3", 2, 4 / 3, 0, 1),
        ("ma_6", 2, 7 / 6, 0, 1),
        ("price_usd", 2, 1.5, 0.5, 0.5),
    ]
    assert stats[:4] == approx_rows(*expected, ("return_1h", 2, 0.25, 0.75, 0.75))


def test_missing_hour_extends_the_daily_change_window(run):
    ticks = make_price_ticks(
        *((hour, 100.0) for hour in range(24)), (24, 110.0), (26, 120.0)
    )
    columns = "compared stretched mean_abs_diff max_abs_diff mean_abs_diff_unstretched"
    actual = run(
        "reported_change_reconciliation",
        columns,
        market_ticks=[row | {"pct_change_24h": 12} for row in ticks],
    )
    assert actual == approx_rows((2, 1, 5, 8, 2))


def test_drift_uses_the_saved_scaler(run):
    model = make_bundle(1, 0, 2) | {
        "features": ["price_usd", "ma_6"],
        "scaler": {"means": [2, 0], "scales": [2, 1]},
    }
    tables = {
        "market_ticks": make_price_ticks((0, 0.0), (1, 8.0), (2, 10.0)),
        "model_bundles": [model],
    }
    actual = run(
        "feature_drift_report",
        "input_no feature_rows missing mean_z std_z beyond_3_share",
        **tables,
    )
    assert actual == approx_rows(
        (1, 3, 0, 2, pstdev([-1, 3, 4]), 1 / 3), (2, 3, 3, None, None, None)
    )


def test_unscored_items_count_in_search_summary_but_not_in_sentiment_summary(run):
    stories = [
        make_story(1, "a ", 0.5),
        make_story(2, "ALL", 0.1),
        make_story(3, "A", None),
        make_story(4, "A", -0.3, link="link 1"),
    ]
    tables = {
        "news_history": [row | {"title": "Hacked"} for row in stories],
        "market_ticks": make_price_ticks((0, 1.0)),
    }
    metrics = "sentiment_score sentiment_index pos_pct neu_pct neg_pct"
    assert run(
        "news_search_summary", f"items_shown {metrics}", **tables
    ) == approx_rows((3, 0.3, 65, 100 / 3, 100 / 3, 0))
    assert run("asset_sentiment_summary", f"bucket {metrics}") == approx_rows(
        ("Slightly positive", 0.1, 55, *[100 / 3] * 3)
    )


def test_signal_queries_when_sentiment_predicts_the_next_hour_return(run):
    stories = [
        make_story(1, "A", 0.5, 0),
        make_story(2, "A", -0.25, 1),
        make_story(3, "ALL", 0.25, 2),
    ]
    tables = {
        "news_history": stories,
        "market_ticks": make_price_ticks(*enumerate([4.0, 8.0, 4.0, 6.0, 6.0])),
    }
    unified = run(
        "unified_feature_set",
        "ts_utc news_count_1h sentiment_1h news_count_24h sentiment_24h",
        **tables,
    )
    assert [row[1:] for row in unified[1:4]] == approx_rows(
        (1, -0.25, 2, 0.125), (1, 0.25, 3, 1 / 6), (0, None, 3, 1 / 6)
    )
    lags = run("sentiment_lead_lag_correlation", "lag_hours pairs correlation")
    assert lags[5:8] == approx_rows((-1, 1, None), (0, 2, None), (1, 3, 1))
    buckets = run(
        "sentiment_bucket_returns", "bucket asset_hours mean_next_return up_share"
    )
    assert buckets == [
        ("Negative", 1, -0.5, 0),
        ("No news", 1, 0, 0),
        ("Positive", 2, 0.75, 1),
    ]
    skill = run(
        "outlet_sentiment_skill",
        "items mean_sentiment calls hit_rate mean_signed_reaction",
    )
    assert skill == [(2, 0.125, 2, 1, 0.75)]
