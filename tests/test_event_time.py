"""Tests for event-time streams: stale-price alerts against a sequential reference, and watermarked price bars."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from time import sleep

from tests.support import at, records, make_tick
from tests.test_streaming import run_stream_with_restarts, write_batch_files
from tickloom.sources.workspace import Workspace
from tickloom.streaming import bars, stale_prices
from tickloom.streaming.runner import read_stream

HOUR = timedelta(hours=1)


def make_fetched_tick(seq: int, crypto: str, hours: float, price: float = 1.0) -> dict:
    return make_tick(seq, crypto, hours, price, fetched_at_utc=at(1000))


def replay_ticks(ticks: list[dict]) -> tuple[list[tuple], dict[int, str]]:
    """Replay ticks sequentially and return the expected alerts and each tick's outcome."""
    max_event_time, prices, outcomes = None, defaultdict(dict), {}
    for row in ticks:
        asset, event_time = (row["crypto"] or "").strip().upper(), row["ts_utc"]
        if asset in ("", "ALL") or row["price_usd"] is None:
            outcomes[row["seq"]] = "ignored"
        elif event_time > row["fetched_at_utc"]:
            outcomes[row["seq"]] = "future_dated"
        elif max_event_time and event_time < max_event_time - 2 * HOUR:
            outcomes[row["seq"]] = "late"
        else:
            outcomes[row["seq"]], max_event_time, prices[asset][event_time] = (
                "accepted",
                max(max_event_time or event_time, event_time),
                row["price_usd"],
            )
    alerts = [
        (asset, last_ts, series[last_ts], resumed_ts)
        for asset, series in prices.items()
        for last_ts, resumed_ts in pairwise([*sorted(series), None])
        if last_ts < max_event_time - 5 * HOUR
        and (resumed_ts is None or resumed_ts > last_ts + 3 * HOUR)
    ]
    return sorted(alerts), outcomes


def test_alerts_match_reference_across_batch_boundaries_and_restarts(
    spark, tmp_path, strained
):
    rng, ticks = random.Random(3), []
    for seq in range(400):
        asset = rng.choice(
            [*"AAAAABCDEFG", " a", "ALL", None, *(["GONE"] if seq < 100 else [])]
        )
        hours = (
            seq // 5
            - rng.choice([0, 0, 0, 0.5, 1, 2, 3, -2000])
            + rng.choice([0] * 9 + [1 / 3.6e9])
        )
        ticks += [
            make_fetched_tick(seq, asset, hours, rng.choice([float(seq)] * 9 + [None]))
        ] * rng.choice([1, 1, 2])
    duplicate_index = next(
        index for index in range(200, len(ticks)) if ticks[index] is ticks[index - 1]
    )
    batch_bounds = [
        0,
        duplicate_index,
        duplicate_index + 9,
        duplicate_index + 20,
        len(ticks),
    ]
    write_batch_files(
        tmp_path,
        "market_ticks",
        *(ticks[start:stop] for start, stop in pairwise(batch_bounds)),
        [make_fetched_tick(-1, "A", 80)],
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    stream = read_stream(spark, str(tmp_path), "market_ticks", 1)
    run_stream_with_restarts(
        stale_prices.start_stale_price_alerts,
        stream,
        str(workspace.folder),
        stops=["stale_price_alerts"],
    )

    expected_alerts, outcomes = replay_ticks(ticks)
    assert (
        sorted(
            tuple(row.values()) for row in records(stale_prices.read_alerts(workspace))
        )
        == expected_alerts
    )
    expected_rejections = {
        seq: outcome
        for seq, outcome in outcomes.items()
        if outcome in ("late", "future_dated")
    } | {-1: "out_of_order"}
    rejected_rows = records(
        stale_prices.unmonitored_tick_table(workspace).read(), "seq"
    )
    assert [(row["seq"], row["reason"]) for row in rejected_rows] == sorted(
        expected_rejections.items()
    )
    counts = Counter(outcomes.values())
    statuses = workspace.statuses("stale_prices")
    totals = [
        sum(status[f"ticks_{name}"] for status in statuses)
        for name in ("seen", "ignored", "refused", "accepted")
    ]
    assert totals == [
        401,
        counts["ignored"],
        len(expected_rejections),
        counts["accepted"],
    ]
    assert (
        len(expected_alerts) > 30 and workspace.read("state/watched_hours").count() < 30
    )


def test_tick_within_allowed_lateness_moves_resume_time_earlier(spark, tmp_path):
    first_batch = [
        make_fetched_tick(1, "A", 0),
        make_fetched_tick(2, "B", 4),
        make_fetched_tick(3, "A", 9),
    ]
    write_batch_files(
        tmp_path,
        "market_ticks",
        first_batch,
        [make_fetched_tick(4, "A", 7), make_fetched_tick(5, "B", 7)],
    )
    stream = read_stream(spark, str(tmp_path), "market_ticks", files_per_batch=1)
    run_stream_with_restarts(
        stale_prices.start_stale_price_alerts, stream, str(tmp_path)
    )
    [alert] = records(stale_prices.read_alerts(Workspace(spark, str(tmp_path))))
    assert (alert["crypto"], alert["last_ts"], alert["resumed_ts"]) == (
        "A",
        at(0),
        at(7),
    )


def test_bars_keep_state_bounded_across_restarts_and_record_dropped_ticks(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path / "out"))
    history = [make_fetched_tick(n, "A", n / 2, n) for n in range(200)]
    write_batch_files(
        tmp_path,
        "market_ticks",
        [*history, history[0], make_fetched_tick(200, "B", 5000)],
    )
    stream = read_stream(spark, str(tmp_path), "market_ticks", files_per_batch=1)
    run_stream_with_restarts(
        bars.start_price_bars, stream, str(workspace.folder), stops=["price_bars"]
    )
    late_ticks = [make_fetched_tick(201, "A", 3), make_fetched_tick(202, "B", 97.5)]
    write_batch_files(
        tmp_path,
        "market_ticks",
        [
            *late_ticks,
            history[-1],
            make_fetched_tick(203, "A", 97.75, 0.5),
            make_fetched_tick(204, "A", 103),
        ],
    )
    run_stream_with_restarts(bars.start_price_bars, stream, str(workspace.folder))

    expected = [
        ("A", at(hour), 2 * hour, 2 * hour + 1, 2 * hour, 2 * hour + 1, 2)
        for hour in range(100)
    ]
    expected[97] = ("A", at(97), 194, 195, 0.5, 0.5, 3)
    assert [
        tuple(row.values())
        for row in records(bars.bar_table(workspace).read(), "ts_utc")
    ] == expected
    rejected_rows = records(bars.rejected_bar_tick_table(workspace).read(), "seq")
    assert [(row["seq"], row["reason"]) for row in rejected_rows] == [
        (200, "future_dated"),
        (201, "late"),
        (202, "late"),
    ]
    for _ in range(100):
        if len(reports := workspace.statuses("price_bars_progress")) == 4:
            break
        sleep(0.1)
    assert [(report["ok"], report["ticks_dropped"]) for report in reports] == [
        (True, n) for n in (0, 0, 2, 0)
    ]
    assert [report["state_rows"] for report in reports[1::2]] == [7, 2]
