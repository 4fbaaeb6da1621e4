"""Test report parameters, display formatting and supported input folder layouts."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    collect_column,
    records,
    make_tick,
    write_tables,
)
from tickloom.plans.evaluation.track_record import track_record_report
from tickloom.plans.installations.records import installation_track_records
from tickloom.plans.installations.status import system_report
from tickloom.plans.market.quality import asset_coverage
from tickloom.plans.market.recent import market_kpi_snapshot
from tickloom.plans.news.browsing import opinionated_news_search
from tickloom.plans.reports.overview import (
    format_cards,
    overview_display_cards,
    overview_report,
)
from tickloom.sources.scratch import materialize


def format_value(value, template: str, factor: int = 1) -> str:
    return (
        "—"
        if value is None
        else template.format(value * factor if factor != 1 else value)
    )


def test_format_cards_matches_python_formatting(spark, data_dir):
    report_df = materialize(overview_report(spark, data_dir))
    expected = [
        {
            "crypto": row["crypto"],
            "price_text": format_value(row["latest_price"], "${:,.2f}"),
            "latest_text": format_value(row["latest_ts"], "{:%Y-%m-%d %H:%M} UTC"),
            "return_text": format_value(row["last_return"], "{:.3f}%", 100),
            "yhat_text": format_value(row["yhat"], "{:.3f}%", 100),
            "prediction_text": format_value(
                row["prediction_ts"], "{:%Y-%m-%d %H:%M} UTC"
            ),
            "ma_6_text": format_value(row["ma_6"], "{:,.2f}"),
            "vol_6_text": format_value(row["vol_6"], "{:,.6f}"),
            "score_text": format_value(row["sentiment_score"], "{:,.3f}"),
            "index_text": format_value(row["sentiment_index"], "{:.0f}/100"),
        }
        for row in records(report_df)
    ]
    assert_same_rows(format_cards(report_df), expected)


def test_overview_with_only_price_data(spark, tmp_path):
    [card] = records(
        overview_display_cards(
            spark,
            write_tables(tmp_path, market_ticks=[make_tick(1, " a", 1.5, 1204.5)]),
        )
    )
    populated_fields = {
        "crypto": "A",
        "price_text": "$1,204.50",
        "latest_text": "2025-03-08 01:30 UTC",
    }
    assert card == dict.fromkeys(card, "—") | populated_fields


def test_window_length_is_configurable_and_validated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, market_ticks=[make_tick(n, "A", n, 1.0) for n in range(400)]
    )
    assert [
        collect_column(market_kpi_snapshot(spark, data_dir, hours), "window_rows")
        for hours in (24, 336)
    ] == [[25], [337]]
    for hours in (23, 337):
        with pytest.raises(ValueError, match="24 to 336"):
            overview_report(spark, data_dir, hours)


def test_track_record_falls_back_to_latest_predictions_without_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        market_ticks=[make_tick(1, "A", 0, 2.0), make_tick(2, "A", 1, 3.0)],
        predictions_latest=[{"seq": 1, "crypto": "A", "ts_utc": at(0), "yhat": 0.25}],
    )
    expected = {
        "crypto": "A",
        "points_in_window": 1,
        "evaluated": 1,
        "hit_rate": 1.0,
        "mae": 0.25,
    }
    assert records(track_record_report(spark, data_dir)) == [expected]


def test_coverage_falls_back_to_configured_assets(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        market_ticks=[make_tick(1, " all", 0, 1.0)],
        assets=[{"crypto": "A"}, {"crypto": "B"}],
    )
    assert collect_column(asset_coverage(spark, data_dir), "crypto", "crypto") == [
        "A",
        "B",
    ]
    assert_same_rows(
        asset_coverage(spark, data_dir), run_sql_definition("asset_coverage", data_dir)
    )


def test_search_parameters(spark, tmp_path):
    articles = [
        ("Rate CUT", "Daily", 0.5),
        ("Rate cut 2", "Daily", 0.0),
        (None, None, None),
        ("café", "Cutler", -0.5),
    ]
    rows = [
        {
            "seq": seq,
            "link": str(seq),
            "title": title,
            "source": source,
            "sentiment": sentiment,
        }
        for seq, (title, source, sentiment) in enumerate(articles)
    ]
    data_dir = write_tables(tmp_path, news_history=rows)

    def search_news(pattern: str, non_zero_only: bool) -> list[int]:
        return collect_column(
            opinionated_news_search(spark, data_dir, pattern, non_zero_only),
            "seq",
            "seq",
        )

    assert search_news(" Cut ", True) == [0, 3]
    assert search_news(r"cut \S", False) == [1]
    assert search_news("CAFÉ", False) == [3]
    assert search_news("  ", False) == [0, 1, 2, 3]


def test_reports_read_csv_folders(spark, tmp_path):
    for installation, later_price in [("east", 3), ("west", 1)]:
        folder = tmp_path / installation
        folder.mkdir()
        (folder / "market_history.csv").write_text(
            "ts_utc;crypto;price_usd\n2025-03-08T00:00:00Z;a;2\n"
            f"2025-03-08T01:00:00Z;A;9\n2025-03-08T01:00:00Z;A;{later_price}\n"
        )
        (folder / "predictions_latest.csv").write_text(
            "ts_utc,crypto,prediction\n2025-03-08 00:00:00+00:00,A,0.25\n"
        )
    (tmp_path / "east/news_latest.csv").write_text(
        "published,headline,sentiment\n2025-03-08 00:30:00,Up,0.5\n"
    )
    (tmp_path / "east/status.json").write_text('{"ts_utc": "2025-03-08T01:00:00Z"}')

    [east] = records(overview_report(spark, str(tmp_path / "east")))
    assert (east["latest_price"], east["direction"], east["bucket"]) == (
        3.0,
        "UP",
        "Positive",
    )
    assert collect_column(
        track_record_report(spark, str(tmp_path / "west")), "mae"
    ) == [0.75]

    track_records = records(installation_track_records(spark, str(tmp_path)), "folder")
    assert [
        (row["folder"][-4:], row["crypto"], row["hit_rate"], row["mae"])
        for row in track_records
    ] == [
        ("east", "A", 1.0, 0.25),
        ("west", "A", 0.0, 0.75),
    ]
    summaries = records(system_report(spark, str(tmp_path)), "folder")
    assert [(row["updated_at"], row["market_history_rows"]) for row in summaries] == [
        ("2025-03-08T01:00:00Z", 3),
        (None, 3),
    ]
