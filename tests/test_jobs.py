"""Tests for job outputs, missing-input handling, and recovery after an interrupted run."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.stops import run_with_injected_failures
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    collect_column,
    read_rows,
    records,
    make_tick,
    write_tables,
)
from tickloom.plans.features.serving import build_features
from tickloom.plans.market.backfill import (
    backfill_history,
    hourly_history_table,
    repair_gaps,
)
from tickloom.plans.market.export import export_history
from tickloom.plans.market.ingest import ingest_snapshots
from tickloom.plans.market.quality import validate_ticks
from tickloom.plans.models.input_check import check_feature_table
from tickloom.plans.models.predictions import (
    compact_predictions,
    predict,
    rescore_history,
    rescored_predictions_table,
)
from tickloom.plans.models.scoring import find_inapplicable_bundles
from tickloom.plans.models.training import NotEnoughExamples, train_model
from tickloom.plans.news.ingest import ingest_feeds
from tickloom.plans.workflows.live import bootstrap, cold_start_bootstrap, run_cycle
from tickloom.schemas import (
    FEATURE_ROW_SCHEMA,
    MARKET_ROW_SCHEMA,
    NEWS_ITEM_SCHEMA,
    PREDICTION_SCHEMA,
)
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace

PRICE_MODEL = {
    "bundle_id": 1,
    "features": ["price_usd"],
    "coefficients": [0.5],
    "intercept": 0.0,
}


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def workspace(spark, out) -> Workspace:
    return Workspace(spark, out)


def make_response(fetch_id: int, hours: float, price: float, status: int = 200) -> dict:
    body = json.dumps({"a": {"usd": price}})
    return {
        "fetch_id": fetch_id,
        "fetched_at_utc": at(hours),
        "cryptos": ["A"],
        "http_status": status,
        "body": body,
    }


def feed(poll_id: int, *links: str) -> dict:
    items = "".join(
        f"<item><title>very gain</title><link>{link}</link></item>" for link in links
    )
    return {
        "poll_id": poll_id,
        "run_ts": at(poll_id),
        "source": "Daily",
        "body": f"<rss><channel>{items}</channel></rss>",
    }


def test_cycle_recovers_from_failures_around_commits(
    spark, awkward_dir, out, workspace
):
    tables = ["market_history", "features_latest", "predictions_history"]
    run_with_injected_failures(
        lambda: run_cycle(spark, awkward_dir, out), out, tables, version=1
    )

    expected = run_sql_definition("hourly_live_cycle", awkward_dir).select(
        PREDICTION_SCHEMA.names
    )
    assert_same_rows(workspace.predictions_latest.read(), expected)
    assert_same_rows(
        workspace.market_history.read(),
        run_sql_definition("market_snapshot_ingest", awkward_dir),
    )
    logged_rows = (
        run_sql_definition("prediction_history_compact", awkward_dir)
        .select(PREDICTION_SCHEMA.names)
        .to_pylist()
    )
    expected_history = {
        tuple(v for name, v in row.items() if name != "yhat"): row
        for row in logged_rows + expected.to_pylist()
    }
    assert_same_rows(
        workspace.predictions_history.read(), list(expected_history.values())
    )

    [ingest_status], [predict_status] = workspace.statuses(
        "market", last=1
    ), workspace.statuses("predict", last=1)
    assert (
        ingest_status["market_history_rows"] == workspace.market_history.read().count()
    )
    assert (
        predict_status["ok"],
        predict_status["model_name"],
        predict_status["target"],
    ) == (True, "current", "return_1h_ahead")
    assert predict_status["predictions_latest_rows"] == len(expected)
    assert predict_status["predictions_history_rows"] == len(expected_history)


def test_ingest_upserts_into_existing_history(spark, tmp_path, out, workspace):
    assets = [{"crypto": "A", "coin_id": "a"}]
    first_dir = write_tables(
        tmp_path / "first",
        assets=assets,
        price_snapshots=[make_response(1, 0.1, 1), make_response(2, 30.1, 2)],
    )
    second_dir = write_tables(
        tmp_path / "second",
        assets=assets,
        price_snapshots=[
            make_response(3, 30.9, 3),
            make_response(4, 31, 4, status=429),
        ],
    )
    for input_dir in (first_dir, second_dir, second_dir):
        status = ingest_snapshots(spark, input_dir, out)
    assert workspace.market_history.read().columns == MARKET_ROW_SCHEMA.names
    assert collect_column(workspace.market_history.read(), "price_usd", "ts_utc") == [
        1.0,
        3.0,
    ]
    assert collect_column(workspace.market_latest.read(), "price_usd") == [3.0]
    [bad_payload] = records(workspace.bad_payloads.read())
    assert (
        bad_payload["landed_id"],
        bad_payload["reason"],
        bad_payload["http_status"],
    ) == (4, "rate_limited", 429)
    assert (status["market_latest_rows"], status["market_history_rows"]) == (1, 2)


def test_backfill_overwrites_history_and_latest_tables(
    spark, awkward_dir, out, workspace
):
    workspace.market_history.replace(load(spark, awkward_dir, "market_ticks"))
    status = backfill_history(spark, awkward_dir, out)
    expected = run_sql_definition("market_history_backfill", awkward_dir)
    latest_by_asset = {
        row["crypto"]: row for row in expected.sort_by("ts_utc").to_pylist()
    }
    assert_same_rows(workspace.market_history.read(), expected)
    assert_same_rows(workspace.market_latest.read(), list(latest_by_asset.values()))
    counts = [
        status[f"{name}_rows"]
        for name in ("market_history", "market_latest", "bad_payloads")
    ]
    assert counts == [len(expected), len(latest_by_asset), 8]


def test_gap_repair_is_idempotent(spark, awkward_dir, out, workspace):
    expected = run_sql_definition("backfill_gap_repair", awkward_dir)
    for _ in range(2):
        assert_same_rows(repair_gaps(spark, awkward_dir, out), expected)
    assert hourly_history_table(workspace).read().count() == len(expected)


def test_bootstrap_resumes_after_failure(spark, awkward_dir, out, workspace):
    run_with_injected_failures(
        lambda: bootstrap(spark, awkward_dir, out),
        out,
        ["market_latest", "features_latest"],
        version=1,
    )
    assert len(workspace.bundles.names()) == 1
    expected = cold_start_bootstrap(spark, awkward_dir).select(
        "crypto", "ts_utc", "yhat"
    )
    for table in (workspace.predictions_latest, workspace.predictions_history):
        assert_same_rows(table.read().select("crypto", "ts_utc", "yhat"), expected)
    assert (
        run_cycle(spark, awkward_dir, out)["model_name"] == "hourly_ridge_coldstart_v1"
    )


@pytest.mark.parametrize("recent_hours", [0, 600])
def test_initial_lookback_does_not_affect_features(
    spark, awkward_dir, out, workspace, recent_hours
):
    build_features(spark, awkward_dir, out, recent_hours)
    assert_same_rows(
        workspace.features_latest.read(),
        run_sql_definition("live_features_build", awkward_dir),
    )


def test_builds_features_from_latest_table_only_with_missing_columns(
    spark, tmp_path, out, workspace
):
    write_tables(tmp_path, market_latest=[make_tick(1, "A", 1.5, 2.0)])
    path = tmp_path / "market_latest.parquet"
    pq.write_table(pq.read_table(path, columns=["crypto", "price_usd", "ts_utc"]), path)
    build_features(spark, str(tmp_path), out)
    expected = dict.fromkeys(FEATURE_ROW_SCHEMA.names) | {
        "crypto": "A",
        "ts_utc": at(1),
        "price_usd": 2.0,
    }
    assert records(workspace.features_latest.read()) == [expected]


def test_predict_without_scorable_rows_fails_and_preserves_tables(
    spark, tmp_path, out, workspace
):
    valid_dir = write_tables(
        tmp_path / "good",
        market_ticks=[make_tick(1, "A", 0, 4.0)],
        model_bundles=[PRICE_MODEL],
    )
    null_price_dir = write_tables(
        tmp_path / "spoiled",
        market_ticks=[make_tick(1, "A", 0, 4.0), make_tick(2, "A", 1, None)],
    )
    for data_dir in (valid_dir, null_price_dir):
        build_features(spark, data_dir, out)
        predict(spark, data_dir, valid_dir, out)
    assert workspace.features_latest.read().columns == FEATURE_ROW_SCHEMA.names
    assert [status["ok"] for status in workspace.statuses("predict")] == [True, False]
    assert collect_column(workspace.predictions_latest.read(), "yhat") == [2.0]
    assert collect_column(workspace.predictions_history.read(), "yhat") == [2.0]


def test_predict_with_inapplicable_model_fails_and_preserves_tables(
    spark, tmp_path, out, workspace
):
    valid_dir = write_tables(
        tmp_path / "good",
        market_ticks=[make_tick(1, "A", 0, 4.0)],
        model_bundles=[PRICE_MODEL],
    )
    invalid_model_dir = write_tables(
        tmp_path / "broken", model_bundles=[PRICE_MODEL | {"coefficients": []}]
    )
    build_features(spark, valid_dir, out)
    assert [
        predict(spark, valid_dir, model_dir, out)["ok"]
        for model_dir in (valid_dir, invalid_model_dir)
    ] == [True, False]
    assert collect_column(workspace.predictions_latest.read(), "yhat") == [2.0]


def test_rescoring_overwrites_only_same_model_predictions(
    spark, tmp_path, out, workspace
):
    for name, weight in [("old", 1.0), ("../new*", 2.0), ("../new*", 3.0)]:
        bundle = PRICE_MODEL | {"model_name": name, "coefficients": [weight]}
        data_dir = write_tables(
            tmp_path / str(weight),
            market_ticks=[make_tick(1, "A", 0, 1.0)],
            model_bundles=[bundle],
        )
        rescore_history(spark, data_dir, data_dir, out)
    assert [
        collect_column(rescored_predictions_table(workspace, name).read(), "yhat")
        for name in ("old", "../new*")
    ] == [[1], [3]]


def test_training_saves_a_complete_bundle(spark, awkward_dir, out):
    fit = train_model(spark, awkward_dir, out)
    [bundle] = records(load(spark, out, "model_bundles"))
    assert (bundle["model_name"], bundle["target"]) == (
        "hourly_ridge_coldstart_v1",
        "return_1h_ahead",
    )
    assert (bundle["features"], bundle["coefficients"]) == (
        fit.model.inputs,
        fit.model.weights,
    )
    assert bundle["scaler"] == {"means": fit.model.means, "scales": fit.model.scales}
    assert bundle["test_metrics"] == fit.metrics and bundle["saved_at"] is not None

    test_rows = records(
        fit.examples.where("split = 'test'").withColumn("yhat", fit.model.predict())
    )
    errors = [abs(row["yhat"] - row["return_1h_ahead"]) for row in test_rows]
    assert (fit.metrics["n_test"], fit.metrics["mae"]) == (
        len(errors),
        pytest.approx(sum(errors) / len(errors)),
    )


def test_training_raises_on_missing_or_insufficient_data(
    spark, tmp_path, out, workspace
):
    with pytest.raises(FileNotFoundError, match="market_ticks is missing"):
        train_model(spark, str(tmp_path), out)
    short_history_dir = write_tables(
        tmp_path / "short",
        market_ticks=[make_tick(n, "A", n, 1.0 + n) for n in range(66)],
    )
    with pytest.raises(NotEnoughExamples, match="gives 59"):
        train_model(spark, short_history_dir, out)
    assert not workspace.bundles.names()


def test_input_check_validates_feature_files(spark, tmp_path):
    model_dir = write_tables(
        tmp_path / "models",
        model_bundles=[PRICE_MODEL | {"features": ["price_usd", "tone"]}],
    )
    (tmp_path / "features.csv").write_text("crypto,price_usd,ma_3\nA,1,1\n")
    report = check_feature_table(spark, model_dir, str(tmp_path / "features.csv"))
    assert (report["ok"], report["missing"], report["extra"]) == (
        False,
        ["tone"],
        ["crypto", "ma_3"],
    )
    assert (report["missing_columns"], report["extra_columns"]) == (1, 2)

    spark.sql("SELECT 1 AS price_usd, 2 AS tone").write.parquet(str(tmp_path / "plain"))
    assert check_feature_table(spark, model_dir, str(tmp_path / "plain"))["ok"]
    with pytest.raises(FileNotFoundError, match="build the features first"):
        check_feature_table(spark, model_dir, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="model_bundles is missing"):
        check_feature_table(spark, str(tmp_path), str(tmp_path / "plain"))


def test_inapplicable_bundles_are_reported(spark, awkward_dir):
    inapplicable_df = find_inapplicable_bundles(
        load(spark, awkward_dir, "model_bundles")
    )
    assert collect_column(inapplicable_df, "bundle_id", "bundle_id") == [2, 3, 6]


def test_validation_writes_usable_and_quarantined_rows(
    spark, awkward_dir, out, workspace
):
    counts = (
        validate_ticks(spark, awkward_dir, out)
        .toArrow()
        .to_pandas()
        .groupby("verdict")
        .row_count.sum()
    )
    assert workspace.read("usable_ticks").count() == counts["usable"]
    quarantine_counts = (
        workspace.read("quarantine/ticks").toArrow().to_pandas().verdict.value_counts()
    )
    assert (
        quarantine_counts.to_dict()
        == counts[["no_time", "no_asset", "no_price"]].to_dict()
    )


def test_exported_and_compacted_files_are_sorted(spark, awkward_dir, out):
    files = list(Path(export_history(spark, awkward_dir, out)["folder"]).glob("*.csv"))
    assert files
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == MARKET_ROW_SCHEMA.names
        assert rows == sorted(rows, key=lambda row: (row[1], row[0]))
    for file in compact_predictions(spark, awkward_dir, out).inputFiles():
        keys = pq.read_table(file, columns=["crypto", "ts_utc"])
        assert keys == keys.sort_by(
            [("crypto", "ascending"), ("ts_utc", "ascending")],
            null_placement="at_start",
        )


@pytest.fixture
def feeds_dir(tmp_path, awkward_dir):
    lookups = {
        name: read_rows(awkward_dir, name)
        for name in ("tag_rules", "sentiment_lexicon")
    }
    return lambda *feeds: write_tables(
        tmp_path / f"feeds-{len(feeds)}", feed_documents=list(feeds), **lookups
    )


def test_news_ingest_deduplicates_across_retries_and_runs(
    spark, feeds_dir, out, workspace
):
    first_dir = feeds_dir(feed(1, "a", "", "a", "b"))
    run_with_injected_failures(
        lambda: ingest_feeds(spark, first_dir, out),
        out,
        ["news_latest", "news_history"],
        version=1,
    )
    assert collect_column(workspace.news_history.read(), "link", "link") == [
        "",
        "a",
        "b",
    ]

    status = ingest_feeds(
        spark, feeds_dir(feed(1, "a", "", "a", "b"), feed(2, "b", "c", "")), out
    )
    assert workspace.news_history.read().columns == NEWS_ITEM_SCHEMA.names
    assert collect_column(workspace.news_history.read(), "link", "link") == [
        "",
        "",
        "a",
        "b",
        "c",
    ]
    assert collect_column(workspace.news_latest.read(), "link", "item_no") == ["c", ""]
    assert (status["items_seen"], status["items_kept"]) == (3, 2) and status[
        "elapsed_sec"
    ] > 0


def test_news_ingest_parameters(spark, feeds_dir, out, workspace):
    ingest_feeds(
        spark,
        feeds_dir(feed(1, "a", "a", "b")),
        out,
        item_limit=2,
        skip_known_links=False,
        scorer="rules",
    )
    boosted_score = 1.9 + 0.293
    actual = [
        (row["link"], row["sentiment"]) for row in records(workspace.news_latest.read())
    ]
    assert (
        actual == [("a", round(boosted_score / (boosted_score**2 + 15) ** 0.5, 4))] * 2
    )
