"""Tests for backfilling sentiment on news stored without a score. The news items are synthetic."""

from __future__ import annotations

import math
import re

from tests.stops import run_with_injected_failures
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    read_rows,
    records,
    write_tables,
)
from tests.test_jobs import feed
from tickloom.plans.news.ingest import ingest_feeds
from tickloom.plans.news.revision import score_unscored_news
from tickloom.schemas import NEWS_ITEM_SCHEMA
from tickloom.sources.workspace import Workspace

LEXICON = [{"word": "gain", "valence": 1.0}]


def test_backfilled_history_matches_reference(answer, data_dir):
    valences = {
        row["word"]: row["valence"] for row in read_rows(data_dir, "sentiment_lexicon")
    }

    def make_expected_row(origin: str, origin_id: int, item: dict) -> dict:
        needs_scoring = item["sentiment"] is None or not math.isfinite(
            item["sentiment"]
        )
        total = sum(
            valences.get(word, 0)
            for word in re.findall("[a-z]+", (item["title"] or "").lower())
        )
        scored = (
            item | {"sentiment": round(total / math.sqrt(total * total + 15), 4)}
            if needs_scoring
            else item
        )
        row_key = {
            "origin": origin,
            "origin_id": origin_id,
            "item_no": item.get("item_no", 0),
        }
        return (
            row_key
            | {name: scored[name] for name in NEWS_ITEM_SCHEMA.names}
            | {"scored_later": needs_scoring}
        )

    stored_rows = [
        make_expected_row("stored", item["seq"], item)
        for item in read_rows(data_dir, "news_history")
    ]
    feed_rows = [
        make_expected_row("feed", item["poll_id"], item | {"sentiment": None})
        for item in records(answer("news_feed_ingest"))
    ]
    assert_same_rows(answer("news_deferred_scoring"), stored_rows + feed_rows)


def test_ingest_succeeds_without_lexicon_and_backfill_is_retryable(spark, tmp_path):
    history = [
        {"seq": 1, "ts_utc": at(-48), "title": "gain", "sentiment": 0.0},
        {"seq": 2, "sentiment": math.nan},
    ]
    input_dir = write_tables(
        tmp_path / "in",
        feed_documents=[feed(1, "a")],
        news_history=history,
        tag_rules=[],
    )
    output_dir = str(tmp_path)
    workspace = Workspace(spark, str(tmp_path))
    assert ingest_feeds(spark, input_dir, output_dir)["sentiment_enabled"] is False
    assert collect_column(workspace.news_latest.read(), "sentiment") == [None]
    original_dirs = set(workspace.news_history.folders())

    write_tables(tmp_path / "in", sentiment_lexicon=LEXICON)
    run_with_injected_failures(
        lambda: score_unscored_news(spark, input_dir, output_dir),
        output_dir,
        ["news_latest", "news_history"],
        version=2,
    )
    assert collect_column(workspace.news_history.stored(), "sentiment", "seq") == [
        0.0,
        0.0,
        0.25,
    ]
    assert collect_column(workspace.news_latest.read(), "sentiment") == [0.25]
    assert len(original_dirs & set(workspace.news_history.folders())) == 1


def test_scores_external_history_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        news_history=[{"seq": 5, "title": "Gain"}],
        sentiment_lexicon=LEXICON,
    )
    assert [
        score_unscored_news(spark, input_dir, str(tmp_path))["items_scored"]
        for _ in range(2)
    ] == [1, 0]
    assert collect_column(
        Workspace(spark, str(tmp_path)).news_history.read(), "sentiment"
    ) == [0.25]
