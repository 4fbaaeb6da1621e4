"""Ingest raw feed documents into the news history."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.functions.text import stable_id
from tickloom.plans.market.quarantine import bad_feeds, set_aside
from tickloom.plans.news.entries import MAX_ITEMS_PER_POLL, filter_new_items
from tickloom.plans.news.history import NewsHistory
from tickloom.plans.news.patterns import PatternIndex
from tickloom.plans.news.sentiment import entry_text, load_lexicon, get_scorer
from tickloom.plans.news.tagging import tag_items
from tickloom.schemas import NEWS_ITEM_SCHEMA
from tickloom.session import run_concurrently
from tickloom.sources.feed_dialects import any_feed_items
from tickloom.sources.feeds import feed_items
from tickloom.sources.ledger import IngestLedger
from tickloom.sources.scratch import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
)
from tickloom.sources.tables import find, load, load_texts
from tickloom.sources.workspace import Workspace, utc_now_iso

NO_SCORER = "none"

_FEED_ORDER = ("poll_id", "item_no")


class NewsEnricher:
    """Adds asset tags, IDs and sentiment scores to items using the rules and lexicon in ``data_dir``.

    Tags come from the keywords in ``tag_rules``, or from the regexes in ``tag_patterns`` if ``by_patterns`` is set.
    If the lexicon is missing or the scorer is ``none``, sentiment is null and can be backfilled later.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        scorer: str = "lexicon",
        by_patterns: bool = False,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._scorer = scorer
        self._score = None if scorer == NO_SCORER else get_scorer(scorer)
        self._patterns = (
            PatternIndex(load(spark, data_dir, "tag_patterns")) if by_patterns else None
        )

    def can_score(self) -> bool:
        """Return whether a scorer is configured and the lexicon currently exists."""
        return (
            self._score is not None
            and find(self._spark, self._data_dir, "sentiment_lexicon") is not None
        )

    def describe(self, items: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Enrich cleaned feed items, returning their ``identity`` columns and the seven news history columns."""
        tagged, scores = run_concurrently(
            self._spark,
            lambda: self._tagged(items, identity),
            lambda: self._scores(items, identity),
        )
        if scores is None:
            scored = tagged.withColumn("sentiment", lit(None).cast("double"))
        else:
            scored = tagged.join(scores, list(identity))
        enriched = scored.withColumns(
            {"ts_utc": col("run_ts"), "id": stable_id("link", "title")}
        )
        return enriched.select(*identity, *NEWS_ITEM_SCHEMA.names)

    def _tagged(self, items: DataFrame, identity: Sequence[str]) -> DataFrame:
        if self._patterns:
            return self._patterns.tag(items, identity)
        return tag_items(
            items, load(self._spark, self._data_dir, "tag_rules"), identity
        )

    def _scores(self, items: DataFrame, identity: Sequence[str]) -> DataFrame | None:
        if not self.can_score():
            return None
        lexicon = load_lexicon(self._spark, self._data_dir, self._scorer)
        return self._score(items.select(*identity, entry_text()), lexicon, identity)


def ingest_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    item_limit: int = MAX_ITEMS_PER_POLL,
    skip_known_links: bool = True,
    scorer: str = "lexicon",
    any_dialect: bool = False,
    by_patterns: bool = False,
) -> dict:
    """Ingest the first ``item_limit`` items of each new feed.

    Retained items overwrite the latest news table and are appended to the history, which is seeded from the
    input's ``news_history`` if it exists. With ``skip_known_links``, items are deduplicated by link against
    the history and earlier items. Polls may arrive out of order, and each is processed exactly once:
    retrying an interrupted run appends no duplicates, even for items without a link.

    Feeds must be well-formed RSS 2.0; ``any_dialect`` also accepts Atom, RSS 1.0 and malformed feeds.
    Feeds that yield no items are quarantined. ``by_patterns`` tags using ``tag_patterns`` instead of
    ``tag_rules``. ``scorer`` is ``lexicon``, ``modifiers``, ``rules`` or ``none``. With ``none``, or without a
    lexicon, sentiment is stored as null, and ``score_unscored_news`` can backfill it later.
    """
    start_time = time.monotonic()
    run_time = utc_now_iso()
    enricher = NewsEnricher(spark, input_dir, scorer, by_patterns)
    workspace = Workspace(spark, output_dir)
    history = NewsHistory(workspace, input_dir)
    raw_feeds = load_texts(spark, input_dir, "feed_documents")
    seen_count = kept_count = 0
    if batch := IngestLedger(workspace, "feed_polls", history.table).claim(
        raw_feeds, "poll_id", "run_ts"
    ):
        feeds, commit_marker = batch
        parse_feeds = any_feed_items if any_dialect else feed_items
        items, seen_count = materialize_with_count(
            parse_feeds(feeds).filter(col("item_no") <= item_limit)
        )
        empty_feeds = feeds.join(
            items.filter("item_no = 1").select("poll_id"), "poll_id", "left_anti"
        )

        def publish_latest() -> int:
            new_items = (
                materialize(
                    filter_new_items(items, history.links_among(items), _FEED_ORDER)
                )
                if skip_known_links
                else items
            )
            return workspace.news_latest.replace(
                enricher.describe(new_items, _FEED_ORDER), tally={}
            )["rows"]

        kept_count, _ = run_concurrently(
            spark,
            publish_latest,
            lambda: set_aside(workspace.bad_feeds, bad_feeds(empty_feeds, any_dialect)),
        )
        history.append(workspace.news_latest.read(), _FEED_ORDER, commit_marker)
    return workspace.record_status(
        "news",
        ok=None,
        ts_utc=run_time,
        items_seen=seen_count,
        items_kept=kept_count,
        sentiment_enabled=enricher.can_score(),
        elapsed_sec=round(time.monotonic() - start_time, 2),
        **workspace.row_counts("news_latest"),
    )


def feed_document_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw feeds to one row per item; ``within_limit`` flags those within the per-poll ingest limit."""
    items = feed_items(load_texts(spark, data_dir, "feed_documents"))
    return items.withColumn("within_limit", col("item_no") <= MAX_ITEMS_PER_POLL)


def news_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feeds and return the retained items after cleaning, tagging and scoring."""
    output_dir = create_scratch_folder(spark)
    ingest_feeds(spark, data_dir, output_dir)
    return Workspace(spark, output_dir).news_latest.read()
