"""Append to the published news history and look up its stored links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tickloom.operators.frames import create_empty_df, union_all
from tickloom.operators.skew import filter_by_keys
from tickloom.plans.news.entries import prefilter_history_by_links
from tickloom.schemas import INPUT_SCHEMAS, TEXT, build_schema
from tickloom.sources.key_summary import KeyBloomFilter
from tickloom.sources.published import CommitMarker
from tickloom.sources.scratch import computed_once
from tickloom.sources.tables import load_or_empty
from tickloom.sources.workspace import Workspace

_NEXT_SEQ_KEY = "next_seq"
_VERSION_KEY = "history_version"
_SEED_MARKER = CommitMarker("earlier_news", 0)


def distinct_links(news: DataFrame) -> DataFrame:
    """Return the distinct links, excluding null and empty ones, which don't identify a story."""
    return news.filter(col("link") != "").select("link").distinct()


def get_link_bloom_filter(workspace: Workspace) -> KeyBloomFilter:
    """Return the Bloom filter of all stored links."""
    return KeyBloomFilter(workspace, "state/news_link_summary", "link")


class NewsHistory:
    """The news history shared by batch and streaming ingestion.

    It is seeded once from the ``news_history`` in ``seed_dir``, on the first append. Links are stored in
    an index sorted within hash buckets, and a Bloom filter skips the lookup for links that are definitely new.
    """

    def __init__(self, workspace: Workspace, seed_dir: str) -> None:
        self.table = workspace.news_history
        self.links = workspace.keyed(
            "state/news_links", build_schema(link=TEXT), "link"
        )
        self.summary = get_link_bloom_filter(workspace)
        self._workspace = workspace
        self._earlier_dir = seed_dir

    def append(
        self,
        items: DataFrame,
        arrival: Sequence[str],
        marker: CommitMarker | None = None,
    ) -> None:
        """Append items, assigning ``seq`` values above all existing ones, ordered by the ``arrival`` columns."""
        first_seq = self.table.position(_NEXT_SEQ_KEY) or 0
        combined = union_all(
            self._earlier_news().withColumnRenamed("seq", "earlier_seq"), items
        )
        sequenced = combined.orderBy(*arrival, "earlier_seq").withColumn(
            "seq", monotonically_increasing_id() + first_seq
        )
        with computed_once(sequenced) as (sequenced, row_count):
            last_seq, seed_count = (
                sequenced.agg(F.max("seq"), count("earlier_seq")).first()
                if row_count
                else (first_seq - 1, 0)
            )
            self.table.append(
                sequenced,
                marker,
                CommitMarker(_NEXT_SEQ_KEY, last_seq + 1),
                *([_SEED_MARKER] if seed_count else []),
            )

    def take_over_earlier_news(self) -> None:
        """Import any seed news now, unless a previous append already stored it."""
        if not self._earlier_news().isEmpty():
            self.append(self.table.read(parts=()), arrival=())

    def links_among(self, items: DataFrame) -> DataFrame:
        """Return the stored links that ``items`` may duplicate, treating the seed news as stored.

        Only links that match the Bloom filter are looked up, and only their buckets of the index are read.
        """
        seed_news = self._earlier_news()
        if not self.table.exists():
            return prefilter_history_by_links(seed_news, items)
        self._catch_up()
        candidates = self.summary.suspects(distinct_links(items))
        with computed_once(candidates) as (candidates, _):
            matched_links = filter_by_keys(
                self.links.read(self.links.parts_of(candidates)),
                candidates,
                "link",
                spread_by="link",
            )
        return union_all(matched_links, seed_news.select("link"))

    def _earlier_news(self) -> DataFrame:
        spark = self.table.spark
        is_same_table = self.table.exists() and self._workspace.folder.is_same(
            self._earlier_dir
        )
        if is_same_table or self.table.has_seen(_SEED_MARKER):
            return create_empty_df(spark, INPUT_SCHEMAS["news_history"])
        return load_or_empty(spark, self._earlier_dir, "news_history")

    def _catch_up(self) -> None:
        """Index links appended since the last sync. The Bloom filter is updated first, so it never lags the index."""
        version_marker = CommitMarker(_VERSION_KEY, self.table.version())
        next_seq_marker = CommitMarker(
            _NEXT_SEQ_KEY, self.table.position(_NEXT_SEQ_KEY) or 0
        )
        appended = self.table.stored(
            self.table.parts(since=self.links.position(_VERSION_KEY) or 0)
        )
        is_new = col("seq").isNull() | (
            col("seq") >= (self.links.position(_NEXT_SEQ_KEY) or 0)
        )
        new_links = distinct_links(appended.filter(is_new))
        if self.summary.needs_rebuild():
            self.summary.rebuild(
                self.links.read().union(new_links).distinct(), version_marker
            )
        else:
            self.summary.extend(new_links, version_marker)
        self.links.append(new_links, version_marker, next_seq_marker)
