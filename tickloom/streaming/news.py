"""Streaming ingestion of news feed entries, and sliding-window sentiment per tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.labels import sentiment_index
from tickloom.functions.times import add_hours, floor_hour
from tickloom.operators.frames import union_all
from tickloom.operators.skew import filter_by_keys
from tickloom.plans.news.entries import (
    MAX_ITEMS_PER_POLL,
    POLL_KEY,
    clean_entries,
    limit_entries_per_poll,
    filter_new_items,
)
from tickloom.plans.news.history import NewsHistory
from tickloom.plans.news.ingest import NewsEnricher
from tickloom.plans.news.tallies import aggregate_sentiment, normalize_news
from tickloom.schemas import DOUBLE, LONG, NEWS_ITEM_SCHEMA, TEXT, TIME, build_schema
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import computed_once, create_scratch_folder
from tickloom.sources.workspace import Workspace
from tickloom.streaming.runner import read_stream, start_foreach_batch

WINDOW_HOURS = 24

_POLL_PROGRESS_SCHEMA = build_schema(run_ts=TIME, source=TEXT, offered=LONG)
_SUMS_SCHEMA = build_schema(scored=LONG, total=DOUBLE, positive=LONG, negative=LONG)
_WINDOW_SCHEMA = build_schema(
    crypto=TEXT,
    window_start=TIME,
    news_count=LONG,
    positive=LONG,
    negative=LONG,
    sentiment_index=DOUBLE,
)
_WINDOW_KEY = ["crypto", "window_start"]


def window_table(workspace: Workspace) -> Table:
    """Return the table of sentiment per tag over 24-hour windows that slide by one hour."""
    return workspace.history(
        "sentiment_windows", _WINDOW_SCHEMA, split_by="window_start", order=_WINDOW_KEY
    )


def read_streamed_news(workspace: Workspace) -> DataFrame:
    """Read the news history items that were ingested from streamed feed entries."""
    return (
        workspace.news_history.stored()
        .dropna(subset="entry_id")
        .select("entry_id", *NEWS_ITEM_SCHEMA.names)
    )


def start_news_ingest(
    entries: DataFrame,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    item_limit: int = MAX_ITEMS_PER_POLL,
    scorer: str = "lexicon",
    by_patterns: bool = False,
) -> StreamingQuery:
    """Start a stream that tags, scores and appends new entries. Batches must arrive in ``entry_id`` order.

    Rules, lexicon and the existing ``news_history`` are loaded from ``data_dir``. Entries are deduplicated against
    an index of stored links that never expires, and a running count per poll enforces the item limit across batches.
    ``scorer`` and ``by_patterns`` are the same as for the batch ingest, which can be run alternately with this stream.
    """
    spark = entries.sparkSession
    enricher = NewsEnricher(spark, data_dir, scorer, by_patterns)
    workspace = Workspace(spark, output_dir)
    history = NewsHistory(workspace, data_dir)
    progress_table = workspace.table(
        "state/poll_progress", _POLL_PROGRESS_SCHEMA, split_by="run_ts"
    )

    def append_new_items(batch_df: DataFrame, mark: CommitMarker) -> None:
        previous_counts = progress_table.read(progress_table.parts_of(batch_df))
        candidates_df = limit_entries_per_poll(batch_df, item_limit).join(
            previous_counts, list(POLL_KEY), "left"
        )
        candidates_df = clean_entries(
            candidates_df.filter(col("item_no") + zeroifnull("offered") <= item_limit)
        )
        with (
            computed_once(candidates_df) as (candidates_df, candidate_count),
            computed_once(
                filter_new_items(
                    candidates_df, history.links_among(candidates_df), ["entry_id"]
                )
            ) as (new_df, new_count),
            computed_once(enricher.describe(new_df, ["entry_id"])) as (enriched_df, _),
        ):
            counts = {"items_seen": candidate_count, "items_kept": new_count}
            workspace.record_status(
                "news_stream",
                mark=mark,
                **counts,
                sentiment_enabled=enricher.can_score(),
            )
            history.append(enriched_df, ["entry_id"], mark)

    def merge_poll_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*POLL_KEY)
            .agg(F.sum("offered").alias("offered"))
        )

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        if not history.table.has_seen(mark):
            append_new_items(batch_df, mark)
        progress_table.upsert(
            batch_df.select(*POLL_KEY, lit(1).alias("offered")),
            merge_poll_counts,
            mark=mark,
        )

    return start_foreach_batch(entries, process_batch, output_dir, "news_ingest", every)


def start_sentiment_windows(
    news: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains 24-hour sliding-window sentiment per tag, including incomplete windows.

    Late items are never dropped. Each item is added to a persisted aggregate for its tag and hour, and the
    windows containing that hour are recomputed from those aggregates. No state is kept on the executors.
    """
    workspace = Workspace(news.sparkSession, output_dir)
    output_table = window_table(workspace)
    hourly_table = workspace.history(
        "state/sentiment_hours", build_schema(_SUMS_SCHEMA, crypto=TEXT, ts_utc=TIME)
    )
    sum_exprs = [F.sum(name).alias(name) for name in _SUMS_SCHEMA.names]

    def merge_hourly_sums(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            union_all(existing_df, incoming_df)
            .groupBy("crypto", "ts_utc")
            .agg(*sum_exprs)
        )

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        hourly_sums = batch_df.groupBy(
            "crypto", floor_hour("ts_utc").alias("ts_utc")
        ).agg(aggregate_sentiment().alias("tally"))
        with computed_once(hourly_sums.select("crypto", "ts_utc", "tally.*")) as (
            incoming_df,
            _,
        ):
            hourly_table.upsert(incoming_df, merge_hourly_sums, mark=mark)
            boundary_hours = array(
                *(
                    add_hours("ts_utc", offset)
                    for offset in (1 - WINDOW_HOURS, 0, WINDOW_HOURS - 1)
                )
            )
            nearby_df = hourly_table.read(
                hourly_table.parts_of(
                    incoming_df.withColumn("ts_utc", explode(boundary_hours))
                )
            )
            nearby_df = filter_by_keys(
                nearby_df, incoming_df.select("crypto").distinct(), "crypto"
            )
            affected_keys = (
                _explode_sliding_windows(incoming_df).select(*_WINDOW_KEY).distinct()
            )
            window_sums = (
                _explode_sliding_windows(nearby_df)
                .groupBy(*_WINDOW_KEY)
                .agg(*sum_exprs)
                .join(affected_keys, _WINDOW_KEY, "left_semi")
            )
            sentiment_expr = sentiment_index(col("total") / col("scored"))
            updated_df = window_sums.withColumns(
                {"news_count": col("scored"), "sentiment_index": sentiment_expr}
            )
            partitions = output_table.parts_of(_explode_sliding_windows(incoming_df))
            unaffected_df = output_table.read(partitions).join(
                affected_keys, _WINDOW_KEY, "left_anti"
            )
            output_table.replace(union_all(unaffected_df, updated_df), partitions, mark)

    scored_news = (
        normalize_news(news)
        .dropna(subset=["ts_utc", "sentiment"])
        .filter(col("crypto") != "")
    )
    return start_foreach_batch(
        scored_news, process_batch, output_dir, "sentiment_windows", every
    )


def _explode_sliding_windows(hourly_df: DataFrame) -> DataFrame:
    """Explode each hourly row into one row per sliding window that contains it, identified by ``window_start``."""
    hours_back = explode(sequence(lit(0), lit(WINDOW_HOURS - 1)))
    return hourly_df.withColumn("back", hours_back).withColumn(
        "window_start", add_hours("ts_utc", -col("back"))
    )


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed entries and return the items appended to the news history."""
    output_dir = create_scratch_folder(spark)
    start_news_ingest(
        read_stream(spark, data_dir, "feed_entries"), data_dir, output_dir
    ).awaitTermination()
    return read_streamed_news(Workspace(spark, output_dir))


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scored items and return the 24-hour sliding-window sentiment for each news tag."""
    output_dir = create_scratch_folder(spark)
    start_sentiment_windows(
        read_stream(spark, data_dir, "news_history"), output_dir
    ).awaitTermination()
    return window_table(Workspace(spark, output_dir)).read()
