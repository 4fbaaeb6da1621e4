"""Clean and deduplicate feed entries. A poll is identified by ``run_ts`` and ``source``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    when,
)

from tickloom.functions.text import build_sentiment_text, squeeze, stable_id
from tickloom.functions.times import utc_date
from tickloom.operators.frames import union_all
from tickloom.operators.ranking import first_per_key, top_per_key
from tickloom.operators.skew import LookupTable, fits_broadcast
from tickloom.sources.tables import load, load_or_empty, load_texts

POLL_KEY = ("run_ts", "source")
MAX_ITEMS_PER_POLL = 50

# 2^14 registers: a standard error of 0.8%, in a sketch of 16 kB at most.
_SKETCH_BITS = 14


def clean_entries(entries: DataFrame) -> DataFrame:
    """Normalise whitespace in title, link and summary, preserving case, markup and query strings."""
    return entries.withColumns(
        {name: squeeze(name) for name in ("title", "link", "summary")}
    )


def limit_entries_per_poll(
    entries: DataFrame, limit: int = MAX_ITEMS_PER_POLL
) -> DataFrame:
    """Keep the first ``limit`` entries per poll, numbered in ``item_no``. Dropped entries don't mark a link as seen."""
    return top_per_key(entries, POLL_KEY, ["entry_id"], limit, "item_no")


def prefilter_history_by_links(history: DataFrame, items: DataFrame) -> DataFrame:
    """Filter the history to the batch's links if they can be broadcast, to avoid shuffling the full history."""
    links = items.select("link").distinct()
    return (
        history.join(broadcast(links), "link", "left_semi")
        if fits_broadcast(links)
        else history
    )


def filter_new_items(
    items: DataFrame, history: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate items by link against ``history`` and earlier items. Items without a link are always kept.

    ``arrival_cols`` names the columns that identify and order the items. Each item without a link gets
    its own deduplication key, which avoids skew on a single key.
    """
    link_key = concat(lit("link:"), "link")
    dedup_key = when(col("link") != "", link_key).otherwise(
        concat_ws(":", lit("item"), *arrival_cols)
    )
    deduplicated = first_per_key(
        items.withColumn("story", dedup_key), ["story"], arrival_cols
    )
    return deduplicated.join(
        history.select(link_key.alias("story")).distinct(), "story", "left_anti"
    ).drop("story")


def compute_poll_counts(
    entries: DataFrame, history: DataFrame, limit: int = MAX_ITEMS_PER_POLL
) -> DataFrame:
    """Count entries per poll: offered, seen within the limit, skipped as already stored or duplicate, and kept."""
    seen_entries = limit_entries_per_poll(
        entries.select(*POLL_KEY, "entry_id", squeeze("link").alias("link")), limit
    )
    stored_links = LookupTable(
        history.filter(col("link") != "")
        .select("link", lit(True).alias("stored"))
        .distinct(),
        ["link"],
    )
    seen_entries = stored_links.attach(seen_entries, spread_by=["entry_id"], how="left")
    new_links = first_per_key(
        seen_entries.filter(col("stored").isNull() & (col("link") != "")),
        ["link"],
        ["entry_id"],
    )
    events = union_all(
        entries.select(*POLL_KEY, lit(True).alias("offered")),
        seen_entries.select(
            *POLL_KEY,
            lit(True).alias("seen"),
            "stored",
            (col("link") == "").alias("without_link"),
        ),
        new_links.select(*POLL_KEY, lit(True).alias("new_link")),
    )
    kept_count = count_if("new_link") + count_if("without_link")
    return events.groupBy(*POLL_KEY).agg(
        count_if("offered").alias("offered"),
        count_if("seen").alias("seen"),
        count_if("stored").alias("skipped_stored"),
        (count_if("seen") - count_if("stored") - kept_count).alias("skipped_repeated"),
        kept_count.alias("kept"),
        count_if("without_link").alias("kept_without_link"),
    )


def news_entry_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed entry with normalised text, its sentiment scoring input and its stable ID."""
    return clean_entries(load_texts(spark, data_dir, "feed_entries")).select(
        "entry_id",
        "title",
        "link",
        "summary",
        build_sentiment_text("title", "summary").alias("scoring_text"),
        stable_id("link", "title").alias("id"),
    )


def news_unseen_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed entries within their poll's limit whose link was neither stored nor seen earlier."""
    entries = load(spark, data_dir, "feed_entries").select(
        "entry_id", *POLL_KEY, squeeze("link").alias("link")
    )
    new_entries = filter_new_items(
        limit_entries_per_poll(entries),
        load_or_empty(spark, data_dir, "news_history"),
        ["entry_id"],
    )
    return new_entries.select("entry_id", *POLL_KEY, "item_no", "link")


def news_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries offered, seen, skipped and kept for each news run and source."""
    return compute_poll_counts(
        load(spark, data_dir, "feed_entries"),
        load_or_empty(spark, data_dir, "news_history"),
    )


def distinct_links_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct links per source, showing how many polled entries are duplicates.

    Each source and day is aggregated into one HyperLogLog sketch, and sketches are merged for the cumulative count.
    """
    entries = load(spark, data_dir, "feed_entries").withColumn(
        "link", nullif(squeeze("link"), lit(""))
    )
    daily = entries.groupBy("source", utc_date("run_ts").alias("utc_date")).agg(
        count("*").alias("entries"),
        count("link").alias("linked_entries"),
        hll_sketch_agg("link", _SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("source").orderBy("utc_date")
    )
    return daily.withColumns(
        {
            "distinct_links": hll_sketch_estimate("sketch"),
            "distinct_links_so_far": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")
