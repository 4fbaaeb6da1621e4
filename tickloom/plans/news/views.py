"""News views filtered by asset, non-zero sentiment and search pattern, each with a list, summary and histogram."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.functions.display import shares_text
from tickloom.functions.text import GENERAL_TAG, is_asset
from tickloom.operators.frames import union_all
from tickloom.operators.ranking import top_per_key
from tickloom.plans.news.browsing import (
    HISTOGRAM_BINS,
    INCIDENT_PATTERN,
    MAX_LISTED_ITEMS,
    deduplicate_stories,
    histogram_bin,
    matches_pattern,
)
from tickloom.plans.news.tallies import aggregate_sentiment, with_sentiment_metrics
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import load

# Sentinel tag for the rollup of all stories. Real tags are uppercased, so it cannot collide with one.
_EVERYTHING = "everything"


class NewsFilter(NamedTuple):
    """Story filter: whether to require non-zero sentiment, and a pattern that the title or source must match."""

    nonzero_only: bool = False
    pattern: str = ""

    def admits(self) -> Column:
        """Return a predicate that is true for stories that pass this filter."""
        has_nonzero_sentiment = coalesce(col("sentiment") != 0, lit(False))
        return (
            matches_pattern(self.pattern) & has_nonzero_sentiment
            if self.nonzero_only
            else matches_pattern(self.pattern)
        )


def build_filtered_views(
    stories: DataFrame, filters: Sequence[NewsFilter], assets: Sequence[str] = ()
) -> DataFrame:
    """Return one row per filter for each tagged asset, each of ``assets``, and ``ALL``, including empty views.

    An asset's view includes its own stories and general news, and ``ALL`` includes every story. Each tag is
    aggregated once and the general summary is merged into each asset's, so general news is never duplicated per asset.
    """
    tags = array(coalesce("crypto", lit("")), lit(_EVERYTHING))
    filter_flags = array(*(news_filter.admits() for news_filter in filters))
    flagged_stories = materialize(
        stories.select(
            "seq",
            "ts_utc",
            "sentiment",
            tags.alias("tags"),
            filter_flags.alias("verdicts"),
        )
    )
    placeholder = stories.sparkSession.range(1).select(
        lit([_EVERYTHING, *assets]).alias("tags"),
        lit([False] * len(filters)).alias("verdicts"),
    )
    entries = union_all(flagged_stories, placeholder).withColumn("tag", explode("tags"))
    tag_summaries = materialize(
        _summarize_entries(
            entries.select("*", posexplode("verdicts").alias("filter_no", "admitted"))
        )
    )

    # The general summaries have only one row per filter, so they are safe to broadcast.
    general_summaries = tag_summaries.filter(col("tag") == GENERAL_TAG).select(
        "filter_no", col("summary").alias("shared")
    )
    is_rollup = col("tag") == _EVERYTHING
    views = tag_summaries.filter(is_asset("tag")).join(
        broadcast(general_summaries), "filter_no", "left"
    )
    views = views.withColumn("shared", when(~is_rollup, col("shared")))
    metrics = with_sentiment_metrics(
        views.selectExpr("*", "summary.tally AS own", "shared.tally AS general"),
        share_base="items",
    )
    polarity_counts = [
        col("positive"),
        expr("scored - positive - negative"),
        col("negative"),
    ]
    percentages_text = shares_text(
        polarity_counts, when(col("scored") > 0, col("items"))
    )
    bin_counts = transform(
        "summary.bins",
        lambda count, bin_no: count + zeroifnull(get("shared.bins", bin_no)),
    )
    latest_items = sort_array(
        concat("summary.newest", coalesce("shared.newest", array()))
    )
    return metrics.select(
        when(is_rollup, GENERAL_TAG).otherwise(col("tag")).alias("crypto"),
        lit([news_filter.nonzero_only for news_filter in filters])[
            col("filter_no")
        ].alias("nonzero_only"),
        lit([news_filter.pattern.strip().lower() for news_filter in filters])[
            col("filter_no")
        ].alias("pattern"),
        col("items").alias("items_shown"),
        col("scored").alias("items_scored"),
        *(
            "sentiment_score",
            "sentiment_index",
            "bucket",
            "pos_pct",
            "neu_pct",
            "neg_pct",
        ),
        percentages_text.alias("shares_text"),
        bin_counts.alias("histogram"),
        F.slice(latest_items, 1, MAX_LISTED_ITEMS)["seq"].alias("newest_seqs"),
    )


def _summarize_entries(entries: DataFrame) -> DataFrame:
    """Build a ``summary`` of matching entries per filter and tag: sentiment aggregate, bin counts and latest items."""
    keys = ["filter_no", "tag"]
    passes_filter = col("admitted")
    bin_counts = array(
        *(count_if(col("bin_no") == bin_no) for bin_no in range(HISTOGRAM_BINS))
    )
    binned = entries.withColumn("bin_no", when(passes_filter, histogram_bin()))
    aggregated = binned.groupBy(*keys).agg(
        aggregate_sentiment(passes_filter).alias("tally"), bin_counts.alias("bins")
    )
    sort_key = struct(
        col("ts_utc").isNull().alias("undated"),
        (-unix_micros("ts_utc")).alias("age"),
        "seq",
    )
    latest_entries = top_per_key(
        entries.filter(passes_filter),
        keys,
        [desc_nulls_last("ts_utc"), "seq"],
        MAX_LISTED_ITEMS,
        "list_no",
    )
    latest_by_key = latest_entries.groupBy(*keys).agg(
        collect_list(sort_key).alias("newest")
    )
    summary = struct("tally", "bins", coalesce("newest", array()).alias("newest"))
    return aggregated.join(latest_by_key, keys, "left").select(
        *keys, summary.alias("summary")
    )


def _load_asset_stories(spark: SparkSession, data_dir: str, asset: str) -> DataFrame:
    stories = deduplicate_stories(load(spark, data_dir, "news_history"))
    return (
        stories
        if asset == GENERAL_TAG
        else stories.filter(col("crypto").isin(asset, GENERAL_TAG))
    )


def summarize_news(
    spark: SparkSession,
    data_dir: str,
    asset: str = GENERAL_TAG,
    nonzero_only: bool = False,
    pattern: str = "",
) -> DataFrame:
    """Return the labeled sentiment summary, formatted percentages and histogram for one view.

    ``pattern`` is case-insensitive, and a blank pattern matches every story.
    """
    asset = asset.strip().upper()
    views = build_filtered_views(
        _load_asset_stories(spark, data_dir, asset),
        [NewsFilter(nonzero_only, pattern)],
        [asset],
    )
    return views.filter(col("crypto") == asset)


def list_news(
    spark: SparkSession,
    data_dir: str,
    asset: str = GENERAL_TAG,
    nonzero_only: bool = False,
    pattern: str = "",
) -> DataFrame:
    """Return the latest 120 items in one view, with timestamp, tag, title, source, sentiment and link."""
    items = _load_asset_stories(spark, data_dir, asset.strip().upper()).filter(
        NewsFilter(nonzero_only, pattern).admits()
    )
    latest_items = items.orderBy(desc_nulls_last("ts_utc"), "seq").limit(
        MAX_LISTED_ITEMS
    )
    return latest_items.select(
        "seq",
        "ts_utc",
        col("crypto").alias("tag"),
        "title",
        "source",
        "sentiment",
        "link",
    )


def news_filtered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-asset and all-news views for every combination of the non-zero filter and the incident search."""
    filters = [
        NewsFilter(*options)
        for options in product((False, True), ("", INCIDENT_PATTERN))
    ]
    return build_filtered_views(
        deduplicate_stories(load(spark, data_dir, "news_history")), filters
    )
