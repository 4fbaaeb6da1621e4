"""Listings, searches and histograms of stored news. Stories are deduplicated, keeping the first stored row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc_nulls_last,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.text import GENERAL_TAG, is_asset
from tickloom.operators.ranking import first_per_key, top_per_key
from tickloom.plans.news.tallies import (
    aggregate_sentiment,
    normalize_news,
    with_sentiment_metrics,
)
from tickloom.sources.tables import load

MAX_LISTED_ITEMS = 120
HISTOGRAM_BINS = 20
INCIDENT_PATTERN = "hack(s|ed)?|exploit|out(age|flow)|bulletin"


def deduplicate_stories(news: DataFrame) -> DataFrame:
    """Keep and normalise the first stored row per link. All rows without a link count as a single story."""
    return normalize_news(first_per_key(news, [coalesce("link", lit(""))], ["seq"]))


def matches_pattern(pattern: str) -> Column:
    """Check whether the title or source matches a case-insensitive regex. A blank pattern matches every row."""
    if not pattern.strip():
        return lit(True)
    # Leave ASCII letters to the (?i) flag, since their case is significant in escapes such as \S.
    regex = "".join(
        character if character.isascii() else character.lower()
        for character in pattern.strip()
    )
    title_matches, source_matches = (
        lower(name).rlike(f"(?i){regex}") for name in ("title", "source")
    )
    return coalesce(title_matches | source_matches, lit(False))


def _with_general_summary(per_tag: DataFrame) -> DataFrame:
    """Return the asset rows with the ``general`` summary added. Expects one row per tag with its summary in ``own``."""
    general_summary = per_tag.agg(
        first(when(col("crypto") == GENERAL_TAG, col("own")), ignorenulls=True)
    )
    return per_tag.filter(is_asset("crypto")).withColumn(
        "general", general_summary.scalar()
    )


def get_latest_per_asset(
    stories: DataFrame, limit: int = MAX_LISTED_ITEMS
) -> DataFrame:
    """Return the latest ``limit`` items per tagged asset, including general news, ranked in ``list_no``.

    Each tag is truncated to ``limit`` first, so an asset merges two short lists instead of joining all general news.
    """
    fields = [
        "seq",
        "ts_utc",
        col("crypto").alias("tag"),
        "title",
        "source",
        "sentiment",
        "link",
    ]
    newest_first = [desc_nulls_last("ts_utc"), "seq"]
    per_tag = top_per_key(stories, ["crypto"], newest_first, limit, "list_no")
    item_lists = _with_general_summary(
        per_tag.groupBy("crypto").agg(collect_list(struct(*fields)).alias("own"))
    )
    merged = item_lists.select(
        "crypto", inline(concat("own", coalesce("general", array())))
    )
    ranked = top_per_key(merged, ["crypto"], newest_first, limit, "list_no")
    return ranked.select("crypto", "list_no", *merged.columns[1:])


def _bin_edge(bin_no: Column, num_bins: int) -> Column:
    return (bin_no * 2 - num_bins) / num_bins


def histogram_bin(num_bins: int = HISTOGRAM_BINS) -> Column:
    """Assign ``sentiment`` to an equal-width bin from -1 to 1. Lower edges are inclusive."""
    # The estimate can be off by one near an edge, so check it against the same edges that are reported.
    sentiment = col("sentiment")
    estimate = least(
        greatest(floor((sentiment + 1) * num_bins / 2), lit(1)), lit(num_bins - 2)
    ).cast("int")
    too_high = sentiment < _bin_edge(estimate, num_bins)
    too_low = sentiment >= _bin_edge(estimate + 1, num_bins)
    return estimate - too_high.cast("int") + too_low.cast("int")


def build_sentiment_histogram(
    stories: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count items per tagged asset in equal-width bins from -1 to 1, including general news and empty bins."""
    bin_counts = array(*(count_if(col("bin_no") == n) for n in range(num_bins)))
    per_tag = (
        stories.withColumn("bin_no", histogram_bin(num_bins))
        .groupBy("crypto")
        .agg(bin_counts.alias("own"))
    )
    exploded = _with_general_summary(per_tag).select(
        "crypto", "general", posexplode("own").alias("bin_no", "items")
    )
    return exploded.select(
        "crypto",
        "bin_no",
        _bin_edge(col("bin_no"), num_bins).alias("bin_start"),
        _bin_edge(col("bin_no") + 1, num_bins).alias("bin_end"),
        (col("items") + zeroifnull(get("general", col("bin_no")))).alias("items"),
    )


def news_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 120 distinct news items per tagged asset, including general news."""
    return get_latest_per_asset(
        deduplicate_stories(load(spark, data_dir, "news_history"))
    )


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin sentiment histogram per tagged asset, including general news."""
    return build_sentiment_histogram(
        deduplicate_stories(load(spark, data_dir, "news_history"))
    )


def opinionated_news_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = INCIDENT_PATTERN,
    non_zero_only: bool = True,
) -> DataFrame:
    """Return stories whose title or source matches ``pattern``, by default only those with non-zero sentiment."""
    matches = deduplicate_stories(load(spark, data_dir, "news_history")).filter(
        matches_pattern(pattern)
    )
    if non_zero_only:
        matches = matches.filter(col("sentiment") != 0)
    return matches.select(
        "seq", "ts_utc", "crypto", "title", "source", "link", "sentiment"
    )


def news_front_page(
    spark: SparkSession, data_dir: str, pattern: str = "", non_zero_only: bool = False
) -> DataFrame:
    """Return the latest 120 distinct stories across all assets, with optional search filters."""
    matches = opinionated_news_search(spark, data_dir, pattern, non_zero_only)
    return matches.orderBy(desc_nulls_last("ts_utc"), "seq").limit(MAX_LISTED_ITEMS)


def news_search_summary(
    spark: SparkSession, data_dir: str, pattern: str = INCIDENT_PATTERN
) -> DataFrame:
    """Aggregate the sentiment of matching stories per tagged asset. Percentage denominators include unscored ones."""
    stories = deduplicate_stories(load(spark, data_dir, "news_history")).withColumn(
        "found", matches_pattern(pattern)
    )
    per_tag = stories.groupBy("crypto").agg(
        aggregate_sentiment(col("found")).alias("own")
    )
    return with_sentiment_metrics(
        _with_general_summary(per_tag), share_base="items"
    ).select(
        "crypto",
        col("items").alias("items_shown"),
        col("scored").alias("items_scored"),
        "sentiment_score",
        "sentiment_index",
        "pos_pct",
        "neu_pct",
        "neg_pct",
    )
