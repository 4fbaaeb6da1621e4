"""Measure the false positive rate of the Bloom filter of stored links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from tickloom.functions.text import squeeze
from tickloom.operators.frames import union_all
from tickloom.plans.news.history import distinct_links
from tickloom.schemas import BOOLEAN, LONG, TEXT, build_schema
from tickloom.sources.key_summary import KeyBloomFilter
from tickloom.sources.published import Table
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import load, load_or_empty
from tickloom.sources.workspace import Workspace


def screened_link_table(workspace: Workspace) -> Table:
    """Return the table of incoming links: entry count, exact ``known`` flag and Bloom filter result ``maybe_known``."""
    return workspace.table(
        "screened_links",
        build_schema(link=TEXT, entries=LONG, known=BOOLEAN, maybe_known=BOOLEAN),
    )


def screen_links(spark: SparkSession, data_dir: str, output_dir: str) -> dict:
    """Build a Bloom filter of stored news links, probe it with every incoming link, and report its error rate.

    The filter is built incrementally, as during ingestion: first from the earlier history, then extended with
    only the latest batch. A false positive is a new link reported as possibly stored, which costs ingestion one
    unnecessary lookup. A false negative is a stored link reported as new; this cannot happen and would fail the run.
    """
    workspace = Workspace(spark, output_dir)
    news = load_or_empty(spark, data_dir, "news_history")
    [(latest_micros,)] = news.agg(F.max(unix_micros("ts_utc"))).collect()
    is_latest = col("ts_utc") == timestamp_micros(lit(latest_micros).cast("long"))
    bloom_filter = KeyBloomFilter(workspace, "link_summary", "link")
    bloom_filter.rebuild(
        distinct_links(news.filter(~is_latest | col("ts_utc").isNull()))
    )
    bloom_filter.extend(distinct_links(news.filter(is_latest)))

    entries = load(spark, data_dir, "feed_entries").select(
        squeeze("link").alias("link")
    )
    flagged_links = union_all(
        entries.withColumn("offered", lit(True)),
        news.select("link", lit(True).alias("known")),
        bloom_filter.suspects(distinct_links(entries)).withColumn(
            "maybe_known", lit(True)
        ),
    )
    link_results = (
        flagged_links.filter(col("link") != "")
        .groupBy("link")
        .agg(
            count("offered").alias("entries"),
            *((count(name) > 0).alias(name) for name in ("known", "maybe_known")),
        )
    )
    known = col("known")
    maybe_known = col("maybe_known")
    count_conditions = {
        "new_links": ~known,
        "false_alarms": maybe_known & ~known,
        "misses": known & ~maybe_known,
    }
    counts = screened_link_table(workspace).replace(
        link_results.filter("entries > 0"), tally=count_conditions
    )
    return workspace.record_status(
        "link_screen",
        ok=not counts["misses"],
        summary_bytes=bloom_filter.size(),
        offered_links=counts.pop("rows"),
        **counts,
        false_alarm_share=counts["false_alarms"] / max(counts["new_links"], 1),
    )


def known_link_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed entry link with whether it is stored and whether the Bloom filter reports a possible match."""
    output_dir = create_scratch_folder(spark)
    screen_links(spark, data_dir, output_dir)
    return screened_link_table(Workspace(spark, output_dir)).read()
