"""Reprocess stored news: backfill missing sentiment scores and retag with new rules.

Summaries aren't stored, so both operations use only the title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, when, zeroifnull

from tickloom.functions.numbers import is_finite
from tickloom.functions.text import squeeze
from tickloom.operators.frames import union_all
from tickloom.operators.skew import LookupTable
from tickloom.plans.news.history import NewsHistory
from tickloom.plans.news.ingest import NO_SCORER, ingest_feeds
from tickloom.plans.news.patterns import PatternIndex
from tickloom.plans.news.sentiment import load_lexicon, get_scorer
from tickloom.schemas import ARRIVAL_SCHEMA, LONG, NEWS_ITEM_SCHEMA, TEXT, build_schema
from tickloom.sources.published import Table
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.tables import load, load_texts
from tickloom.sources.workspace import Workspace


def score_unscored_news(
    spark: SparkSession, data_dir: str, output_dir: str, scorer: str = "lexicon"
) -> dict:
    """Backfill null or non-finite sentiment in the history and latest news tables.

    ``data_dir`` contains the lexicon and the seed ``news_history``, used if ``output_dir`` hasn't imported one yet.
    Finite scores, including zero, are never overwritten, and an empty title scores 0. Each distinct title is scored
    once, and only daily partitions with unscored items are rewritten. An interrupted run is safe to retry.
    """
    score_fn = get_scorer(scorer)
    lexicon = load_lexicon(spark, data_dir, scorer)
    workspace = Workspace(spark, output_dir)
    NewsHistory(workspace, data_dir).take_over_earlier_news()
    history = workspace.news_history
    latest = workspace.news_latest
    affected_partitions = history.parts_of(history.read().filter(_is_unscored()))
    unscored = union_all(history.read(affected_partitions), latest.read()).filter(
        _is_unscored()
    )
    titles = unscored.select(
        _title_hash().alias("title_key"), _title_or_empty().alias("text")
    ).distinct()
    scores = score_fn(titles, lexicon, ["title_key"]).select(
        "title_key", col("sentiment").alias("title_score")
    )
    lookup = LookupTable(materialize(scores), ["title_key"])

    def backfill_scores(
        table: Table, partitions: set[str] | None, salt_cols: list[str]
    ) -> int:
        items = table.stored(partitions).withColumns(
            {"title_key": _title_hash(), "is_due": _is_unscored()}
        )
        needs_score = col("is_due")
        updates = {
            "sentiment": when(needs_score, col("title_score")).otherwise(
                col("sentiment")
            )
        }
        if "scored_later" in items.columns:
            updates["scored_later"] = needs_score | col("scored_later")
        backfilled = lookup.attach(items, salt_cols, "left").withColumns(updates)
        return table.replace(backfilled, partitions, tally={"scored": needs_score})[
            "scored"
        ]

    latest_count = (
        backfill_scores(latest, None, ["poll_id", "item_no"]) if latest.exists() else 0
    )
    history_count = (
        backfill_scores(history, affected_partitions, ["seq"])
        if affected_partitions
        else 0
    )
    return workspace.record_status(
        "news_scoring", items_scored=history_count, latest_items_scored=latest_count
    )


def retagged_news_table(workspace: Workspace) -> Table:
    """Return the table of retagged news, including the previous tag (``earlier_crypto``) and rule match details."""
    schema = build_schema(
        ARRIVAL_SCHEMA,
        NEWS_ITEM_SCHEMA,
        earlier_crypto=TEXT,
        rule_id=LONG,
        mention=TEXT,
        assets_matched=LONG,
    )
    return workspace.table("news_retagged", schema)


def retag(news: DataFrame, rules: PatternIndex, output_dir: str) -> dict:
    """Retag stored news using ``rules``, publish the result, and count the changed tags."""
    workspace = Workspace(news.sparkSession, output_dir)
    tagged = rules.match(
        news.withColumnRenamed("crypto", "earlier_crypto"), squeeze("title"), ["seq"]
    )
    is_changed = ~col("crypto").eqNullSafe(col("earlier_crypto"))
    counts = retagged_news_table(workspace).replace(
        tagged, tally={"changed": is_changed}
    )
    return workspace.record_status(
        "retag", items=counts["rows"], tags_changed=counts["changed"]
    )


def retag_news(spark: SparkSession, data_dir: str, output_dir: str) -> dict:
    """Retag the news history using ``tag_patterns`` and write it to ``news_retagged``. The history is not modified."""
    rules = PatternIndex(load(spark, data_dir, "tag_patterns"))
    return retag(load_texts(spark, data_dir, "news_history"), rules, output_dir)


def news_deferred_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feeds without scoring, backfill the missing sentiment, and return the resulting news history."""
    output_dir = create_scratch_folder(spark)
    ingest_feeds(spark, data_dir, output_dir, scorer=NO_SCORER)
    score_unscored_news(spark, data_dir, output_dir)
    return (
        Workspace(spark, output_dir)
        .news_history.stored()
        .select(
            when(col("poll_id").isNull(), "stored").otherwise("feed").alias("origin"),
            coalesce("poll_id", "earlier_seq").alias("origin_id"),
            zeroifnull("item_no").alias("item_no"),
            *NEWS_ITEM_SCHEMA.names,
            col("scored_later").eqNullSafe(True).alias("scored_later"),
        )
    )


def _is_unscored() -> Column:
    return col("sentiment").isNull() | ~is_finite("sentiment")


def _title_or_empty() -> Column:
    return coalesce("title", lit(""))


def _title_hash() -> Column:
    return sha2(_title_or_empty(), 256)
