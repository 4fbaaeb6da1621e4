"""Tag news items with assets by keyword matching.

A rule matches if its keyword occurs literally in the title and summary, ignoring case, with no letter,
digit or underscore immediately before or after it. The lowest matching ``rule_id`` takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
)

from tickloom.functions.columns import first_match
from tickloom.functions.text import GENERAL_TAG
from tickloom.operators.skew import LookupTable
from tickloom.plans.news.entries import clean_entries
from tickloom.sources.tables import load, load_texts

# Up to this many rules are inlined into one expression to avoid a shuffle. Larger rule sets use a join.
MAX_INLINE_RULES = 100

_WORD_CHARACTERS = r"\p{L}\p{N}_"
_WORD_PATTERN = f"[{_WORD_CHARACTERS}]+"


def tag_items(
    items: DataFrame,
    rules: DataFrame,
    identity: Sequence[str],
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add ``rule_id`` and ``crypto`` to cleaned items uniquely keyed by ``identity``; unmatched items get ``ALL``."""
    escaped_keyword = regexp_replace(lower("keyword"), r"\p{Punct}", r"\\$0")
    pattern = concat(
        lit(f"(?:^|[^{_WORD_CHARACTERS}])"),
        escaped_keyword,
        lit(f"(?![{_WORD_CHARACTERS}])"),
    )
    rules = rules.select(
        "rule_id", "crypto", lower("keyword").alias("keyword"), pattern.alias("pattern")
    )
    texts = items.withColumn("_text", lower(concat("title", lit(" "), "summary")))
    rule_rows = rules.orderBy("rule_id").take(max_inline_rules + 1)
    matched = (
        _match_inline(texts, rule_rows)
        if len(rule_rows) <= max_inline_rules
        else _match_by_join(texts, rules, identity)
    )
    return matched.withColumn("crypto", coalesce("crypto", lit(GENERAL_TAG))).drop(
        "_text"
    )


def _match_inline(texts: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Evaluate the rules in order. A substring check short-circuits the regex for most texts."""
    text, rule_id = col("_text"), col("rule_id")
    matched_rule_id = first_match(
        (text.contains(rule.keyword) & text.rlike(rule.pattern), rule.rule_id)
        for rule in rules
    )
    asset = first_match((rule_id == rule.rule_id, rule.crypto) for rule in rules)
    return texts.withColumn("rule_id", matched_rule_id.cast("long")).withColumn(
        "crypto", asset.cast("string")
    )


def _match_by_join(
    texts: DataFrame, rules: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Join texts to rules on the keyword's first word, which any match requires, and evaluate only those candidates."""
    rules_by_word = rules.groupBy(
        regexp_extract("keyword", _WORD_PATTERN, 0).alias("word")
    ).agg(collect_list(struct("rule_id", "crypto", "pattern")).alias("_rules"))
    words = array_union(regexp_extract_all("_text", lit(_WORD_PATTERN), 0), lit([""]))
    candidates = (
        LookupTable(rules_by_word, ["word"])
        .attach(
            texts.select(*identity, explode(words).alias("word")), spread_by=identity
        )
        .groupBy(*identity)
        .agg(flatten(collect_list("_rules")).alias("_rules"))
    )
    first_rule = array_min(
        F.filter("_rules", lambda rule: regexp_like("_text", rule["pattern"]))
    )
    matched = texts.join(candidates, list(identity), "left").withColumn(
        "_winner", first_rule
    )
    return matched.select(*texts.columns, "_winner.rule_id", "_winner.crypto")


def news_asset_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each feed entry with the highest-priority asset whose keyword it mentions, or as general news."""
    entries = clean_entries(load_texts(spark, data_dir, "feed_entries"))
    return tag_items(entries, load(spark, data_dir, "tag_rules"), ["entry_id"]).select(
        "entry_id", "crypto", "rule_id"
    )
