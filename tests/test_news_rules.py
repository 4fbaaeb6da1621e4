"""Tests for each sentiment rule, phrase matching, and join-based and inline keyword matching. Headlines are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.types import ArrayType

from tests.support import assert_same_rows, run_sql_definition, collect_column, records
from tickloom.operators.frames import create_local_df
from tickloom.operators.phrases import find_phrases, leftmost_longest
from tickloom.plans.news.entries import clean_entries
from tickloom.plans.news.sentiment import load_lexicon, rule_scores
from tickloom.plans.news.tagging import tag_items
from tickloom.schemas import LONG, TEXT, build_schema
from tickloom.sources.tables import load

GAIN, LOSS = 1.9, -2.1

# Maps each text to its expected matched-term count and raw score before normalisation.
CASES = {
    "": (0, 0),
    "The market is calm!!!": (0, 0),
    "A gain": (1, GAIN),
    "A GAIN today": (1, GAIN + 0.733),
    "A GAIN TODAY": (1, GAIN),
    "very gain": (1, GAIN + 0.293),
    "very big loss": (1, LOSS),
    "not a big gain": (1, GAIN * -0.74),
    "not a big old gain": (1, GAIN),
    "Not very LOSS": (1, (LOSS - 0.733 - 0.293) * -0.74),
    "Maybe not. Loss ahead": (1, LOSS * -0.74),
    "gain, but loss": (2, GAIN * 0.5 + LOSS * 1.5),
    "loss but calm. gain but": (2, LOSS * 0.5 + GAIN * 1.5),
    "gain but still loss": (3, GAIN * 0.5 + 1.0 + LOSS * 1.5),
    "gain!": (1, GAIN + 0.292),
    "loss!!!!!!": (1, LOSS - 4 * 0.292),
    "loss??": (1, LOSS),
    "to the moon, moon dust!": (2, 0),
    "To the Moon": (1, 2.8),
    "TO THE MOON now": (1, 2.8 + 0.733),
    "to the moonlight": (0, 0),
    "to the moon dust": (1, 2.8),
    "to the moon landing": (1, -1.0),
    "never an all-time\xa0high": (1, 2.6 * -0.74),
    "not gain loss": (1, LOSS * -0.74),
    "calm 🚀🚀": (2, 4.8),
    "not 🚀 very 📉 gain": (3, 2.4 - 1.8 + (GAIN + 0.293) * -0.74),
    "to 🚀 the moon📉but🚀": (4, (2.8 + 2.4 - 1.8) * 0.5 + 2.4 * 1.5),
    '<p class="loss">gain</p>': (2, LOSS + GAIN),
    "calm " * 20_000 + "loss": (1, LOSS),
}


def test_each_sentiment_rule(spark, awkward_dir):
    cases_df = create_local_df(
        spark,
        [{"case": text[:40], "text": text} for text in CASES],
        build_schema(case=TEXT, text=TEXT),
    )
    scores_df = rule_scores(
        cases_df, load_lexicon(spark, awkward_dir, "rules"), ["case"]
    )
    assert {
        row["case"]: (row["hits"], row["sentiment"]) for row in records(scores_df)
    } == {
        text[:40]: (hits, round(raw_score / math.sqrt(raw_score * raw_score + 15), 4))
        for text, (hits, raw_score) in CASES.items()
    }


def test_full_rule_scores_cover_all_entries_and_correlate_with_modifier_scores(
    answer, data_dir
):
    full_rule_scores = (
        answer("news_full_rule_sentiment").sort_by("entry_id").to_pandas()
    )
    modifier_scores = (
        run_sql_definition("news_modifier_sentiment", data_dir)
        .sort_by("entry_id")
        .to_pandas()
    )
    assert list(full_rule_scores.entry_id) == list(modifier_scores.entry_id)
    assert full_rule_scores.sentiment.between(-1, 1).all()
    assert full_rule_scores.sentiment.corr(modifier_scores.sentiment) > 0.7


@pytest.mark.parametrize(
    "phrase_count, letters", [(20, "abc"), (30_000, "abcdefghijklmnop")]
)
def test_overlapping_phrases_match_brute_force_scan(spark, phrase_count, letters):
    rng = random.Random(phrase_count)
    phrases = {
        " ".join(rng.choices(letters, k=rng.choice([2, 3, 3, 5, 5, 5])))
        for _ in range(phrase_count)
    }
    texts = [rng.choices(letters + "Az", k=rng.randrange(60)) for _ in range(200)]

    def scan(words: list[str], start: int = 0) -> list[str]:
        if start >= len(words):
            return []
        ngrams = [" ".join(words[start:stop]) for stop in range(len(words), start, -1)]
        longest_match = next(
            (ngram for ngram in ngrams if ngram.lower() in phrases), None
        )
        return (
            [longest_match, *scan(words, start + len(longest_match.split()))]
            if longest_match
            else scan(words, start + 1)
        )

    rows = ({"n": text_id, "words": words} for text_id, words in enumerate(texts))
    phrases_df = create_local_df(
        spark, ({"phrase": phrase} for phrase in phrases), build_schema(phrase=TEXT)
    )
    matches_df = find_phrases(
        create_local_df(spark, rows, build_schema(n=LONG, words=ArrayType(TEXT))),
        phrases_df,
        ["n"],
    )
    selected_phrases = leftmost_longest(
        collect_list(struct("written", "place", "length"))
    )["written"].alias("chosen")
    assert collect_column(
        matches_df.groupBy("n").agg(selected_phrases), "chosen", "n"
    ) == list(filter(None, map(scan, texts)))


@pytest.mark.parametrize("max_inline_rules", [0, 100])
def test_joined_and_inline_rules_produce_same_tags(spark, data_dir, max_inline_rules):
    entries_df = clean_entries(load(spark, data_dir, "feed_entries"))
    tagged_df = tag_items(
        entries_df, load(spark, data_dir, "tag_rules"), ["entry_id"], max_inline_rules
    )
    assert_same_rows(
        tagged_df.select("entry_id", "crypto", "rule_id"),
        run_sql_definition("news_asset_tags", data_dir),
    )
