"""Check regex tagging against brute-force matching of every pattern on every text. All test data is synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import (
    collect_column,
    make_input_df,
    get_physical_plan,
    records,
    write_tables,
)
from tests.support import settings as settings_of
from tests.test_jobs import feed
from tickloom.functions.regex_literals import (
    extract_required_literals,
    required_together,
)
from tickloom.plans.news.ingest import ingest_feeds
from tickloom.plans.news.patterns import PatternIndex
from tickloom.plans.news.revision import retag_news, retagged_news_table
from tickloom.session import BROADCAST_BYTES_CONF
from tickloom.sources.workspace import Workspace

LITERAL_CASES = {
    r"\bZorv(?:s|_?[0-9]+)?\b": ["zorv"],
    r"\b(?:long\-coin2|lc(?:[-/]?usdt?)?)\b": ["coin2", "lc"],
    r"colou?rs*": ["colo"],
    r"a(?:bcd){0,2}|xy{2}z": ["a", "xy"],
    r"(?!forbidden)ab(?<=wanted)": ["wanted"],
    r"[a[bcdef]ghijk]x[]long]\p{Alpha}\pL\x41A\0101\k<name>": ["x"],
    r"\Qa|bcd\E?": ["bc"],
    r"(?i:abc)(?s)d": ["abc"],
    r"(?x) a # comment": [""],
    r"abc|\d+": [""],
    r"": [""],
}
ATOMS = st.sampled_from(
    ["a", "b", "ab", "B", "1", ".", r"\d", r"\b", r"\.", "[ab]", "[^]a]", " ", ""]
)
PATTERN_TEMPLATES = st.sampled_from(
    [
        "{}{}",
        "{}|{}",
        "({})?{}",
        "(?:{}){{2}}{}",
        "(?!{}){}",
        "(?={}){}",
        "{}b*{}",
        "{}a+?{}",
    ]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.builds(str.format, PATTERN_TEMPLATES, inner, inner),
    max_leaves=8,
)


def brute_force_tag(rules: list[dict], text: str) -> tuple:
    matches = [
        (rule["crypto"], match[0])
        for rule in rules
        if (match := rule["compiled"].search(text.lower()))
    ]
    return *(matches[0] if matches else ("ALL", None)), len(
        {crypto for crypto, _ in matches}
    )


def make_ordered_rules(patterns: list[str]) -> list[dict]:
    return [
        {
            "rule_id": n,
            "crypto": f"C{n // 2}",
            "pattern": pattern,
            "compiled": re.compile(pattern, re.IGNORECASE),
        }
        for n, pattern in enumerate(patterns)
    ]


def assert_tags_match_brute_force(spark, rules: list[dict], texts: list[str]) -> None:
    entries_df = make_input_df(
        spark,
        "feed_entries",
        [{"entry_id": n, "title": text} for n, text in enumerate(texts)],
    )
    tagged_df = PatternIndex(make_input_df(spark, "tag_patterns", rules)).match(
        entries_df, col("title"), ["entry_id"]
    )
    actual = [
        (row["crypto"], row["mention"], row["assets_matched"])
        for row in records(tagged_df, "entry_id")
    ]
    assert actual == [brute_force_tag(rules, text) for text in texts]
    assert not re.search("CartesianProduct|NestedLoop", get_physical_plan(tagged_df))


def shuffled_bytes(df) -> int:
    """Return the total uncompressed shuffle size, in bytes, of an already executed DataFrame."""
    total_bytes = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes


@pytest.mark.parametrize("pattern", LITERAL_CASES)
def test_extract_required_literals(pattern):
    assert extract_required_literals(pattern) == LITERAL_CASES[pattern]


@settings(deadline=None, database=None, max_examples=1000)
@given(PATTERNS, st.text("ab1. ", max_size=8))
def test_matching_text_contains_a_required_literal(pattern, text):
    assert not re.search(pattern, text, re.IGNORECASE) or any(
        literal in text for literal in extract_required_literals(pattern)
    )


def test_required_literals_are_grouped_by_branch():
    assert required_together(r"(?:ab|c) network|x-token(?:s)?") == [
        ("network",),
        ("token", "x"),
    ]
    assert required_together(r"a (?:long-one|other)(?!not)") == [
        ("long", "one", "a"),
        ("other", "a"),
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(PATTERNS, st.text("ab1. ", max_size=8))
def test_matching_text_contains_all_literals_of_a_branch(pattern, text):
    is_candidate = any(
        all(literal in text for literal in literals)
        for literals in required_together(pattern)
    )
    assert is_candidate or not re.search(pattern, text, re.IGNORECASE)


@pytest.mark.parametrize(
    "broadcast_limit", ["10000000", "20000"], ids=["index_broadcast", "index_joined"]
)
def test_partial_literal_matches_do_not_inflate_shuffle_size(spark, broadcast_limit):
    names = ["".join(letters) for letters in product("ab", repeat=9)]
    patterns = [rf"\b{name}\b" for name in names] + [
        rf"\bq{n}-network\b" for n in range(300)
    ]
    text = " ".join(
        [
            "network",
            names[7],
            *("".join(letters) for letters in product("ab", repeat=4)),
        ]
    )
    entries_df = make_input_df(
        spark, "feed_entries", [{"entry_id": n, "title": text} for n in range(1000)]
    )
    with settings_of(
        spark,
        {
            BROADCAST_BYTES_CONF: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        index = PatternIndex(
            make_input_df(spark, "tag_patterns", make_ordered_rules(patterns))
        )
        tagged_df = index.match(entries_df, col("title"), ["entry_id"])
        assert [(row.rule_id, row.assets_matched) for row in tagged_df.collect()] == [
            (7, 1)
        ] * 1000
    assert 0 < shuffled_bytes(tagged_df) < 1000 * 2000


def test_literals_of_any_length_match_at_any_offset_in_long_words(spark):
    literal = "abcdefghijklmnopqrstuvw"
    rules = make_ordered_rules(
        [literal[-length:] for length in range(len(literal), 0, -1)]
    )
    assert_tags_match_brute_force(
        spark, rules, ["𝐚" * n + literal[n % 3 :] + "x" * (n % 2) for n in range(150)]
    )


def test_tags_match_brute_force_with_thousands_of_rules(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(3000)]
    templates = [
        r"\b{}s?\b",
        r"\b(?:{}|{}[-/]usd)\b",
        r"{} +{}",
        r"\${}\d*",
        r"(?<!not ){}x",
        r"\B{}\b \w+ {}",
    ]
    rules = make_ordered_rules(
        [rng.choice(templates).format(*rng.choices(words, k=2)) for _ in range(3000)]
    )
    separators = [" ", " ", "s ", "/USD ", " $", "12 ", "x", "_", " not "]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, k=rng.randrange(6))
        )
        for _ in range(400)
    ]
    assert_tags_match_brute_force(spark, rules, texts)


@pytest.mark.usefixtures("strained")
def test_word_boundaries_and_patterns_without_literals(spark):
    texts = ["", "⚠️zorv", "𝐚zorv", "zorv𝐚", "zorv²", "ézorv", "zorv_2", "$ZORV,"]
    texts += ["比特币 9", "a-b", "x " * 20_000 + "ab"]
    assert_tags_match_brute_force(
        spark,
        make_ordered_rules([r"\bZorv\b", "特币", r"[0-9]+", r"a\W?b", r"^$"]),
        texts,
    )


@pytest.mark.parametrize(
    "pattern, message",
    [("a(b", r"'a\(b' is not a valid"), (None, "1 tag patterns lack")],
)
def test_invalid_rule_raises_descriptive_error(spark, pattern, message):
    with pytest.raises(ValueError, match=message):
        PatternIndex(
            make_input_df(
                spark,
                "tag_patterns",
                [{"rule_id": 1, "crypto": "A", "pattern": pattern}],
            ).repartition(2)
        )


def test_ingest_tags_by_patterns_and_retag_applies_new_patterns(spark, tmp_path):
    folder = str(tmp_path)
    workspace = Workspace(spark, str(tmp_path))
    write_tables(
        tmp_path,
        feed_documents=[feed(1, "a", "b")],
        tag_patterns=make_ordered_rules(["loss", "-", r"v\w+ ga"]),
    )
    ingest_feeds(spark, folder, folder, by_patterns=True)
    write_tables(tmp_path, tag_patterns=make_ordered_rules(["GAINS?"]))
    assert retag_news(spark, folder, folder)["tags_changed"] == 2
    rows = records(retagged_news_table(workspace).read())
    assert {(row["earlier_crypto"], row["crypto"], row["mention"]) for row in rows} == {
        ("C1", "C0", "gain")
    }
    assert collect_column(workspace.news_history.read(), "crypto") == ["C1", "C1"]
