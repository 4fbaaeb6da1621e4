"""Tests for exact deduplication against a dictionary-based reference implementation."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import crc32, lit, upper

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_corpus,
    query_duckdb,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, records
from tickloom.llm.exact_dedup import (
    ExactDedupConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tickloom.llm.queries import (
    EXACT_COPY_REPORT_SQL,
    EXACT_DEDUP_RULES,
    exact_copy_report,
)

HASH_FUNCTIONS = {
    "128 bits": ExactDedupConfig().content_hash,
    "5 bits": lambda content: crc32(content) % 32,
    "constant": lambda content: lit(b"same"),
}


def brute_force_duplicates(rows: list[tuple]) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return [
        {
            "doc_id": doc_id,
            "keep_id": min(group)[1],
            "group_size": len(group),
            "kept": doc_id == min(group)[1],
        }
        for group in groups.values()
        for _, doc_id in group
    ]


def test_sample_report_matches_duckdb(spark, sample_dir):
    report = exact_copy_report(spark, sample_dir)
    assert_same_rows(
        report, query_duckdb(EXACT_COPY_REPORT_SQL, sample_dir, "documents")
    )
    assert report.filter("NOT kept").count() > 50 and not re.search(
        "Python|Arrow", get_physical_plan(report)
    )


@pytest.mark.parametrize(
    "name, is_strained", [("128 bits", False), ("5 bits", False), ("constant", True)]
)
def test_hash_collisions_do_not_merge_distinct_texts(spark, request, name, is_strained):
    if is_strained:
        request.getfixturevalue("strained")
    rng = random.Random(1)
    texts = [generate_text(rng, 5) for _ in range(60)]
    texts_with_duplicates = [*texts, *rng.choices(texts[:20], k=60), *[texts[0]] * 150]
    whitespace_variants = [
        text.replace(" ", " " * rng.randint(0, 2)) for text in texts_with_duplicates
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), len(whitespace_variants)), whitespace_variants)
    )
    config = replace(EXACT_DEDUP_RULES, content_hash=HASH_FUNCTIONS[name])
    assert_same_rows(
        find_exact_duplicates(make_corpus(spark, rows), config),
        brute_force_duplicates(rows),
    )


def test_edge_case_rows(spark):
    long_text = "word " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "a b"),
        (5, "a\xa0b"),
        (6, "A b"),
        (7, "ab "),
        (8, "a\x1cb"),
    ]
    rows += [
        (9, "😀😀"),
        (10, "😀 😀"),
        (11, long_text + "x"),
        (12, long_text + "y"),
        (13, long_text + "x"),
    ]
    docs = make_corpus(spark, [*rows, (4, "a b"), (7, "a"), (None, "a b")])
    assert_same_rows(
        find_exact_duplicates(docs, EXACT_DEDUP_RULES), brute_force_duplicates(rows)
    )
    assert find_exact_duplicates(docs.limit(0)).count() == 0


def test_default_config_compares_bytes_and_keeps_smallest_id(spark):
    docs = make_corpus(spark, [(3, "a b"), (2, "a b"), (1, "a  b"), (5, None), (4, "")])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [
        (row["doc_id"], row["text"]) for row in records(deduplicated, "doc_id")
    ] == [(1, "a  b"), (2, "a b"), (4, "")]
    report = find_exact_duplicates(docs, EXACT_DEDUP_RULES, {"hash": upper})
    assert [row["hash"] for row in records(report, "doc_id")] == [
        "AB",
        "AB",
        "AB",
        "",
        "",
    ]
