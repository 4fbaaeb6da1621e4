"""Test benchmark matches and their similarity scores against a brute-force reference."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import collect_by_id, make_corpus, generate_text, table, words
from tests.support import read_rows, records
from tickloom.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tickloom.llm.queries import contamination_report

ITEMS_SCHEMA = "item_id long, text string"


def extract_shingles(text: str) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(tokens[start:] for start in range(5))))


def reference_containment_scores(
    items: list[str], docs: list[str]
) -> dict[tuple[int, int], float]:
    """Return the IDF-weighted shingle containment of each ``(doc_id, item_id)`` pair that scores at least 0.8."""
    item_shingles, doc_shingles = (
        [Counter(extract_shingles(text)) for text in texts] for texts in (items, docs)
    )
    item_frequency = Counter(shingle for item in item_shingles for shingle in item)

    def sum_weights(counts: Counter) -> int:
        return sum(
            count * round(1000 * math.log1p(len(items) / item_frequency[shingle]))
            for shingle, count in counts.items()
        )

    scores = {
        (doc_id, item_id): sum_weights(item & doc) / sum_weights(item)
        for doc_id, doc in enumerate(doc_shingles)
        for item_id, item in enumerate(item_shingles)
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def collect_matches(
    spark, items: list[str], docs: list[str], config: MatchConfig = MatchConfig()
) -> dict[tuple[int, int], dict]:
    matches = find_benchmark_matches(
        make_corpus(spark, enumerate(docs)),
        table(spark, ITEMS_SCHEMA, enumerate(items)),
        config,
    )
    return {(row["doc_id"], row["item_id"]): row for row in records(matches)}


def test_sample_contamination_report_matches_brute_force(spark, sample_dir):
    item_shingles = [
        set(extract_shingles(row["text"])) for row in read_rows(sample_dir, "benchmark")
    ]
    doc_shingles = {
        row["doc_id"]: set(extract_shingles(row["text"]))
        for row in read_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: sum(len(item & doc) >= 0.8 * len(item) for item in item_shingles)
        for doc_id, doc in doc_shingles.items()
    }
    actual = collect_by_id(contamination_report(spark, sample_dir))
    assert any(expected.values())
    assert {doc_id: row["n_items"] for doc_id, row in actual.items()} == expected
    assert all(
        row["contaminated"] == (row["similarity"] is not None) == (row["n_items"] > 0)
        for row in actual.values()
    )


@pytest.mark.parametrize("index_rows", [MatchConfig.index_rows, 60_000])
def test_similarity_is_exact_for_full_truncated_and_edited_copies(spark, index_rows):
    rng = random.Random(2)
    template = "which of the following is true".split()
    items = [words(rng, length) for length in [*range(5, 70), 150, 400]]
    items += [template + words(rng, 30) for _ in range(5)]
    item_frequency = Counter(
        shingle for item in items for shingle in set(extract_shingles(" ".join(item)))
    )
    docs, expected, edited_pairs = [], {}, set()
    for item_id, item in enumerate(items):
        position, truncated_length = rng.randrange(len(item)), math.ceil(
            0.87 * len(item)
        )
        unedited_copies = [
            item,
            item[:truncated_length],
            item[-truncated_length:],
            item[: len(item) // 2],
        ]
        edited_copies = [
            [*item[:position], *replacement, *item[position + 1 :]]
            for replacement in (["other"], [], ["more", item[position]])
        ]
        weights = [
            (shingle, round(1000 * math.log1p(len(items) / item_frequency[shingle])))
            for shingle in extract_shingles(" ".join(item))
        ]
        for copy in [*unedited_copies, *edited_copies, rng.sample(item, len(item))]:
            text = " ".join(
                [*words(rng, rng.randrange(9)), *copy, *words(rng, rng.randrange(9))]
            )
            doc_shingles = set(extract_shingles(text))
            similarity = sum(
                weight for shingle, weight in weights if shingle in doc_shingles
            ) / sum(w for _, w in weights)
            if similarity >= 0.8:
                expected[len(docs), item_id] = similarity
                edited_pairs |= (
                    set() if copy in unedited_copies else {(len(docs), item_id)}
                )
            docs.append(text)

    benchmark = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    matches = find_benchmark_matches(
        make_corpus(spark, enumerate(docs)),
        benchmark,
        MatchConfig(index_rows=index_rows),
    )
    actual = {
        (row["doc_id"], row["item_id"]): row["similarity"] for row in records(matches)
    }
    assert actual.items() <= expected.items()
    assert expected.keys() - actual.keys() <= edited_pairs
    assert len(edited_pairs & actual.keys()) >= 0.97 * len(edited_pairs) > 100


@pytest.mark.parametrize("index_rows", [MatchConfig.index_rows, 300])
def test_matches_copies_with_multi_word_edits_at_every_offset(spark, index_rows):
    # The items and their deliberately corrupted copies are synthetic test data.
    rng = random.Random(4)
    items = [words(rng, length) for length in (15, 24, 38, 47, 59, 90)] + [
        words(rng, 12) * 5
    ]
    items += [
        items[4][:prefix_length] + words(rng, 59 - prefix_length)
        for prefix_length in (30, 55)
    ]
    docs = [
        " ".join(
            [
                *words(rng, offset),
                *item[:position],
                *words(rng, n_added),
                *item[position + n_removed :],
                "end",
            ]
        )
        for item in items
        for position in range(0, len(item), 2)
        for n_removed, n_added in [(1, 1), (3, 3), (2, 0), (0, 2)]
        for offset in range(20, 24)
    ]
    items = [" ".join(item) for item in items]
    expected = reference_containment_scores(items, docs)
    actual = collect_matches(spark, items, docs, MatchConfig(index_rows=index_rows))
    assert len(actual) == len(expected) > 2000
    assert {pair: row["similarity"] for pair, row in actual.items()} == expected


def test_first_word_is_offset_of_best_match(spark):
    # The item and its deliberately corrupted copy are synthetic test data.
    item = [f"word{i % 35}" for i in range(45)]
    gap = ["gap"] * 100
    edited = [*item[:20], "other", *item[21:]]
    docs = [
        item[:6] + gap + item,
        edited + gap + item,
        edited + gap + edited,
        gap + item + item,
    ]
    actual = collect_matches(spark, [" ".join(item)], [" ".join(doc) for doc in docs])
    assert [actual[doc_id, 0]["first_word"] for doc_id in range(4)] == [
        106,
        145,
        0,
        100,
    ]


@pytest.mark.usefixtures("strained")
def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(3)
    item = generate_text(rng, 20)
    filler = generate_text(rng, 60_000)
    items = table(
        spark,
        ITEMS_SCHEMA,
        [
            (7, item),
            (5, item.upper()),
            (5, item),
            (8, None),
            (9, "?!"),
            (None, "Zorv Quix"),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{filler} ({item.title().replace(' ', ', ')})"),
        (4, f"zero {item} and again\n{item}"),
        (4, f"zero {item} and again\n{item}"),
        (5, "about zorv quix"),
        (6, "quix zorv"),
        (None, item),
    ]
    docs = make_corpus(spark, rows)
    flags = [
        tuple(row.values()) for row in records(flag_contaminated(docs, items), "doc_id")
    ]
    assert flags == [
        (1, False, 0, None, None, None),
        (2, False, 0, None, None, None),
        (3, True, 1, 5, 1.0, 60_000),
        (4, True, 1, 5, 1.0, 1),
        (5, True, 1, None, 1.0, 1),
        (6, False, 0, None, None, None),
    ]
    clean_docs = drop_contaminated(docs, items)
    assert (clean_docs.columns, sorted(collect_by_id(clean_docs))) == (
        docs.columns,
        [1, 2, 6],
    )


def test_handles_empty_tables(spark):
    docs = make_corpus(spark, [(1, "some text")])
    items = table(spark, ITEMS_SCHEMA, [(1, "some text")])
    assert [
        row["contaminated"] for row in records(flag_contaminated(docs, items.limit(0)))
    ] == [False]
    assert flag_contaminated(docs.limit(0), items).count() == 0
    assert (
        find_benchmark_matches(docs, items.limit(0)).dtypes
        == find_benchmark_matches(docs.limit(0), items).dtypes
    )


def test_matches_copies_regardless_of_inserted_text_length(spark):
    # The items and the lines inserted into them are synthetic test data.
    rng = random.Random(5)
    items = [words(rng, length) for length in (25, 38, 59)]
    docs = [
        "\n".join(
            map(
                " ".join,
                [
                    ["before"] * 3,
                    item[:position],
                    ["between"] * n_inserted,
                    item[position:],
                ],
            )
        )
        for item in items
        for position in range(5, len(item) - 4)
        for n_inserted in (12, 20, 500)
    ]
    items = [" ".join(item) for item in items]
    actual = collect_matches(spark, items, docs)
    assert len(actual) == len(docs)
    assert {
        pair: row["similarity"] for pair, row in actual.items()
    } == reference_containment_scores(items, docs)
    assert {row["first_word"] for row in actual.values()} == {3}
