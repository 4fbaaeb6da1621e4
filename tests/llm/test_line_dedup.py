"""Tests for line deduplication against SQL and brute-force reference implementations."""

import random
import re
from collections import defaultdict

import duckdb
import pytest

from tests.llm.support import collect_by_id, make_corpus, table
from tests.support import assert_same_rows, records
from tickloom.llm.line_dedup import (
    LineDedupConfig,
    dedup_lines,
    drop_repeated_lines,
    compute_keep_bitmaps,
)
from tickloom.llm.queries import REPEATED_LINE_REPORT_SQL, repeated_line_report


def reference_dedup_lines(
    texts: dict[int, str], config: LineDedupConfig
) -> dict[int, list[str]]:
    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[
                re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
            ].append((doc_id, position))
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if len(key) >= config.min_chars
        and len({doc_id for doc_id, _ in occurrences}) >= config.min_documents
        for occurrence in occurrences[config.keep_first :]
    }
    return {
        d: [line for n, line in enumerate(text.split("\n")) if (d, n) not in dropped]
        for d, text in texts.items()
    }


def test_sample_report_matches_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REPEATED_LINE_REPORT_SQL).to_arrow_table()
    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(repeated_line_report(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupConfig(),
        LineDedupConfig(run_rows=5),
        LineDedupConfig(min_documents=2, keep_first=True),
        LineDedupConfig(min_documents=1, min_chars=0, keep_first=True, run_rows=7),
        LineDedupConfig(min_documents=3, min_chars=4),
    ],
)
def test_matches_brute_force(spark, rules):
    rng = random.Random(1)
    common_lines = [
        "",
        " \t",
        "Menu",
        " MENU\r",
        "menu\N{NO-BREAK SPACE}",
        "Ärger",
        "ärger",
        "ÄRGER",
        "x",
        "\vX\f",
        "😀😀😀",
    ]
    lines = common_lines * 20 + [f"line {n}" for n in range(400)]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.choice([1, 5, 64, 65, 200])))
        for n in range(40)
    }
    texts |= {50 + n: "in nine\nin ten" for n in range(9)} | {
        60: "in ten\n" + "only here\n" * 30
    }
    actual = collect_by_id(dedup_lines(make_corpus(spark, texts.items()), rules))
    assert {
        d: (row["text"], row["n_lines"] - row["n_dropped"]) for d, row in actual.items()
    } == {
        doc_id: ("\n".join(kept_lines), len(kept_lines))
        for doc_id, kept_lines in reference_dedup_lines(texts, rules).items()
    }


def test_keep_bitmaps_omit_words_with_all_bits_set(spark):
    lines = [str(n) for n in range(100_000)]
    lines[1] = lines[64 * 1000 + 63] = "shared"
    docs = make_corpus(spark, [(1, "\n".join(lines)), (2, "shared"), (3, "alone")])
    config = LineDedupConfig(min_documents=2)
    assert {
        doc_id: row["keep_bitmap"]
        for doc_id, row in collect_by_id(compute_keep_bitmaps(docs, config)).items()
    } == {
        1: [{"word": 0, "bits": ~2}, {"word": 1000, "bits": 2**63 - 1}],
        2: [{"word": 0, "bits": ~1}],
    }
    assert collect_by_id(dedup_lines(docs, config))[1]["text"] == "\n".join(
        line for line in lines if line != "shared"
    )


@pytest.mark.usefixtures("strained")
def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "b\nown"),
        (3, "b\nown"),
        (4, "b"),
        (5, "a"),
        (5, "z\nb\n"),
        (None, "own"),
    ]
    docs = make_corpus(spark, rows)
    result = drop_repeated_lines(docs, LineDedupConfig(min_documents=2))
    assert result.columns == docs.columns
    assert {d: row["text"] for d, row in collect_by_id(result).items()} == {
        1: None,
        2: "",
        3: "own",
        4: "",
        5: "z\n",
    }


def test_supports_custom_column_names_and_updates_length_column(spark):
    docs = table(
        spark,
        "id int, body string, text string, chars long",
        [(1, "äb\nx", "kept", 4), (2, "x", None, 1)],
    )
    result = drop_repeated_lines(
        docs,
        LineDedupConfig(min_documents=2),
        id_col="id",
        text_col="body",
        length_col="chars",
    )
    assert [tuple(row.values()) for row in records(result, "id")] == [
        (1, "äb", "kept", 2),
        (2, "", None, 0),
    ]


def test_empty_corpus(spark):
    assert dedup_lines(make_corpus(spark, [])).count() == 0
