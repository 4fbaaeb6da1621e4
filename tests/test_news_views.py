"""Tests that compare the filtered news views with a brute-force reference implementation."""

from __future__ import annotations

import math
import re
from fractions import Fraction
from itertools import product
from statistics import fmean

from tests.support import assert_same_rows, collect_column, read_rows, records
from tickloom.plans.news.browsing import INCIDENT_PATTERN
from tickloom.plans.news.views import list_news, summarize_news


def expected_stories(data_dir: str) -> list[dict]:
    first_by_link = {
        row["link"] or "": row
        for row in sorted(
            read_rows(data_dir, "news_history"), key=lambda row: -row["seq"]
        )
    }
    for row in first_by_link.values():
        row["crypto"] = (row["crypto"] or "").strip().upper()
        row["sentiment"] = (
            row["sentiment"] if math.isfinite(row["sentiment"] or 0) else None
        )
    by_arrival = sorted(first_by_link.values(), key=lambda row: row["seq"])
    return sorted(
        by_arrival,
        key=lambda row: -row["ts_utc"].timestamp() if row["ts_utc"] else math.inf,
    )


def expected_sentiment_label(score: float) -> str:
    for threshold, positive_label, negative_label in [
        (0.2, "Positive", "Negative"),
        (0.05, "Slightly positive", "Slightly negative"),
    ]:
        if abs(round(score, 9)) >= threshold:
            return positive_label if score > 0 else negative_label
    return "Neutral"


def view(stories: list[dict], asset: str, nonzero_only: bool, pattern: str) -> dict:
    items = [
        row
        for row in stories
        if (asset == "ALL" or row["crypto"] in (asset, "ALL"))
        and (row["sentiment"] or not nonzero_only)
        and any(
            re.search(pattern, (row[name] or "").lower())
            for name in ("title", "source")
        )
    ]
    scores = [row["sentiment"] for row in items if row["sentiment"] is not None]
    polarity_counts = [
        sum(s > 0.1 for s in scores),
        sum(abs(s) <= 0.1 for s in scores),
        sum(s < -0.1 for s in scores),
    ]
    bin_indices = [
        sum(score >= (edge - 10) / 10 for edge in range(1, 20)) for score in scores
    ]
    percentages = [
        Fraction(100 * count, len(items)) for count in polarity_counts if scores
    ]
    return {
        "crypto": asset,
        "nonzero_only": nonzero_only,
        "pattern": pattern,
        "items_shown": len(items),
        "items_scored": len(scores),
        "sentiment_score": fmean(scores) if scores else None,
        "sentiment_index": (
            min(max((fmean(scores) + 1) * 50, 0), 100) if scores else None
        ),
        "bucket": expected_sentiment_label(fmean(scores)) if scores else None,
        **dict(
            zip(
                ("pos_pct", "neu_pct", "neg_pct"),
                map(float, percentages) if scores else [None] * 3,
            )
        ),
        "shares_text": " / ".join(f"{float(round(pct, 1)):.1f}%" for pct in percentages)
        or "\N{EM DASH}",
        "histogram": [bin_indices.count(bin_idx) for bin_idx in range(20)],
        "newest_seqs": [row["seq"] for row in items[:120]],
    }


def test_all_views_match_reference(answer, data_dir):
    stories = expected_stories(data_dir)
    actual = answer("news_filtered_views")
    assets = sorted({row["crypto"] for row in stories} - {""} | {"ALL"})
    expected = [
        view(stories, *filters)
        for filters in product(assets, (False, True), ("", INCIDENT_PATTERN))
    ]
    array_cols = ["histogram", "newest_seqs"]
    assert [
        [row[name] for name in array_cols]
        for row in records(actual, "crypto", "nonzero_only", "pattern")
    ] == [[row.pop(name) for name in array_cols] for row in expected]
    assert_same_rows(actual.drop_columns(array_cols), expected)


def test_view_for_asset_without_tagged_news(spark, awkward_dir):
    expected = view(expected_stories(awkward_dir), "NOWHERE", True, "ga[i]n")
    [summary] = records(
        summarize_news(spark, awkward_dir, " nowhere", True, " GA[I]N ")
    )
    non_float_cols = [
        name for name, value in expected.items() if not isinstance(value, float)
    ]
    assert [summary[name] for name in non_float_cols] == [
        expected[name] for name in non_float_cols
    ]
    assert (
        collect_column(
            list_news(spark, awkward_dir, " nowhere", True, " GA[I]N "), "seq"
        )
        == expected["newest_seqs"]
        != []
    )
