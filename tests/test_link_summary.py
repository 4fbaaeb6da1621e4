"""Tests that compare Bloom filters, including the persisted link filter, with exact set membership."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from tests.support import collect_column, make_input_df, read_rows, records, settings
from tickloom.operators.bloom import apply_bloom_filter
from tickloom.plans.news.history import NewsHistory
from tickloom.plans.news.link_screen import screen_links
from tickloom.session import BROADCAST_BYTES_CONF
from tickloom.sources.key_summary import KeyBloomFilter
from tickloom.sources.published import Table
from tickloom.sources.workspace import Workspace


@pytest.fixture
def links(spark):
    return lambda start, stop: spark.range(start, stop).selectExpr(
        "concat('https://a.example/', id) AS link"
    )


def test_link_screen_matches_exact_membership(answer, data_dir):
    known_links = {row["link"] for row in read_rows(data_dir, "news_history")}
    incoming_counts = Counter(
        " ".join((row["link"] or "").split())
        for row in read_rows(data_dir, "feed_entries")
    )
    rows = records(answer("known_link_screen"))
    expected = [
        (link, count, link in known_links)
        for link, count in incoming_counts.items()
        if link
    ]
    assert sorted(
        (row["link"], row["entries"], row["known"]) for row in rows
    ) == sorted(expected)
    false_positive_flags = [row["maybe_known"] for row in rows if not row["known"]]
    assert (
        all(row["maybe_known"] for row in rows if row["known"])
        and sum(false_positive_flags) <= len(false_positive_flags) / 100
    )


def test_link_screen_reports_filter_size_and_false_positive_rate(
    spark, tmp_path, awkward_dir
):
    status = screen_links(spark, awkward_dir, str(tmp_path))
    assert (
        status["ok"]
        and 0 < status["summary_bytes"] < 64_000
        and status["false_alarm_share"] == 0
    )
    assert 0 < status["new_links"] < status["offered_links"]


def test_growing_bloom_filter_stays_compact_without_false_negatives(
    spark, tmp_path, links
):
    num_stored = 0
    for num_added in (0, 4000, 100_000, 300, 10, 25_800, 1):
        bloom_filter = KeyBloomFilter(
            Workspace(spark, str(tmp_path)), "summary", "link"
        )
        partitions_before = set(bloom_filter.table.folders())
        bloom_filter.extend(links(max(num_stored - 50, 0), num_stored + num_added))
        num_stored += num_added
        assert bloom_filter.size() <= 4 * num_stored + 20_000
        assert num_added != 10 or partitions_before < set(bloom_filter.table.folders())
    assert bloom_filter.suspects(links(0, num_stored)).count() == num_stored
    assert 0 < bloom_filter.suspects(links(-200_000, 0)).count() < 400
    assert (
        len(
            collect_column(
                bloom_filter.suspects(links(num_stored - 3, num_stored + 3)), "link"
            )
        )
        == 3
    )

    bloom_filter.rebuild(links(0, 10))
    assert bloom_filter.suspects(links(0, 500)).count() == 10


def test_new_link_lookup_reads_no_index_buckets(spark, tmp_path, links):
    history = NewsHistory(Workspace(spark, str(tmp_path)), str(tmp_path))
    history.append(links(0, 2000), ["link"])
    assert collect_column(history.links_among(links(1999, 2001)), "link") == [
        "https://a.example/1999"
    ]
    history.append(
        make_input_df(spark, "feed_entries", [{"link": "later"}, {"link": ""}]),
        ["link"],
    )

    def count_buckets_read(links_df) -> int:
        with mock.patch.object(
            Table, "read", autospec=True, side_effect=Table.read
        ) as read_spy:
            history.links_among(links_df)
        [buckets] = [
            call.args[1]
            for call in read_spy.call_args_list
            if call.args[0].path == history.links.path
        ]
        return len(buckets)

    assert count_buckets_read(links(5000, 5050)) == 0
    assert (
        count_buckets_read(links(5000, 5050).union(spark.range(1).select(lit("later"))))
        == 1
    )
    assert history.table.read().count() == 2002


def test_bloom_filter_size_limit_only_adds_false_positives(spark, links):
    assert (
        5000
        <= apply_bloom_filter(links(0, 50_000), "link", links(0, 5000)).count()
        < 5050
    )
    with settings(spark, {BROADCAST_BYTES_CONF: "5000"}):
        filtered_df = apply_bloom_filter(links(0, 50_000), "link", links(0, 5000))
    assert (
        links(0, 5000).subtract(filtered_df).isEmpty()
        and 5050 < filtered_df.count() < 50_000
    )
