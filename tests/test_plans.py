"""Check the physical plans of the core queries: scans, shuffle counts, pushdown and pre-shuffle pruning."""

import re

import pytest

from tests.support import get_physical_plan, settings
from tickloom.catalog import QUERIES


@pytest.fixture
def plan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("hourly_feature_history", 2),
        ("training_set_build", 1),
        ("realized_next_returns", 1),
        ("latest_market_rows", 1),
        ("chart_point_rows", 1),
        ("recursive_return_forecast", 2),
        ("news_modifier_sentiment", 1),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    assert plan(name).count("Exchange hashpartitioning") == shuffles


def test_price_scan_uses_predicate_pushdown_and_column_pruning(plan):
    [scan] = re.findall("FileScan.*", plan("hourly_feature_history"))
    assert "IsNotNull(ts_utc)" in scan and "LessThan(price_usd,Infinity)" in scan
    assert "struct<seq:bigint,ts_utc:timestamp,crypto:string,price_usd:double>" in scan


def test_deduplication_and_feature_windows_share_one_sort(plan):
    assert plan("training_set_build").count("- Sort [") == 1


@pytest.mark.parametrize(
    "name", ["latest_market_rows", "news_unseen_entries", "opinionated_news_search"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan(name)
    )


def test_overview_scans_ticks_twice_after_resolving_windows(plan):
    assert len(re.findall("FileScan.*market_ticks", plan("overview_report"))) == 2


def test_general_news_joins_features_without_shuffle_by_hour(spark, plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            r"hashpartitioning\(hour#\d+L, \d+\)", plan("sentiment_bucket_returns")
        )


def test_point_in_time_scoring_does_not_explode_rows_per_bundle(plan):
    assert "Generate" not in plan("point_in_time_scoring")
