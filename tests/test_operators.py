"""Skew-resistant operators match their single-task equivalents and split hot keys across partitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, spark_partition_id

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    make_input_df,
    get_physical_plan,
    records,
    settings,
    make_tick,
)
from tickloom.operators import skew
from tickloom.operators.asof import join_nearest_values
from tickloom.operators.frames import create_local_df
from tickloom.operators.logistic import fit_logistic
from tickloom.operators.ridge import compute_moments_by_group
from tickloom.operators.running import with_running_max
from tickloom.operators.series import with_row_numbers, apply_series_window
from tickloom.operators.skew import (
    HotKeys,
    LookupTable,
    fits_broadcast,
    filter_by_keys,
    find_hot_keys,
)
from tickloom.operators.splits import is_random_test, find_time_split
from tickloom.schemas import BOOLEAN, DOUBLE, TEXT, build_schema
from tickloom.session import BROADCAST_BYTES_CONF, SLICE_ROWS_CONF


@pytest.fixture(scope="module")
def ticks(spark):
    """Ticks for a hot asset (sparse minutes, a dense minute, many duplicates of one timestamp) and a low-volume asset."""
    rng = random.Random(3)
    hours = (
        [rng.uniform(0, 30) for _ in range(600)]
        + [rng.uniform(5, 5.01) for _ in range(70)]
        + [9.0] * 300
    )
    rows = [
        make_tick(n, "HOT", hour, rng.random())
        for n, hour in enumerate(rng.sample(hours, len(hours)))
    ]
    return make_input_df(
        spark,
        "market_ticks",
        rows + [make_tick(-n, "QUIET", n, float(n)) for n in range(1, 6)],
    ).select("crypto", "ts_utc", "seq", "price_usd")


@pytest.fixture(scope="module")
def burst(spark):
    """2,000 ticks, mostly for one asset within a millisecond of the Unix epoch, with a few in other minutes."""
    return spark.range(-1000, 1000).selectExpr(
        "if(id % 200 = 7, 'QUIET', 'HOT') AS crypto",
        "timestamp_micros(if(id % 100 = 0, id * 1000000, id)) AS ts_utc",
        "id AS seq",
        "double(hash(id)) AS price_usd",
    )


def measure(rows, window):
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumn("partition_rows", F.count("*").over(unbounded_window))


def neighbours(rows, window):
    return rows.withColumns(
        {"back": lag("seq", 7).over(window), "ahead": lead("seq", 2).over(window)}
    )


@pytest.mark.parametrize("slice_size", [1, 6, 50])
def test_sliced_window_matches_unsliced_window(spark, ticks, slice_size):
    with settings(spark, {SLICE_ROWS_CONF: str(slice_size)}):
        sliced_df = apply_series_window(
            ticks, neighbours, find_hot_keys(ticks), before=7, after=2
        )
        assert_same_rows(sliced_df, apply_series_window(ticks, neighbours, HotKeys()))


def test_window_partition_size_is_bounded(ticks, strained):
    sizes = collect_column(
        apply_series_window(ticks, measure, find_hot_keys(ticks), before=7, after=2),
        "partition_rows",
    )
    assert len(sizes) == 671 + 5
    assert max(sizes) < 40 + 70 + 20


def test_burst_within_one_minute_is_sliced(burst, strained):
    sizes = collect_column(
        apply_series_window(burst, measure, find_hot_keys(burst), before=7, after=2),
        "partition_rows",
    )
    assert len(sizes) == 2000 and max(sizes) <= 5 * 40


@pytest.mark.parametrize("use_scratch", [True, False])
def test_sliced_burst_matches_unsliced_window(burst, strained, use_scratch):
    sliced_df = apply_series_window(
        burst,
        neighbours,
        find_hot_keys(burst),
        before=7,
        after=2,
        use_scratch=use_scratch,
    )
    assert get_physical_plan(sliced_df).count("Range (") == (1 if use_scratch else 3)
    assert_same_rows(sliced_df, apply_series_window(burst, neighbours, HotKeys()))


def test_row_numbers_and_asof_join_on_sliced_burst_match_unsliced(burst, strained):
    hot_keys = find_hot_keys(burst)
    probe_df = burst.select("crypto", "ts_utc")
    sparse_df = burst.filter("seq % 150 = 1")
    assert_same_rows(
        with_row_numbers(burst, hot_keys), with_row_numbers(burst, HotKeys())
    )
    assert_same_rows(
        *(
            join_nearest_values(probe_df, sparse_df, "price_usd", keys)
            for keys in (hot_keys, HotKeys())
        )
    )


def test_all_keys_are_split_when_hot_keys_exceed_limit(spark, ticks, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    with settings(spark, {SLICE_ROWS_CONF: "3"}):
        sliced_df = apply_series_window(
            ticks, neighbours, find_hot_keys(ticks), before=7, after=2
        )
        assert_same_rows(sliced_df, apply_series_window(ticks, neighbours, HotKeys()))


def test_find_hot_keys_ignores_null_keys(spark, strained):
    assert not find_hot_keys(
        make_input_df(
            spark, "market_ticks", [make_tick(n, None, n, 1.0) for n in range(100)]
        )
    )


def test_sliced_row_numbers_and_running_max_match_unsliced(ticks, strained):
    series_df = ticks.select("crypto", "ts_utc").distinct()
    assert_same_rows(
        with_row_numbers(series_df, find_hot_keys(series_df)),
        with_row_numbers(series_df, HotKeys()),
    )
    sliced_df, unsliced_df = (
        with_running_max(ticks, "ts_utc", "seq", "newest", keys)
        for keys in (find_hot_keys(ticks), HotKeys())
    )
    assert_same_rows(sliced_df, unsliced_df)


def test_broadcast_limit_counts_string_bytes(spark):
    with settings(spark, {BROADCAST_BYTES_CONF: "1000"}):
        assert fits_broadcast(
            create_local_df(spark, [{"link": "x" * 900}], build_schema(link=TEXT))
        )
        assert not fits_broadcast(
            create_local_df(spark, [{"link": "é" * 900}], build_schema(link=TEXT))
        )


def test_large_lookup_join_spreads_hot_key_across_partitions(spark, ticks, strained):
    names_df = create_local_df(
        spark, [{"crypto": "HOT", "name": "hot"}], build_schema(crypto=TEXT, name=TEXT)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = LookupTable(names_df, ["crypto"]).attach(
            ticks, spread_by=["seq"], how="left"
        )
        assert_same_rows(joined_df, ticks.join(names_df, "crypto", "left"))
        assert (
            max(
                collect_column(joined_df.groupBy(spark_partition_id()).count(), "count")
            )
            < ticks.count() / 2
        )


@pytest.mark.parametrize("listed", [0, 10])
def test_filter_by_keys(spark, ticks, monkeypatch, listed):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed)
    keys_df = create_local_df(
        spark, [{"crypto": "QUIET"}, {"crypto": "ABSENT"}], build_schema(crypto=TEXT)
    )
    assert_same_rows(
        filter_by_keys(ticks, keys_df, "crypto"), ticks.filter("crypto = 'QUIET'")
    )


@pytest.mark.parametrize("count, tied", [(1, 1), (5, 1), (11, 1), (100, 30)])
def test_time_split_has_microsecond_precision(spark, count, tied):
    timestamps = [at(microseconds=n // tied) for n in range(count)]
    split = find_time_split(
        make_input_df(
            spark, "market_ticks", [{"seq": 0, "ts_utc": ts} for ts in timestamps]
        )
    )
    assert split.cut == next(
        cutoff
        for cutoff in timestamps
        if 5 * sum(ts <= cutoff for ts in timestamps) >= 4 * count
    )


def test_random_split_depends_on_seed_not_row_order(ticks):
    def get_holdout_ids(rows, seed):
        return set(collect_column(rows.filter(is_random_test(seed)), "seq"))

    assert (
        get_holdout_ids(ticks, 42)
        == get_holdout_ids(ticks.orderBy(desc("seq")).repartition(5), 42)
        != get_holdout_ids(ticks, 43)
    )


def test_moments_are_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=500)
    rows = [
        {"x": 1e9 + delta, "flat": 0.1, "y": 3 * delta, "half": bool(n % 2)}
        for n, delta in enumerate(noise)
    ]
    df = create_local_df(
        spark, rows, build_schema(x=DOUBLE, flat=DOUBLE, y=DOUBLE, half=BOOLEAN)
    )
    moments_by_group = compute_moments_by_group(df, ["x", "flat", "y"], "half")
    model = (moments_by_group[False] + moments_by_group[True]).ridge(["x", "flat"], "y")
    assert model.scales == [pytest.approx(noise.std(), rel=1e-6), 1.0]
    assert model.weights == [pytest.approx(3 * noise.std() * 500 / 501, rel=1e-6), 0.0]


def test_logistic_fit_converges_on_separable_examples(spark):
    rows = [{"x": float(n) ** 3, "up": n > 190} for n in range(200)]
    examples_df = create_local_df(spark, rows, build_schema(x=DOUBLE, up=BOOLEAN))
    model = fit_logistic(examples_df, ["x"], "up")
    scored_rows = records(examples_df.withColumn("z", model.predict()))
    residuals = np.array(
        [1 / (1 + np.exp(-row["z"])) - row["up"] for row in scored_rows]
    )
    scaled_x = np.array(
        [(row["x"] - model.means[0]) / model.scales[0] for row in scored_rows]
    )
    assert [residuals.sum(), residuals @ scaled_x + model.weights[0]] == pytest.approx(
        [0, 0], abs=1e-8
    )
    assert fit_logistic(examples_df.filter("up"), ["x"], "up") is None
