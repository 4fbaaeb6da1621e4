"""Published tables commit atomically, and scratch tables use the cluster's configured shared folder."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.support import at, collect_column, make_input_df, make_tick
from tickloom.plans.market.ingest import merge_market_rows
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.sources import published
from tickloom.sources.files import Location
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import materialize, get_shared_folder


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "ticks"), INPUT_SCHEMAS["market_ticks"], split_by="ts_utc"
    )


@pytest.fixture
def rows(spark):
    return lambda *ticks: make_input_df(spark, "market_ticks", list(ticks))


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().columns == table.schema.names
    assert table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.replace(
        rows(
            make_tick(1, "A", 0, 1.0),
            make_tick(2, "A", 24, 2.0),
            make_tick(3, "A", None, 3.0),
        )
    )
    [first_day_folder] = table.folders({str(at(0).date())})
    table.upsert(
        rows(make_tick(4, "A", 24, 4.0), make_tick(5, "A", None, 5.0)),
        merge_market_rows,
    )
    assert collect_column(table.read(), "price_usd", "seq") == [1.0, 4.0, 5.0]
    assert first_day_folder in table.folders()


def test_failed_write_preserves_previous_version(table, rows):
    table.replace(rows(make_tick(1, "A", 0, 1.0)))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(
            table.read().withColumn(
                "source", raise_error("disk on fire").cast("string")
            )
        )
    assert collect_column(table.read(), "seq") == [1]


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    table.replace(rows(make_tick(1, "A", 0, 1.0)))
    snapshot_df, [snapshot_folder] = table.read(), table.folders()
    table.replace(snapshot_df.withColumn("seq", col("seq") + 1))
    assert (
        collect_column(snapshot_df, "seq"),
        collect_column(table.read(), "seq"),
    ) == ([1], [2])
    assert table.superseded() == [str(Path(snapshot_folder).parent)]


def test_commit_markers_make_appends_idempotent_per_writer(table, rows):
    markers = [
        CommitMarker("one", 0),
        CommitMarker("one", 0),
        CommitMarker("one", 1),
        CommitMarker("two", 0),
        CommitMarker("one", 1),
        CommitMarker("two", 1),
        None,
    ]
    for seq, marker in enumerate(markers):
        table.append(rows(make_tick(seq, "A", 0, 1.0)), marker)
    assert collect_column(table.read(), "seq", "seq") == [0, 2, 3, 5, 6]


def test_partition_compaction_preserves_commit_markers(table, rows, monkeypatch):
    monkeypatch.setattr(published, "MAX_FOLDERS_PER_PART", 2)
    for seq in (0, 1, 2, 2):
        table.append(rows(make_tick(seq, "A", 0, 1.0)), CommitMarker("stream", seq))
    assert len(table.folders()) == 1
    assert collect_column(table.read(), "seq", "seq") == [0, 1, 2]


def test_replace_with_no_rows_truncates_table(table, rows):
    table.replace(rows(make_tick(1, "A", 0, 1.0)))
    table.replace(rows())
    assert table.exists() and table.read().isEmpty()


def test_existing_commit_cannot_be_overwritten(spark, tmp_path):
    commit_file = Location(spark, tmp_path) / "commit.json"
    commit_file.publish_json({"by": "first"})
    with pytest.raises(FileExistsError):
        commit_file.publish_json({"by": "second"})
    assert commit_file.read_json() == {"by": "first"}


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_configured_shared_folder():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_row_count_and_write_metrics_are_correct_without_rescan(table, rows):
    table = replace(table, counted=True)
    metric_conditions = {"dear": col("price_usd") > 1}
    initial_df = rows(
        make_tick(1, "A", 0, 1.0),
        make_tick(2, "A", 24, 2.0),
        make_tick(3, "A", None, None),
    )
    assert table.append(initial_df, CommitMarker("w", 0), tally=metric_conditions) == {
        "rows": 3,
        "dear": 1,
    }
    assert table.append(initial_df, CommitMarker("w", 0), tally=metric_conditions) == {
        "rows": 3,
        "dear": 1,
    }
    assert table.append(
        initial_df.filter("seq > 9").distinct(), tally=metric_conditions
    ) == {"rows": 0, "dear": 0}
    table.upsert(
        rows(
            make_tick(4, "A", 24, 4.0),
            make_tick(5, "B", 24, 5.0),
            make_tick(6, "A", 48, 6.0),
        ),
        merge_market_rows,
    )
    assert table.read().count() == 5
    with mock.patch.object(Table, "read", side_effect=AssertionError):
        assert table.count() == 5
        table.replace(initial_df.limit(1))
        assert table.count() == 1


def test_hourly_upsert_appends_new_hour_and_rewrites_only_refetched_hour(table, rows):
    table = replace(table, merges_by_hour=True, counted=True)
    table.replace(
        rows(
            make_tick(1, "A", 0, 1.0),
            make_tick(2, "A", 1, 2.0),
            make_tick(3, "A", None, 3.0),
        )
    )
    [initial_folder] = table.folders({str(at(0).date())})
    table.upsert(
        rows(make_tick(4, "A", 2, 4.0), make_tick(5, "B", 2.5, 5.0)), merge_market_rows
    )
    table.upsert(
        rows(make_tick(6, "A", 2, 6.0), make_tick(7, "A", None, 7.0)), merge_market_rows
    )
    assert (
        initial_folder in table.folders()
        and len(table.folders()) == 3
        and table.count() == 5
    )
    assert collect_column(table.read(), "price_usd", "ts_utc") == [
        1.0,
        2.0,
        6.0,
        5.0,
        7.0,
    ]
