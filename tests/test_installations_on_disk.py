"""Tests that installation reports match for on-disk and table input, without loading whole CSV files into memory."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, replace

from tests.support import assert_same_rows, read_rows, settings, run_concurrently
from tickloom.catalog import QUERIES

REPORTS = (
    "installation_track_records",
    "prediction_csv_load",
    "market_csv_load",
    "news_csv_standardize",
    "system_report",
    "status_badges",
)
WHOLE_FILE_BYTES = 2000


@pytest.fixture(scope="module")
def from_disk(spark, awkward_dir, tmp_path_factory) -> dict:
    """Run every report on files written to disk. CSVs are padded with blank lines to exceed Spark's whole-file read limit."""
    root = tmp_path_factory.mktemp("on disk")
    for file in read_rows(awkward_dir, "live_files"):
        padding = (
            "\n" * WHOLE_FILE_BYTES
            if file["body"] and file["file_name"].endswith(".csv")
            else ""
        )
        (root / file["folder"]).mkdir(parents=True, exist_ok=True)
        (root / file["folder"] / file["file_name"]).write_bytes(
            (file["body"] + padding).encode()
        )

    def run_report(name: str):
        relative_folder = replace("folder", lit(f"file:{root}/"))
        return (
            QUERIES[name](spark, str(root))
            .withColumn("folder", relative_folder)
            .toArrow()
        )

    with settings(
        spark, {"spark.sql.sources.binaryFile.maxLength": str(WHOLE_FILE_BYTES)}
    ):
        return run_concurrently(run_report, REPORTS)


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_disk_matches_report_from_table(
    spark, awkward_dir, from_disk, name
):
    expected = QUERIES[name](spark, awkward_dir).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(from_disk[name].result().cast(expected.schema), expected)


def test_empty_folder_returns_no_rows(spark, tmp_path):
    futures = run_concurrently(
        lambda name: QUERIES[name](spark, str(tmp_path)).count(), REPORTS
    )
    assert [future.result() for future in futures.values()] == [0] * len(REPORTS)
