"""Tests that the CLI dispatches to jobs, streams and queries and forwards their options."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import collect_column, make_tick, write_tables
from tickloom.cli import build_parser, main
from tickloom.sources.workspace import Workspace


@pytest.fixture
def ticks_dir(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        market_ticks=[make_tick(n, "A", n, 1.0 + n % 5) for n in range(100)],
    )


def test_query_receives_option(ticks_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "price_history_window",
                "--data-dir",
                ticks_dir,
                "--hours",
                "24",
                "--save-to",
                output_path,
            ]
        )
        == 0
    )
    assert pq.read_table(output_path).num_rows == 25


def test_job_prints_its_report(ticks_dir, tmp_path, capsys):
    assert (
        main(
            [
                "train-model",
                "--history-dir",
                ticks_dir,
                "--model-dir",
                str(tmp_path),
                "--by-time",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["n_test"] == 18


def test_failed_job_sets_the_exit_status(ticks_dir, tmp_path):
    assert (
        main(
            [
                "predict",
                "--data-dir",
                ticks_dir,
                "--model-dir",
                ticks_dir,
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_invalid_option_prints_one_line_error(ticks_dir, tmp_path, capsys):
    assert (
        main(
            [
                "ingest-feeds",
                "--input-dir",
                ticks_dir,
                "--output-dir",
                str(tmp_path),
                "--scorer",
                "guess",
            ]
        )
        == 1
    )
    assert (
        "tickloom: The scorer must be one of lexicon, modifiers, rules"
        in capsys.readouterr().err
    )


def test_stream_processes_available_input(spark, ticks_dir, tmp_path):
    assert (
        main(
            [
                "start-market-upsert",
                "--input-dir",
                ticks_dir,
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        len(
            collect_column(
                Workspace(spark, str(tmp_path)).market_history.read(), "ts_utc"
            )
        )
        == 100
    )


def test_help_lists_the_jobs():
    assert "run-cycle" in build_parser().format_help()
