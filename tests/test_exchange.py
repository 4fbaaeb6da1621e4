"""Tests for data import and export: CSV histories, external feature tables, CSV exports and status reports."""

from __future__ import annotations

import csv
import math
import random
from collections import defaultdict
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    collect_column,
    make_input_df,
    read_rows,
    records,
    settings,
    write_tables,
)
from tests.test_installations import (
    parse_csv_number,
    parse_csv_timestamp,
    parse_csv_rows,
    folders,
    pick,
)
from tests.test_jobs import PRICE_MODEL, make_response
from tickloom.plans.installations.migration import import_installations
from tickloom.plans.installations.status import status_badges, system_report
from tickloom.plans.models.external import PREDICTIONS, score_feature_table
from tickloom.plans.workflows.handoff import LAYOUTS, export_outputs
from tickloom.plans.workflows.live import run_cycle
from tickloom.plans.workflows.run_status import report_stages
from tickloom.schemas import MARKET_ROW_SCHEMA, NEWS_ITEM_SCHEMA, PREDICTION_SCHEMA
from tickloom.sources.csv_files import (
    parse_file_records,
    detect_separator,
    read_text_lines,
)
from tickloom.sources.csv_tables import MARKET_CSV_LAYOUT
from tickloom.sources.csv_text import parse_csv_records
from tickloom.sources.files import Location
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace


def get_latest_responses(answer) -> list[dict]:
    return list(
        {
            row["crypto"]: row
            for row in records(answer("snapshot_payload_rows"), "fetch_id")
        }.values()
    )


def expected_prediction_history(answer, data_dir) -> list[dict]:
    combined = [
        *records(run_sql_definition("prediction_history_compact", data_dir)),
        *records(answer("hourly_live_cycle")),
    ]
    return list(
        {
            (row["ts_utc"], row["crypto"], row["model_name"], row["yhat_type"]): row
            for row in combined
        }.values()
    )


def test_stage_report(answer, data_dir):
    latest_by_stage = {
        "market": get_latest_responses(answer),
        "predict": records(answer("hourly_live_cycle")),
        "news": records(answer("news_feed_ingest")),
    }
    history_counts = {
        "market": len(answer("market_snapshot_ingest")),
        "predict": len(expected_prediction_history(answer, data_dir)),
    }
    expected = [
        {
            "stage": stage,
            "badge": "OK" if stage == "predict" else "UPDATED",
            "newest_ts": max(row["ts_utc"] for row in rows),
            "latest_rows": len(rows),
            "history_rows": history_counts.get(stage),
        }
        for stage, rows in latest_by_stage.items()
    ]
    assert answer("run_status_report")["last_run"].null_count == 0
    assert_same_rows(answer("run_status_report").drop_columns("last_run"), expected)


def test_output_folder_reports_skip_corrupt_records(spark, tmp_path):
    tables = {
        "assets": [{"crypto": "A", "coin_id": "a"}],
        "model_bundles": [PRICE_MODEL | {"coefficients": []}],
    }
    output_dir = str(tmp_path / "out")
    responses = [make_response(1, 0, 1), make_response(2, 1, 2)]
    run_cycle(
        spark,
        write_tables(tmp_path / "in", price_snapshots=responses, **tables),
        output_dir,
    )
    [summary] = records(system_report(spark, output_dir))
    assert (summary["market_history_rows"], summary["market_latest_rows"]) == (2, 1)
    assert collect_column(status_badges(spark, output_dir), "badge") == ["FAILED"]

    Workspace(spark, output_dir).record_status(
        "market", ok=None, market_latest_rows=7, market_history_rows=0
    )
    Path(output_dir, "status/market/cut-off.json").write_text('{"ok": tr')
    rows = records(report_stages(spark, output_dir).drop("last_run"), "stage")
    assert [tuple(row.values()) for row in rows] == [
        ("market", "UPDATED", at(1), 7, 2),
        ("news", "UPDATED", None, 0, None),
        ("predict", "FAILED", None, None, None),
    ]


def test_exported_records(answer, data_dir):
    latest_news = records(answer("news_feed_ingest"))
    exported = answer("live_outputs_csv_handoff")
    tables = {
        "market_latest": (get_latest_responses(answer), MARKET_ROW_SCHEMA),
        "predictions_latest": (records(answer("hourly_live_cycle")), PREDICTION_SCHEMA),
        "predictions_history": (
            expected_prediction_history(answer, data_dir),
            PREDICTION_SCHEMA,
        ),
        "news_latest": (latest_news, NEWS_ITEM_SCHEMA),
        "news_history": (
            latest_news + read_rows(data_dir, "news_history"),
            NEWS_ITEM_SCHEMA,
        ),
    }

    def to_export_value(value: object, time_format: str) -> object:
        if isinstance(value, float):
            return value if math.isfinite(value) else None
        return (
            format(value, "" if isinstance(value, str) else time_format) or None
            if value
            else None
        )

    expected = [
        dict.fromkeys(exported.column_names)
        | {"table_name": name}
        | {
            key: to_export_value(
                row.get(key), "%F %T+00:00" if schema is PREDICTION_SCHEMA else "%FT%TZ"
            )
            for key in schema.names
        }
        for name, (rows, schema) in tables.items()
        for row in rows
    ]
    features = [
        row for row in records(exported) if row["table_name"] == "features_latest"
    ]
    expected_ma_6 = {
        row["crypto"]: row["ma_6"] for row in records(answer("hourly_live_cycle"))
    }
    assert {row["crypto"]: row["ma_6"] for row in features} == expected_ma_6
    assert_same_rows(exported, expected + features)
    assert exported.column_names[:10] == [
        *("table_name", "ts_utc", "crypto", "source", "fetched_at_utc"),
        *("yhat_type", "model_name", "title", "link", "id"),
    ]


def test_empty_tables_are_exported_with_header_only(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    for name, folder in export_outputs(spark, str(tmp_path))["folders"].items():
        [file] = Path(folder).glob("*.csv")
        assert list(csv.reader(file.read_text().splitlines())) == [
            getattr(workspace, LAYOUTS[name]).schema.names
        ]


def test_imported_history(answer, data_dir):
    file_ids = {
        (file["folder"], file["file_name"]): file["file_id"]
        for file in read_rows(data_dir, "live_files")
    }
    usable_rows = [row for row in records(answer("market_csv_load")) if row["usable"]]
    prices_by_key = defaultdict(dict)
    latest_by_key = {}
    for row in sorted(
        usable_rows,
        key=lambda row: (file_ids[row["folder"], row["file_name"]], row["record_no"]),
    ):
        prices_by_key[row["crypto"], row["ts_utc"]][row["folder"]] = row["price_usd"]
        latest_by_key[row["crypto"], row["ts_utc"]] = {
            name: row[name] for name in ["folder", *MARKET_ROW_SCHEMA.names]
        }
    expected = [
        latest_by_key[key]
        | {
            "installations": len(prices),
            "min_price": min(prices.values()),
            "max_price": max(prices.values()),
        }
        for key, prices in prices_by_key.items()
    ]
    assert_same_rows(answer("installation_history_import"), expected)


def test_live_cycle_resumes_from_imported_history(spark, tmp_path):
    files = {
        "one site/market_history.csv": "ts_utc;crypto;close\n"
        + "2025-03-08 00:00:00;a;1\n" * 20
        + "soon;a;1\n",
        "two/market_history.csv": 'crypto,price\nA,"1\n',
        "two/market_latest.csv": "ts_utc,crypto,price\n2025-03-08T00:00:00Z,A,3\n",
        "zero+%/market_latest.csv": "",
    }
    for name, body in files.items():
        (tmp_path / "sites" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "sites" / name).write_text(body)
    workspace = Workspace(spark, str(tmp_path / "out"))
    for _ in range(2):
        import_installations(spark, str(tmp_path / "sites"), str(workspace.folder))
    [quote] = records(workspace.read("imported_quotes"))
    assert [quote[name] for name in ("price_usd", "installations", "min_price")] == [
        3.0,
        2,
        1.0,
    ]
    assert collect_column(workspace.read("quarantine/import_records"), "record_no") == [
        21
    ]
    quarantined_folders = collect_column(
        workspace.read("quarantine/import_files"), "folder", "folder"
    )
    assert quarantined_folders == [
        f"file:{tmp_path}/sites/{name}" for name in ("two", "zero+%")
    ]

    tables = {
        "assets": [{"crypto": "A", "coin_id": "a"}],
        "model_bundles": [PRICE_MODEL],
    }
    input_dir = write_tables(
        tmp_path / "in", price_snapshots=[make_response(1, 1, 6)], **tables
    )
    run_cycle(spark, input_dir, str(workspace.folder))
    assert collect_column(workspace.features_latest.read(), "return_1h") == [1.0]


def test_large_csv_history_is_read_in_parallel_preserving_record_order(spark, tmp_path):
    lines = (f'2025-03-08T00:00:00Z,"A",{index}\r\n' for index in range(5000))
    (tmp_path / "market_history.csv").write_text(
        "\N{BYTE ORDER MARK}ts_utc,crypto,price\r\n" + "".join(lines)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert (
            len(
                MARKET_CSV_LAYOUT.read_file(
                    Location(spark, tmp_path / "market_history.csv")
                ).inputFiles()
            )
            > 5
        )
        ticks = records(load(spark, str(tmp_path), "market_ticks"), "seq")
    assert [(row["seq"], row["price_usd"]) for row in ticks] == [
        (index + 1, index) for index in range(5000)
    ]


@pytest.mark.parametrize("separator, line_end", [(",", "\n"), (";", "\r\n")])
def test_multiline_fields_are_read_in_parallel(spark, tmp_path, separator, line_end):
    notes = [
        "plain",
        '"two\nlines"',
        '5" disk',
        '"a\r\n\n""b"",;\n"',
        '"\n"',
        '""',
        '"x\n1,y;z\nend"',
        '"é"',
    ]
    rows = [
        [str(index), notes[index % 8], notes[index % 7]][: 3 if index % 11 else 2]
        for index in range(3000)
    ]
    rows[1500][1] = '"' + "longer than a block\n" * 1500 + '"'
    lines = (
        separator.join(row) + line_end * (1 if index % 5 else 2)
        for index, row in enumerate(rows)
    )
    path = tmp_path / "notes.csv"
    columns = ["id", "note", "more"]
    path.write_bytes(
        (
            line_end + separator.join(columns) + line_end + "".join(lines).rstrip()
        ).encode("utf-8-sig")
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        actual_df = parse_file_records(
            read_text_lines(Location(spark, path)), {name: [name] for name in columns}
        ).drop("file")
    assert len(actual_df.inputFiles()) > 5
    with path.open(encoding="utf-8-sig", newline="") as csv_file:
        _, *expected = filter(None, csv.reader(csv_file, delimiter=separator))
    assert [list(row.values()) for row in records(actual_df, "record_no")] == [
        [record_no, *(field or None for field in [*row, ""][:3])]
        for record_no, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("last, count", [("2,c", 2), ('2,"c', 0), ('2,"c\nd",e', 0)])
def test_multiline_csv_yields_records_only_when_well_formed(
    spark, tmp_path, last, count
):
    (tmp_path / "notes.csv").write_text(f'id,note\n1,"a\nb"\n{last}\n')
    assert (
        parse_file_records(
            read_text_lines(Location(spark, tmp_path / "notes.csv")), {"id": ["id"]}
        ).count()
        == count
    )


@pytest.mark.parametrize("quotes", [['"x"', '""'], ['"', '"', '"x\n"']])
def test_csv_file_parser_matches_text_column_parser(spark, tmp_path, quotes):
    # Fuzz both parsers with randomly generated files.
    rng = random.Random(len(quotes))
    columns = {name: [name] for name in "abc"}
    tokens = ["x", "é", " ", "  ", ",", ";", "\r", "\n", "\n", "\r\n", *quotes]
    headers = [
        "a,b,c\n",
        '\ufeff\r\n"c";a;b\r\n',
        "b\n",
        "",
        "c," + "long," * 20_000 + "a\n",
    ]
    sampled_headers = rng.choices(headers, [30, 30, 5, 5, 2], k=150)
    bodies = {
        f"{n}.csv": header + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for n, header in enumerate(sampled_headers)
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    files_df = make_input_df(
        spark,
        "live_files",
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )
    parsed_df = parse_csv_records(files_df, columns)
    expected = parsed_df.selectExpr(
        "file_name", "bigint(record_no) AS record_no", *columns
    ).toArrow()

    spark.sparkContext.setJobGroup(str(tmp_path), "reading many files")
    actual_df = parse_file_records(read_text_lines(Location(spark, tmp_path)), columns)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))) < 40
    assert_same_rows(
        actual_df.selectExpr(
            "substring_index(file, '/', -1) AS file_name", "record_no", *columns
        ),
        expected,
    )
    assert len(expected) > 200


def test_detects_separator_in_long_header(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("x" * 100_000 + ";y\n1,2")
    assert detect_separator(Location(spark, tmp_path / "wide.csv")) == ";"


@pytest.mark.parametrize("name", ["market_history.csv", "market_latest.csv"])
@pytest.mark.parametrize("folder", ["plain", "broken"])
def test_reads_edge_case_csv_files_from_disk(
    spark, tmp_path, awkward_dir, folder, name
):
    body = folders(awkward_dir)[folder][name]
    (tmp_path / name).write_bytes(body.encode())
    actual = records(
        MARKET_CSV_LAYOUT.read_file(Location(spark, tmp_path / name)), "record_no"
    )
    assert [(row["ts_utc"], row["price_usd"]) for row in actual] == [
        (
            parse_csv_timestamp(row.get("ts_utc")),
            parse_csv_number(pick(row, "close", "price")),
        )
        for row in parse_csv_rows(body)
    ]


def test_external_csv_feature_table_is_validated_and_scored(spark, tmp_path):
    bundle = PRICE_MODEL | {
        "features": ["price_usd", "ma_3"],
        "coefficients": [1.0, 10.0],
    }
    model_dir = write_tables(tmp_path / "in", model_bundles=[bundle])
    workspace = Workspace(spark, str(tmp_path / "out"))

    def score_csv(name: str, body: str | None) -> dict:
        if body is not None:
            (tmp_path / name).write_text(body)
        return score_feature_table(
            spark, model_dir, str(tmp_path / name), str(workspace.folder)
        )

    invalid_files = {
        "missing.csv": None,
        "blank.csv": "",
        "empty.csv": "price_usd,ma_3\n",
        "narrow.csv": "close\n1\n",
    }
    assert not any(score_csv(name, body)["ok"] for name, body in invalid_files.items())
    assert not (workspace.folder / PREDICTIONS).exists()

    validation = score_csv(
        "renamed.csv", "ref;close.usd;ma_3\na;1;2\nb;inf;\nc;nan;3\nd;4;0\n"
    )["check"]
    assert (validation["columns"], validation["missing"]) == (
        ["ref", "close.usd", "ma_3"],
        ["price_usd"],
    )
    assert (validation["extra"], len(validation["sample_rows"])) == (
        ["close.usd", "ref"],
        3,
    )
    rows = records(workspace.read(PREDICTIONS), "ref")
    assert [row["yhat"] for row in rows] == [21.0, 0.0, 30.0, 4.0]
    assert {(row["ts_utc"], row["crypto"], row["used_fallback"]) for row in rows} == {
        (None, "UNKNOWN", True)
    }

    score_csv(
        "reordered.csv",
        "ma_3,other,price_usd,crypto,ts_utc\n2,5,1,007,2025-03-08 02:00:00+02:00\n",
    )
    [row] = records(workspace.read(PREDICTIONS))
    assert (row["ts_utc"], row["crypto"], row["yhat"], row["used_fallback"]) == (
        at(0),
        "007",
        21.0,
        False,
    )
