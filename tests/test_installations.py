"""Tests for CSV and status file parsing, using Python's standard CSV and JSON parsers as the reference."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from statistics import fmean

from tests.support import assert_same_rows, read_rows, records
from tests.test_payloads import parse_json_body
from tickloom.plans.installations.status import COUNTED_TABLES

csv.field_size_limit(10_000_000)


def parse_csv_rows(body: str) -> list[dict]:
    """Parse CSV text into dicts keyed by header. An unclosed quote is detected because it consumes the appended sentinel."""
    text = body.removeprefix("\ufeff").lstrip("\r\n")
    separator = ";" if ";" in text.partition("\n")[0] else ","
    *rows, last_row = (
        row
        for row in csv.reader(
            io.StringIO(text + "\nEND", newline=""), delimiter=separator
        )
        if row
    )
    if last_row != ["END"] or any(len(row) > len(rows[0]) for row in rows):
        return []
    return [
        dict.fromkeys(rows[0])
        | {name: value or None for name, value in zip(rows[0], row)}
        for row in rows[1:]
    ]


def pick(row: dict, *aliases: str, default: str | None = None) -> str | None:
    return next((row[alias] for alias in aliases if alias in row), default)


def parse_csv_timestamp(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(Z|[+-]\d\d:\d\d)?", text or ""
    )
    try:
        return match and datetime.strptime(
            " ".join(match.groups("Z")), "%Y-%m-%d %H:%M:%S %z"
        ).astimezone(timezone.utc)
    except ValueError:
        return None


def parse_csv_number(text: str | None) -> float | None:
    try:
        return (
            float(text)
            if re.fullmatch(r"[-+.\deE]+", text or "") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def parse_csv_symbol(text: str | None) -> str | None:
    return text and text.strip().upper()


def folders(data_dir: str) -> dict[str, dict[str, str]]:
    files_by_folder = {}
    for file in read_rows(data_dir, "live_files"):
        files_by_folder.setdefault(file["folder"], {})[file["file_name"]] = file["body"]
    return files_by_folder


def test_loads_market_csv_files(answer, data_dir):
    expected = []
    for folder, files in folders(data_dir).items():
        for name in ("market_history.csv", "market_latest.csv"):
            for record_no, row in enumerate(
                parse_csv_rows(files.get(name, "")), start=1
            ):
                required_values = {
                    "ts_utc": parse_csv_timestamp(row.get("ts_utc")),
                    "crypto": parse_csv_symbol(row.get("crypto")),
                    "price_usd": parse_csv_number(
                        pick(row, "close", "price_usd", "price", "close_usd")
                    ),
                }
                optional_fields = (
                    "mktcap_usd",
                    "volume_24h_usd",
                    "pct_change_1h",
                    "pct_change_24h",
                )
                expected.append(
                    {
                        "folder": folder,
                        "file_name": name,
                        "record_no": record_no,
                        "usable": None not in required_values.values(),
                    }
                    | required_values
                    | {
                        field: parse_csv_number(row.get(field))
                        for field in optional_fields
                    }
                    | {
                        "source": row.get("source"),
                        "fetched_at_utc": parse_csv_timestamp(
                            row.get("fetched_at_utc")
                        ),
                    }
                )
    assert_same_rows(answer("market_csv_load"), expected)


def test_loads_prediction_csv_files(answer, data_dir):
    expected = []
    for folder, files in folders(data_dir).items():
        history_rows = parse_csv_rows(files.get("predictions_history.csv", ""))
        name = "predictions_history.csv" if history_rows else "predictions_latest.csv"
        expected += [
            {
                "folder": folder,
                "record_no": record_no,
                "file_name": name,
                "ts_utc": parse_csv_timestamp(row.get("ts_utc")),
                "crypto": parse_csv_symbol(row.get("crypto")),
                "yhat": parse_csv_number(pick(row, "yhat", "prediction")),
                "yhat_type": pick(row, "yhat_type", "target"),
                "model_name": row.get("model_name"),
            }
            for record_no, row in enumerate(
                parse_csv_rows(files.get(name, "")), start=1
            )
        ]
    assert_same_rows(answer("prediction_csv_load"), expected)


def test_standardizes_news_csv_files(answer, data_dir):
    timestamp_aliases = (
        "ts_utc",
        "timestamp_utc",
        "timestamp",
        "published",
        "published_at",
        "time",
        "date",
    )
    expected = [
        {
            "folder": folder,
            "record_no": record_no,
            "ts_utc": parse_csv_timestamp(pick(row, *timestamp_aliases)),
            "source": pick(row, "source", "publisher", "site", "domain"),
            "crypto": parse_csv_symbol(pick(row, "crypto", default="ALL")),
            "title": pick(row, "title", "headline", "name", default=""),
            "link": pick(row, "link", "url", "href", default=""),
            "sentiment": parse_csv_number(row.get("sentiment")),
        }
        for folder, files in folders(data_dir).items()
        for record_no, row in enumerate(
            parse_csv_rows(files.get("news_latest.csv", "")), start=1
        )
    ]
    assert_same_rows(answer("news_csv_standardize"), expected)


def test_system_report(answer, data_dir):
    expected = []
    for folder, files in folders(data_dir).items():
        status = parse_json_body(files.get("status.json")) or {}
        timestamps = (status.get(key) for key in ("ts_utc", "updated_at_utc"))
        row = {
            "folder": folder,
            "updated_at": next(
                (ts for ts in timestamps if isinstance(ts, str) and ts), None
            ),
        }
        for table in COUNTED_TABLES:
            reported_count = status.get(f"{table}_rows")
            body = files.get(f"{table}.csv")
            parsed_count = None if body is None else len(parse_csv_rows(body))
            row[f"{table}_rows"] = (
                reported_count
                if type(reported_count) is int and reported_count
                else parsed_count
            )
        expected.append(row)
    assert_same_rows(answer("system_report"), expected)


def test_prediction_accuracy_per_installation(answer):
    prices, predictions_by_asset = {}, {}
    for row in records(answer("market_csv_load"), "record_no"):
        if row["usable"] and row["file_name"] == "market_history.csv":
            prices.setdefault((row["folder"], row["crypto"]), {})[row["ts_utc"]] = row[
                "price_usd"
            ]
    for row in records(answer("prediction_csv_load"), "record_no"):
        if row["ts_utc"] and row["crypto"] not in (None, "", "ALL"):
            key = row["ts_utc"], row["model_name"], row["yhat_type"]
            predictions_by_asset.setdefault((row["folder"], row["crypto"]), {})[key] = (
                row["yhat"]
            )

    expected = []
    for (folder, crypto), predictions in predictions_by_asset.items():
        series = sorted(prices.get((folder, crypto), {}).items())
        actuals = {
            ts: next_price / price - 1
            for (ts, price), (_, next_price) in pairwise(series)
            if price
        }
        window_start = max(ts for ts, *_ in predictions) - timedelta(hours=72)
        window_pairs = [
            (yhat, actuals.get(ts))
            for (ts, *_), yhat in predictions.items()
            if ts >= window_start
        ]
        valid_pairs = [pair for pair in window_pairs if None not in pair]
        expected.append(
            {
                "folder": folder,
                "crypto": crypto,
                "points_in_window": len(window_pairs),
                "evaluated": len(valid_pairs),
                "hit_rate": (
                    fmean(yhat * actual > 0 for yhat, actual in valid_pairs)
                    if valid_pairs
                    else None
                ),
                "mae": (
                    fmean(abs(yhat - actual) for yhat, actual in valid_pairs)
                    if valid_pairs
                    else None
                ),
            }
        )
    assert_same_rows(answer("installation_track_records"), expected)
