"""Check feed parsing and payload quarantine against Python's standard XML and JSON parsers."""

from __future__ import annotations

import hashlib
import json
import math
import re
from xml.etree import ElementTree

from tests.support import assert_same_rows, read_rows


def parse_rss_items(body: str | None) -> list | None:
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    return root.findall("channel/item") if root.tag == "rss" else []


def parse_json_body(body: str | None) -> dict | None:
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_items(data_dir: str) -> list[dict]:
    return [
        {
            "poll_id": feed["poll_id"],
            "item_no": item_no,
            "run_ts": feed["run_ts"],
            "source": feed["source"],
            "title": " ".join(item.findtext("title", "").split()),
            "link": " ".join(item.findtext("link", "").split()),
            "summary": " ".join(item.findtext("description", "").split()),
            "within_limit": item_no <= 50,
        }
        for feed in sorted(
            read_rows(data_dir, "feed_documents"), key=lambda feed: feed["poll_id"]
        )
        for item_no, item in enumerate(parse_rss_items(feed["body"]) or [], start=1)
    ]


def test_feed_items(answer, data_dir):
    assert_same_rows(answer("feed_document_items"), expected_items(data_dir))


def test_feed_ingest(answer, data_dir):
    seen_links = {row["link"] for row in read_rows(data_dir, "news_history")}
    valences = {
        row["word"]: row["valence"] for row in read_rows(data_dir, "sentiment_lexicon")
    }
    rules = sorted(read_rows(data_dir, "tag_rules"), key=lambda rule: rule["rule_id"])
    expected = []
    for item in expected_items(data_dir):
        if not item["within_limit"] or (item["link"] and item["link"] in seen_links):
            continue
        seen_links.add(item["link"])
        text = f"{item['title']} {item['summary']}".lower()
        valence_sum = sum(valences.get(word, 0) for word in re.findall("[a-z]+", text))
        tags = (
            rule["crypto"]
            for rule in rules
            if re.search(rf"(?<!\w){re.escape(rule['keyword'].lower())}(?!\w)", text)
        )
        expected.append(
            {
                name: item[name]
                for name in ("poll_id", "item_no", "source", "title", "link")
            }
            | {
                "ts_utc": item["run_ts"],
                "crypto": next(tags, "ALL"),
                "sentiment": round(
                    valence_sum / math.sqrt(valence_sum * valence_sum + 15), 4
                ),
                "id": hashlib.md5(
                    f"{item['link']}||{item['title']}".encode()
                ).hexdigest(),
            }
        )
    assert_same_rows(answer("news_feed_ingest"), expected)


def snapshot_reason(row: dict) -> str | None:
    if row["http_status"] != 200:
        return {None: "no_response", 403: "rate_limited", 429: "rate_limited"}.get(
            row["http_status"], "http_error"
        )
    return "bad_body" if parse_json_body(row["body"]) is None else None


def chart_reason(row: dict) -> str | None:
    chart = parse_json_body(row["body"])
    if chart is None:
        return "bad_body"
    return (
        None if isinstance(chart.get("prices"), list) and chart["prices"] else "no_data"
    )


def feed_reason(row: dict) -> str | None:
    items = parse_rss_items(row["body"])
    if items is None:
        return "bad_body"
    return None if items else "no_data"


def test_quarantine(answer, data_dir):
    payload_specs = [
        ("snapshot", "price_snapshots", "fetch_id", "fetched_at_utc", snapshot_reason),
        ("chart", "chart_payloads", "payload_id", "fetched_at_utc", chart_reason),
        ("feed", "feed_documents", "poll_id", "run_ts", feed_reason),
    ]
    expected = [
        {
            "kind": kind,
            "landed_id": row[id_col],
            "landed_at": row[timestamp_col],
            "source": row["source"],
            "reason": get_reason(row),
            "body_chars": None if row["body"] is None else len(row["body"]),
        }
        for kind, table, id_col, timestamp_col, get_reason in payload_specs
        for row in read_rows(data_dir, table)
        if get_reason(row)
    ]
    assert_same_rows(answer("failed_fetch_quarantine"), expected)
