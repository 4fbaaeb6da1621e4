"""Small synthetic test tables covering the edge cases that their schemas allow."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

from tests.support import at

INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf)
WORDS = (
    "gain",
    "GAIN",
    "loss",
    "hack",
    "hacked",
    "outage",
    "not",
    "never",
    "very",
    "mildly",
    "calm",
    "the",
    "market",
    "aaa",
    "$AAA,",
    "aaa_2",
    "éaaa",
    "𝒜aaa",
    "aaa²",
    "Hot Coin",
    "hot\xa0coin",
    "hot",
    "coin",
    "b.b",
    "bxb",
    "c++",
    "gaïn",
    "<b>gain</b>",
    "&amp;",
    "🚀",
    "市場",
)
TAG_RULES = (
    (9, "AAA", "aaa"),
    (2, "HOT", "Hot Coin"),
    (5, "B", "b.b"),
    (7, "C", "c++"),
)
VALENCES = {"gain": 1.9, "loss": -2.1, "hack": -0.2, "calm": 0.0}
SEPARATORS = (" ", " ", " ", "  ", "\t", "\n", "\xa0", "\u3000", ", ", ". ", "-")
PHRASES = {
    "idiom": {
        "to the moon": 2.8,
        "to the moon landing": -1.0,
        "moon dust": -2.8,
        "all time high": 2.6,
    }
    | {"not gain": 0.0, "but still": 1.0, "loss loss": -3.0},
    "emoji": {"🚀": 2.4, "📉": -1.8},
    "contrast": {"but": 0.0},
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables, with their rows shuffled."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    tables = {
        "market_ticks": ticks,
        "prediction_log": _generate_predictions(rng, ticks),
        "news_history": _generate_news(rng),
        "price_snapshots": _generate_snapshots(rng),
        "chart_payloads": _generate_charts(rng),
        "feed_documents": _generate_feeds(rng),
        "feed_entries": _generate_feed_entries(rng),
        "live_files": _generate_files(),
        "model_bundles": _generate_bundles(),
        "assets": [
            {"crypto": crypto, "coin_id": coin_id}
            for crypto, coin_id in [
                ("AAA", "a-coin"),
                ("TWIN", "a-coin"),
                ("HOT", "h.o't"),
                ("PEG", "peg"),
                ("GAP", None),
            ]
        ],
        "tag_rules": [
            {"rule_id": rule_id, "crypto": crypto, "keyword": keyword}
            for rule_id, crypto, keyword in TAG_RULES
        ],
        "sentiment_lexicon": [
            *({"word": word, "valence": valence} for word, valence in VALENCES.items()),
            *(
                {"word": word, "valence": 0.0, "modifier": "negate"}
                for word in ("not", "never")
            ),
            {"word": "very", "valence": 0.0, "modifier": "boost"},
            {"word": "mildly", "valence": 0.4, "modifier": "damp"},
        ],
        "sentiment_phrases": [
            {"phrase": phrase, "kind": kind, "valence": valence}
            for kind, valences in PHRASES.items()
            for phrase, valence in valences.items()
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _assign_sequence_numbers(
    rng: random.Random, rows: list[dict], copies: float = 0.05
) -> list[dict]:
    """Assign ``seq`` in rough event-time order, with some late arrivals, and duplicate a ``copies`` fraction of rows."""

    def simulate_arrival_time(row: dict) -> datetime:
        return (row["ts_utc"] or at(rng.uniform(0, 100))) + timedelta(
            hours=rng.choice([0] * 12 + [2, 3, 60])
        )

    sequenced_rows = [
        row | {"seq": n * n * 1000 - 5000}
        for n, row in enumerate(sorted(rows, key=simulate_arrival_time))
    ]
    return sequenced_rows + rng.sample(
        sequenced_rows, int(copies * len(sequenced_rows))
    )


def _generate_ticks(rng: random.Random) -> list[dict]:
    steady_timestamps = [at(rng.uniform(0, 120)) for _ in range(300)]
    burst_timestamps = [at(100, seconds=rng.uniform(0, 90)) for _ in range(130)]
    timestamps_by_crypto = {
        "HOT": steady_timestamps + burst_timestamps,
        "AAA": [at(hour) for hour in range(130) if rng.random() < 0.9],
        "PEG": [at(hour) for hour in range(20, 110)],
        "GAP": [at(hour) for hour in [*range(20), 92, 93, 94, *range(300, 700, 13)]],
        "ZERO": [at(hour, minutes=30) for hour in range(0, 200, 2)],
        "OLD": [
            datetime(1969, 12, 31, 20, 15, tzinfo=timezone.utc)
            + timedelta(minutes=50 * n)
            for n in range(12)
        ],
        "ONE": [at(50)],
        "HALF": [at(0), at(2.5)],
        "ALL": [at(hour) for hour in range(40, 75)],
        "": [at(hour) for hour in range(40, 50)],
    }
    rows = [{"crypto": "UNTIMED", "ts_utc": None, "price_usd": 1.0}]
    for crypto, timestamps in timestamps_by_crypto.items():
        price = rng.choice([0.02, 3.0, 1500.0])
        for ts in sorted(timestamps + rng.sample(timestamps, len(timestamps) // 15)):
            price = 0.9999 if crypto == "PEG" else price * math.exp(rng.gauss(0, 0.01))
            row = {
                "crypto": crypto,
                "ts_utc": ts,
                "price_usd": 0.0 if crypto == "ZERO" and rng.random() < 0.55 else price,
                "mktcap_usd": rng.choice([price * 1e9, 1e-7, *INVALID_NUMBERS]),
                "volume_24h_usd": rng.choice([12.0, None]),
                "pct_change_24h": rng.choice(
                    [rng.gauss(0, 3)] * 8 + list(INVALID_NUMBERS)
                ),
                "source": rng.choice(
                    [
                        "north",
                        "north",
                        ' so,"uth" ',
                        "two\r\nlines",
                        "back\\slash",
                        "#",
                        "",
                        None,
                    ]
                ),
                "fetched_at_utc": rng.choice(
                    [ts + timedelta(seconds=rng.uniform(0, 9000))] * 9 + [None]
                ),
            }
            if rng.random() < 0.08:
                corrupted_fields = {
                    "crypto": rng.choice([None, crypto.lower(), f"\xa0{crypto}\t"]),
                    "ts_utc": None,
                    "price_usd": rng.choice(INVALID_NUMBERS),
                }
                row.update([rng.choice(list(corrupted_fields.items()))])
            rows.append(row)
    return _assign_sequence_numbers(rng, rows)


def _generate_predictions(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = [
        {
            "crypto": rng.choice([tick["crypto"]] * 15 + ["UNKNOWN"]),
            "ts_utc": rng.choice([tick["ts_utc"]] * 12 + [at(rng.uniform(-5, 140))]),
            "yhat": rng.choice(
                [round(rng.gauss(0, 0.006), 6)] * 20 + [0.0, *INVALID_NUMBERS]
            ),
            "yhat_type": rng.choice(["return_1h_ahead"] * 6 + [None]),
            "model_name": rng.choice(["current"] * 4 + ["older", None]),
        }
        for tick in rng.choices(ticks, k=1400)
    ]
    return _assign_sequence_numbers(rng, rows)


def _generate_text(rng: random.Random) -> str | None:
    words = rng.choices(WORDS, k=rng.randint(1, 12))
    return rng.choice(
        ["".join(word + rng.choice(SEPARATORS) for word in words)] * 12
        + [None, "", " \n"]
    )


def _generate_link(rng: random.Random) -> str | None:
    link = f"https://news.example/{rng.choice([0] * 80 + list(range(200)))}"
    return rng.choice([link] * 10 + [f" {link}\n", link.upper(), None, "", " "])


def _generate_news(rng: random.Random) -> list[dict]:
    boundary_values = [n / 10 for n in range(-10, 11)] + [
        math.nextafter(n / 10, -2) for n in range(-10, 11)
    ]
    rows = [
        {
            "ts_utc": rng.choice(
                [
                    at(rng.randrange(-30, 128)),
                    at(rng.uniform(0, 128)),
                    at(100, seconds=30),
                    at(128),
                ]
            ),
            "source": rng.choice(["Daily", "Daily", "Night BULLETIN", "", None]),
            "crypto": rng.choice(
                [
                    "ALL",
                    "ALL",
                    " all",
                    "HOT",
                    "HOT",
                    "HOT",
                    "aaa\u3000",
                    "GAP",
                    "ZERO",
                    "NEW",
                    "",
                    None,
                ]
            ),
            "title": _generate_text(rng),
            "link": rng.choice(
                [
                    _generate_link(rng),
                    f"https://old.example/{n}",
                    f"https://old.example/{n}",
                ]
            ),
            "sentiment": rng.choice(
                [rng.uniform(-1, 1)] * 40
                + boundary_values
                + [1.5, -3.0, *INVALID_NUMBERS]
            ),
        }
        for n in range(700)
    ]
    return _assign_sequence_numbers(
        rng,
        [row | {"ts_utc": None} if rng.random() < 0.03 else row for row in rows],
        copies=0,
    )


def _generate_feed_entries(rng: random.Random) -> list[dict]:
    polls = [
        (at(hour), source)
        for hour in (1, 23.9, 24, 70)
        for source in ("Daily", "Weekly")
    ]
    return [
        {"entry_id": 3 * n, "run_ts": run_ts, "source": source}
        | {
            "title": _generate_text(rng),
            "link": _generate_link(rng),
            "summary": _generate_text(rng),
        }
        for n, (run_ts, source) in enumerate(
            rng.choices(polls, weights=[6, 1, 1, 1, 1, 1, 4, 1], k=320)
        )
    ]


def _generate_feeds(rng: random.Random) -> list[dict]:
    def make_element(name: str, text: str | None) -> str:
        return (
            ""
            if text is None
            else f"<{name}>{rng.choice([escape(text), f'<![CDATA[{text}]]>'])}</{name}>"
        )

    def make_items(count: int) -> str:
        fields = (
            {
                "title": _generate_text(rng),
                "link": _generate_link(rng),
                "description": _generate_text(rng),
            }
            for _ in range(count)
        )
        return "".join(
            f"<item>{''.join(make_element(*child) for child in item.items())}</item>"
            for item in fields
        )

    def make_feed(content: str) -> str:
        return f'<rss version="2.0">\n<channel><title>Channel</title><link>home</link>{content}</channel></rss>'

    bodies = [
        *(
            f'<?xml version="1.0" encoding="UTF-8"?>\n{make_feed(make_items(count))}\n'
            for count in (56, 50, 7)
        ),
        "\ufeff"
        + make_feed(
            "<item/><item>stray</item><item><title>first</title><title>second</title></item>"
        ),
        make_feed(
            '<item><title lang="en">a &amp;amp; <![CDATA[&amp; <b>]]> &#x1F680;<!-- no --> gain</title></item>'
        ),
        make_feed(
            '<item xmlns:m="urn:m"><m:title>no</m:title><extra><title>no</title></extra><title>007</title></item>'
        ),
        f'<!-- first --><!DOCTYPE rss SYSTEM "feed.dtd">{make_feed(make_items(2))}<!-- last -->',
        f"<rss><channel>{make_items(2)}</channel><channel/><channel>{make_items(1)}<x>{make_items(1)}</x></channel></rss>",
        f"<feed><channel>{make_items(1)}</channel></feed>",
        """<!DOCTYPE rss [<!ENTITY n "Hot &amp; coin"><!ENTITY none ''><!ENTITY n "second">]>"""
        + make_feed("<item><title>&n;&none; gain <![CDATA[&n;]]> &lt;</title></item>"),
        '<!DOCTYPE rss [<!ENTITY loop "a &loop;">]>'
        + make_feed("<item><title>&loop;</title></item>"),
        '<!DOCTYPE rss [<!ENTITY outside SYSTEM "feed.txt">]>'
        + make_feed("<item><title>&outside;</title></item>"),
        make_feed(
            "<ITEM><title>no</title></ITEM><item><Title>no</Title><title><![CDATA[<Title>]]></title><LINK/></item>"
        ),
        f"<RSS><channel>{make_items(1)}</channel></RSS>",
        make_feed(make_items(2)) + "junk",
        make_feed(make_items(2)) + "<rss/>",
        make_feed(make_items(2))[:-3],
        ' <?xml version="1.0"?>' + make_feed(make_items(1)),
        make_feed("<item><title>&nbsp;</title></item>"),
        make_feed(""),
        "<html><body>Back soon<br/></body></html>",
        "<html><body>Back soon<br></body></html>",
        "plain text",
        " ",
        "",
        None,
    ]
    return [
        {"poll_id": 10 * n, "run_ts": at(n), "source": "Daily", "body": body}
        for n, body in enumerate(bodies)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    def make_field_value() -> object:
        return rng.choice(
            [rng.uniform(1, 9)] * 10
            + [7, 0, 2.5e-7, None, "n/a", "12", True, [1], {"usd": 1}]
        )

    def make_quote() -> object:
        fields = {
            name: make_field_value()
            for name in (
                "usd",
                "usd_market_cap",
                "usd_24h_vol",
                "usd_24h_change",
                "USD",
            )
        }
        return rng.choice(
            [fields] * 10
            + [fields | {"usd_market_cap": 10**22}] * 2
            + [{}, None, 3, [fields]]
        )

    valid_bodies = [
        json.dumps(
            {
                coin_id: make_quote()
                for coin_id in ("a-coin", "h.o't", "peg", "unasked")
                if rng.random() < 0.9
            }
        )
        for _ in range(70)
    ]
    corrupted_bodies = [
        valid_bodies[0][:-1],
        valid_bodies[1] + "}",
        valid_bodies[2] + " x",
        f"[{valid_bodies[3]}]",
    ]
    invalid_bodies = [
        None,
        "",
        "[]",
        "{}",
        "null",
        "7",
        *corrupted_bodies,
        "{},{}",
        "{'a':1}",
    ]
    symbols = ["AAA", "AAA", "TWIN", "HOT", "HOT", "PEG", "GAP", "aaa", "NOWHERE", None]
    return [
        {
            "fetch_id": 7 * n,
            "fetched_at_utc": at(rng.uniform(95, 135)),
            "source": "north",
            "cryptos": rng.sample(symbols, rng.randint(0, len(symbols))),
            "http_status": rng.choice([200] * 30 + [None, 403, 429, 500, 204]),
            "body": body,
        }
        for n, body in enumerate(invalid_bodies + valid_bodies)
    ]


def _generate_charts(rng: random.Random) -> list[dict]:
    def make_chart(first_hour: int, hours: int) -> str:
        timestamps = [
            int(at(first_hour + n * 0.8).timestamp() * 1000) + rng.randrange(999)
            for n in range(int(hours / 0.8))
        ]
        timestamps += rng.sample(timestamps, 4)

        def make_series(base_value: float) -> list:
            candidates = (
                [base_value * rng.uniform(0.98, 1.02)] * 90 + [None, 0, "n/a", "5"]
                for _ in timestamps
            )
            points = [
                [ts, rng.choice(choices)]
                for ts, choices in zip(timestamps, candidates)
                if rng.random() < 0.95
            ]
            return [
                ["noon", 1],
                None,
                5,
                [],
                *points,
                [timestamps[3]],
                [timestamps[5], base_value, "more"],
                [str(timestamps[7]), 1],
            ]

        return json.dumps(
            {
                "prices": make_series(3),
                "market_caps": make_series(1e9),
                "total_volumes": rng.choice([make_series(50), "no"]),
            }
        )

    bodies = [
        *(("a-coin", make_chart(first_hour, 70)) for first_hour in (-20, 30, 90)),
        ("h.o't", make_chart(100, 60)),
        ("peg", make_chart(0, 7)),
        ("unlisted", make_chart(0, 9)),
        *(
            ("peg", body)
            for body in (
                None,
                "",
                "[]",
                '{"error":"gone"}',
                '{"prices":[]}',
                '{"prices":{"a":1}}',
            )
        ),
        ("peg", '{"prices":[7]}'),
        ("peg", make_chart(0, 9)[:-5]),
        ("peg", make_chart(0, 9) + "]"),
    ]
    return [
        {
            "payload_id": n,
            "coin_id": coin_id,
            "fetched_at_utc": at(200 + n),
            "source": "north",
            "body": body,
        }
        for n, (coin_id, body) in enumerate(bodies)
    ]


def _generate_files() -> list[dict]:
    folders = {
        "plain": {
            "market_history.csv": (
                "ts_utc,crypto,price_usd,source,close\n"
                "2025-03-09T02:30:00Z, aaa ,9,north,1.5e2\n"
                '2025-03-09 02:30:00,AAA,9,"a,""b""\r\n\nc",-.5\n'
                "\n"
                "2025-03-09T02:30:00+02:00,AAA,9, north ,\n"
                '2025-02-30T00:00:00Z,,9,5" disk,"1,204.5"\n'
                '2025-03-09,AAA,9,"",inf\n'
                "2025-03-09T02:30:00.5Z,AAA,9,x,1e999\n"
                "2025-03-09T24:00:00Z, ,9,x,1d\n"
                '"2025-03-09T03:30:00-03:30",AAA,9,"x"y,+7.\n'
                ",,,,\n"
                " \n"
                "2025-03-09T02:30:00Z"
            ),
            "market_latest.csv": '\ufeff\r\n"price";crypto;"a,b"\r\n3,5;x;y\r\n\r\n4;"y;z"\r\n',
            "predictions_history.csv": "ts_utc,crypto,prediction,target\n2025-03-09T02:30:00Z,aaa,0.1,next\n",
            "predictions_latest.csv": "yhat\n1\n",
            "news_latest.csv": (
                "date,published,site,name,sentiment\nx,2025-03-09 01:00:00,Daily,  A  title ,0.5\nx,,,,nan\n"
            ),
            "status.json": (
                '{"ok": true, "stage": "predict", "ts_utc": "", "updated_at_utc": "soon", "news_latest_rows": 9}'
            ),
        },
        "broken": {
            "market_history.csv": 'crypto,price\nAAA,1\nBBB,"2\n',
            "market_latest.csv": "crypto,price\nAAA,1\nBBB,2,\n",
            "predictions_history.csv": 'yhat\n"1""\n',
            "predictions_latest.csv": "yhat,prediction,yhat_type,target,model_name\n,1,,next, m \n",
            "news_latest.csv": "",
            "status.json": '{"ok": true, "market_latest_rows": 3',
        },
        "sparse": {
            "predictions_history.csv": "ts_utc,yhat\n\n",
            "predictions_latest.csv": "\n\n",
            "news_latest.csv": 'crypto,title,url,Link\n,,,\n all ,"'
            + 'long ""text"" ' * 20_000
            + '",u\n',
            "status.json": (
                '{"ok": null, "success": true, "last_run_utc": 5, "ts_utc": "t", "stage": 1, "message": "",'
                ' "market_history_rows": 4.0, "market_latest_rows": "4", "predictions_history_rows": -2,'
                ' "predictions_latest_rows": true, "news_latest_rows": 0}'
            ),
        },
        "failed": {
            "status.json": '{"is_ok": false, "OK": true, "timestamp_utc": "then", "message": "no rows"}'
        },
        "listed": {"status.json": '[{"ok": true}]', "notes.txt": "a,b\n1,2\n"},
        "worded": {"status.json": '{"status_ok": "true"}'},
        "silent": {"market_latest.csv": "other\n1\n"},
    }
    files = [
        {"folder": folder, "file_name": name, "body": body}
        for folder, bodies in folders.items()
        for name, body in bodies.items()
    ]
    return [file | {"file_id": n} for n, file in enumerate(files)]


def _generate_bundles() -> list[dict]:
    all_features = [
        "vol_24",
        "ma_24",
        "return_24h",
        "vol_6",
        "ma_6",
        "ma_3",
        "return_1h",
        "price_usd",
    ]
    weights = [0.002, 1e-5, -0.001, 0.003, -2e-5, 1e-5, 0.002, 1e-5]
    scaler = {
        "means": [0.01, 300.0, 0.0, 0.01, 300.0, 300.0, 0.0, 300.0],
        "scales": [0.9, 700, 0.5, 0.8, 700, 700, 0.1, 700],
    }
    bundles = [
        {"coefficients": [1e-6] * 8},
        {
            "features": [],
            "feature_cols": ["ma_3", "MA_6", None],
            "coefficients": [1e-6] * 8,
            "saved_at": at(10),
        },
        {"features": ["ma_3", None], "coefficients": [1.0, 1.0], "saved_at": at(30.5)},
        {
            "features": ["ma_3", "ma_3"],
            "coefficients": [1.0, math.nan],
            "saved_at": at(40),
        },
        {
            "features": ["vol_6"],
            "scaler": {"means": [1.0], "scales": [0.0]},
            "coefficients": [2.0],
            "saved_at": at(40),
        },
        {
            "features": ["vol_6"],
            "scaler": {"means": [None], "scales": [2.0]},
            "coefficients": [2.0],
            "saved_at": at(90),
        },
        {
            "features": ["crypto"],
            "scaler": {"means": None, "scales": None},
            "coefficients": [],
        },
        {
            "features": ["ma_3", "vol_6", "ma_3"],
            "scaler": {"means": [1.0, 0.5, 7.0], "scales": [2.0, -3.0, 5.0]},
            "coefficients": [1.0, 2.0, 3.0],
            "saved_at": at(110),
        },
        {
            "features": all_features,
            "scaler": scaler,
            "coefficients": weights,
            "model_name": "current",
            "saved_at": at(60),
        },
    ]
    return [
        bundle | {"bundle_id": n, "intercept": 1e-4} for n, bundle in enumerate(bundles)
    ]
