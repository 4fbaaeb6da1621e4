"""Tests for Atom, RSS 1.0, malformed RSS and custom XML entities. All feeds are synthetic, many deliberately invalid."""

from __future__ import annotations

import random
from collections import defaultdict
from xml.etree import ElementTree

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    make_input_df,
    records,
    write_tables,
)
from tests.test_payloads import parse_rss_items
from tickloom.plans.market.quarantine import bad_feeds
from tickloom.plans.news.ingest import ingest_feeds
from tickloom.sources.feed_dialects import any_feed_items
from tickloom.sources.feeds import feed_items
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace

ATOM_NS = "http://www.w3.org/2005/Atom"
RSS_1_NS = "http://purl.org/rss/1.0/"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"


def make_rss(content: str) -> str:
    return f"<rss version='2.0'><channel><title>own</title><link>own</link>{content}</channel></rss>"


# Maps each feed body to the expected (title, link, summary) of its items.
CASES = {
    f"""<?xml version="1.0"?><!-- <rss> --><feed xmlns="{ATOM_NS}"><title>own</title><entry><source><title>no</title>
    <link href="no"/></source><link rel="self" href="no"/><link title=' href="no" a>b' href = 'a?x=1&amp;y=2'/>
    <title type="xhtml"><b>t</b></title><summary/><content>c</content></entry><entry/></feed>""": [
        ("<b>t</b>", "a?x=1&y=2", "c"),
        ("", "", ""),
    ],
    f"""<a:feed xmlns:a="{ATOM_NS}" xmlns="urn:other"><entry><title>no</title></entry><a:entry><title>no</title>
    <a:title>t</a:title><a:link rel="enclosure" href="no"/><a:summary>s</a:summary></a:entry></a:feed>""": [
        ("t", "", "s")
    ],
    f"""\ufeff<r:RDF xmlns:r="{RDF}" xmlns="{RSS_1_NS}" xmlns:dc="urn:dc"><channel><title>own</title><items/></channel>
    <item r:about="a/b"><dc:title>no</dc:title><title>t</title><link>l</link></item></r:RDF>""": [
        ("t", "l", "")
    ],
    make_rss(
        f'<item><link xmlns="{ATOM_NS}" href="no"/><m:group><title>no</title></m:group><link>l</link></item>'
    ): [("", "l", "")],
    make_rss(
        "<item><title>R&D &amp;lt; a&nbsp;b &eacute;&#233;&#x1F680; &nope; &#0; &#99999999999; 1 < 2</title></item>"
    ): [("R&D &lt; a b éé🚀 &nope; &#0; &#99999999999; 1 < 2", "", "")],
    make_rss(
        "<item><enclosure url=x><description>a<br>b <![CDATA[</item>&amp;]]></description></item>"
    ): [("", "", "a<br>b </item>&amp;")],
    make_rss("<item><title>never closed</title><item><title>t</title></item>")
    + "junk": [("t", "", "")],
    "warning\n<rss><channel><item><title>t</title></item><item><title><![CDATA[<item></item>": [
        ("t", "", "")
    ],
    make_rss(
        f"<item><description>{'a &amp; <b>b</b> & ' * 20_000}</description></item>"
    ): [("", "", ("a & <b>b</b> & " * 20_000).strip())],
    "<html><item><title>no</title></item></html>": [],
    make_rss(""): [],
    "": [],
    None: [],
}


def make_feeds_df(spark, bodies):
    polls = [
        {"poll_id": n, "run_ts": at(n), "body": body} for n, body in enumerate(bodies)
    ]
    return make_input_df(spark, "feed_documents", polls)


def collect_feed_items(parse_feeds, spark, bodies) -> list[list[tuple]]:
    items_by_poll = defaultdict(list)
    for row in records(parse_feeds(make_feeds_df(spark, bodies)), "poll_id", "item_no"):
        items_by_poll[row["poll_id"]].append(
            (row["title"], row["link"], row["summary"])
        )
    return [items_by_poll[poll_id] for poll_id in range(len(bodies))]


def test_parses_feed_dialects_and_reports_quarantine_reasons(spark):
    assert collect_feed_items(any_feed_items, spark, CASES) == list(CASES.values())
    reasons = collect_column(
        bad_feeds(make_feeds_df(spark, CASES), any_dialect=True), "reason", "landed_id"
    )
    assert reasons == ["bad_body", "no_data", "bad_body", "bad_body"]


def test_complete_items_round_trip_in_every_dialect_even_when_feed_is_truncated(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        "é😀",
        " ",
        "\n",
        "&",
        "&amp;",
        "&#65;",
        "<",
        "</item>",
        "<entry>",
        "]]>",
        "<!--",
        "\"'",
        "$1\\",
    ]
    items = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(30)
    ]
    bodies, expected = [], []
    dialects = [
        ("rss", "", "item"),
        (f"{{{RDF}}}RDF", RSS_1_NS, "item"),
        (f"{{{ATOM_NS}}}feed", ATOM_NS, "entry"),
    ]
    for root_tag, namespace, item_tag in dialects:
        tree, prefix = ElementTree.Element(root_tag), namespace and f"{{{namespace}}}"
        parent = tree if namespace else ElementTree.SubElement(tree, "channel")
        for title, link, summary in items:
            item = ElementTree.SubElement(parent, prefix + item_tag)
            ElementTree.SubElement(item, prefix + "title").text = title
            ElementTree.SubElement(item, prefix + "link", href=link).text = (
                None if namespace == ATOM_NS else link
            )
            ElementTree.SubElement(
                item, prefix + ("summary" if namespace == ATOM_NS else "description")
            ).text = summary
        document = ElementTree.tostring(tree, "unicode")
        for end in [len(document), *rng.sample(range(200, len(document)), 15)]:
            parser = ElementTree.XMLPullParser()
            parser.feed(document[:end])
            complete_count = sum(
                element.tag == prefix + item_tag for _, element in parser.read_events()
            )
            bodies.append(document[:end])
            expected.append(
                [
                    tuple(" ".join(text.split()) for text in item)
                    for item in items[:complete_count]
                ]
            )
    assert collect_feed_items(any_feed_items, spark, bodies) == expected


def test_lenient_parser_matches_strict_parser_on_valid_rss(spark, data_dir):
    feeds_df = load(spark, data_dir, "feed_documents").filter(
        "NOT contains(body, '<x>')"
    )
    strict_df = feed_items(feeds_df)
    lenient_df = any_feed_items(feeds_df).join(
        strict_df.select("poll_id"), "poll_id", "left_semi"
    )
    assert_same_rows(lenient_df.select(strict_df.columns), strict_df)


def test_ingest_accepts_all_dialects_and_quarantines_invalid_documents(spark, tmp_path):
    documents = records(make_feeds_df(spark, CASES))
    input_dir = write_tables(tmp_path / "in", feed_documents=documents, tag_rules=[])
    status = ingest_feeds(spark, input_dir, str(tmp_path), any_dialect=True)
    assert (status["items_seen"], status["items_kept"]) == (10, 9)
    assert Workspace(spark, str(tmp_path)).bad_feeds.read().count() == 4


def make_rss_with_entities(entities: dict[str, str], title: str) -> str:
    declarations = "".join(
        f'<!ENTITY {name} "{value}">' for name, value in entities.items()
    )
    return f'<!DOCTYPE rss [<!-- <!ENTITY a "no"> -->{declarations}]>' + make_rss(
        f"<item><title>{title}</title></item>"
    )


def test_long_and_nested_entities_match_reference_xml_parser(spark):
    bodies = [
        make_rss_with_entities({"a": "x" * 5000}, "&a;" + "&amp;" * 20_000),
        make_rss_with_entities(
            {"a": "[&b; &c;]", "c": "&b;&b;", "b": "&#233;&amp;&#38;#60;"},
            "&c; &a; <![CDATA[&a;]]>",
        ),
        make_rss_with_entities(
            {f"e{n}": f"{n}&e{n + 1};" for n in range(40)} | {"e40": "end"}, "&e0;"
        ),
        make_rss_with_entities({"a": "x&b;", "b": "y&a;", "c": "fine"}, "&c;"),
        make_rss_with_entities({"a": "x&b;", "b": "y&a;"}, "&a;"),
    ]
    expected = [
        [(item.findtext("title"), "", "") for item in parse_rss_items(body) or []]
        for body in bodies
    ]
    assert collect_feed_items(feed_items, spark, bodies) == expected and list(
        map(len, expected)
    ) == [1, 1, 1, 1, 0]


def test_entity_bomb_is_quarantined_with_dedicated_reason(spark):
    entity_bomb = make_rss_with_entities(
        {f"e{n}": f"&e{n + 1};" * 100 for n in range(9)} | {"e9": "ha"}, "&e0;"
    )
    assert collect_column(bad_feeds(make_feeds_df(spark, [entity_bomb])), "reason") == [
        "entity_bomb"
    ]
