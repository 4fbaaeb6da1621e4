"""Lenient parser for RSS 2.0, RSS 1.0 and Atom feeds, including malformed ones.

An XML parser rejects a whole feed over one bare ampersand, one HTML entity or truncated input.
This parser extracts every complete item. It detects the dialect from the root element and matches by
namespace rather than prefix: ``a:entry`` is an Atom entry if ``a`` is bound to Atom, while ``media:title``
or an ``atom:link`` inside RSS is never mistaken for the item's own field. Each prefix is assumed to be
bound to the same namespace throughout a feed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    format_string,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from tickloom.functions.columns import first_match, let
from tickloom.functions.markup import unescaped, normalize_markup
from tickloom.functions.text import squeeze
from tickloom.sources.feeds import expand_internal_entities

# Each dialect's root element, and the namespaces that its versions use for items.
_ROOT_TAGS = {"rss": "rss", "rdf": "RDF", "atom": "feed"}
_NAMESPACES = {
    "rss": ("http://backend.userland.com/rss2",),
    "rdf": ("http://purl.org/rss/1.0/", "http://my.netscape.com/rdf/simple/0.9/"),
    "atom": ("http://www.w3.org/2005/Atom", "http://purl.org/atom/ns#"),
}

_NAME_PATTERN = r"[\p{L}_][\p{L}\p{N}_.-]*+"
# Matches everything after a tag's name, up to its ``>`` or ``/>``.
_ATTRIBUTES_PATTERN = r"""(?=[\s/>])(?:"[^"<]*+"|'[^'<]*+'|[^<>/]|/(?!>))*+"""
_DOCTYPE_PATTERN = r"<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>"
_ROOT_PATTERN = rf"(?s)\A(?:[^<]++|{_DOCTYPE_PATTERN})*+<(?:{_NAME_PATTERN}:)?({_NAME_PATTERN}{_ATTRIBUTES_PATTERN})"
_CHILD_PATTERN = rf"(?s)<((?:{_NAME_PATTERN}:)?{_NAME_PATTERN}){_ATTRIBUTES_PATTERN}(?:/>|>.*?</\1\s*+>)"
_START_TAG_PATTERN = rf"\A<[^\s/>]++{_ATTRIBUTES_PATTERN}/?>"


def any_feed_items(feeds: DataFrame) -> DataFrame:
    """Parse each ``body`` into one row per complete item, with the feed's other columns and its ``dialect``.

    ``item_no`` is 1-based. ``title``, ``link`` and ``summary`` are unescaped once and cleaned; embedded markup is
    preserved. For Atom, the link is the first alternate link, never an enclosure, and a missing summary falls back
    to the entry's content. A body that is not a feed yields no rows.
    """
    passthrough_columns = [name for name in feeds.columns if name != "body"]
    documents = feeds.select(*passthrough_columns, inline(array(_parse_document())))
    items = documents.select(
        *passthrough_columns, "dialect", posexplode("items").alias("place", "item")
    )
    children = regexp_extract_all(_extract_content(col("item")), lit(_CHILD_PATTERN), 0)
    dialect = col("dialect")
    parsed = items.withColumn(
        "children",
        F.filter(
            children,
            lambda child: ~_has_foreign_namespace(_extract_start_tag(child), dialect),
        ),
    )

    def get_child_text(*names: str) -> Column:
        return coalesce(
            *(
                nullif(_extract_content(get(_find_children(name), 0)), lit(""))
                for name in names
            )
        )

    alternate_links = F.filter(
        _find_children("link"),
        lambda link: _extract_attribute(_extract_start_tag(link), "rel").isin(
            "", "alternate"
        ),
    )
    is_atom = dialect == "atom"
    fields = {
        "title": get_child_text("title"),
        "link": when(
            is_atom,
            _extract_attribute(_extract_start_tag(get(alternate_links, 0)), "href"),
        ).otherwise(get_child_text("link")),
        "summary": when(is_atom, get_child_text("summary", "content")).otherwise(
            get_child_text("description")
        ),
    }
    cleaned = (
        squeeze(let(value, unescaped)).alias(name) for name, value in fields.items()
    )
    return parsed.select(
        *passthrough_columns, "dialect", (col("place") + 1).alias("item_no"), *cleaned
    )


def any_feed_rejection_reason() -> Column:
    """Return the reason ``body`` yields no items in any dialect, or null if it has items."""

    def get_reason(document: Column) -> Column:
        return when(document["dialect"].isNull(), "bad_body").when(
            size(document["items"]) == 0, "no_data"
        )

    return let(_parse_document(), get_reason)


def _parse_document() -> Column:
    """Parse ``body`` into its ``dialect`` and the raw XML of its complete ``items``; both null if it is not a feed."""

    def parse_text(text: Column) -> Column:
        def build_document(root: Column) -> Column:
            dialect = first_match(
                (root.rlike(rf"\A{name}(?!\S)"), dialect)
                for dialect, name in _ROOT_TAGS.items()
            )
            items = first_match(
                (dialect == name, _extract_items(text, root, name))
                for name in _ROOT_TAGS
            )
            return struct(dialect.alias("dialect"), items.alias("items"))

        return let(regexp_extract(text, _ROOT_PATTERN, 1), build_document)

    return let(
        normalize_markup(coalesce(expand_internal_entities(), "body")), parse_text
    )


def _extract_items(text: Column, root: Column, dialect: str) -> Column:
    """Extract a document's complete items, rewritten so that only the dialect's own elements are unprefixed."""
    is_foreign = _has_foreign_namespace(root, lit(dialect))
    text = when(
        is_foreign,
        regexp_replace(text, rf"</?(?={_NAME_PATTERN}[\s/>])", "$0foreign.:"),
    ).otherwise(text)
    namespaces = "|".join(map(re.escape, _NAMESPACES[dialect]))
    xmlns_pattern = lit(
        rf"""\sxmlns:({_NAME_PATTERN})\s*=\s*["'](?:{namespaces})["']"""
    )

    def strip_prefixes(xml: Column) -> Column:
        prefixes = array_join(
            array_distinct(regexp_extract_all(xml, xmlns_pattern, 1)), r"\E|\Q"
        )
        return regexp_replace(xml, format_string(r"(</?)(?:\Q%s\E):", prefixes), "$1")

    item_tag = "entry" if dialect == "atom" else "item"
    item_pattern = rf"<{item_tag}{_ATTRIBUTES_PATTERN}(?:/>|>(?:[^<]++|<(?!/?{item_tag}[\s/>]))*+</{item_tag}\s*+>)"
    return regexp_extract_all(let(text, strip_prefixes), lit(item_pattern), 0)


def _has_foreign_namespace(tag: Column, dialect: Column) -> Column:
    """Return whether a tag declares a default namespace other than the dialect's."""
    namespace = when(tag.contains("xmlns"), _extract_attribute(tag, "xmlns")).otherwise(
        ""
    )
    return ~first_match(
        (dialect == name, namespace.isin("", *uris))
        for name, uris in _NAMESPACES.items()
    )


def _find_children(name: str) -> Column:
    return F.filter(
        "children",
        lambda child: child.startswith(f"<{name}") & child.rlike(rf"\A<{name}[\s/>]"),
    )


def _extract_start_tag(element: Column) -> Column:
    return regexp_extract(element, _START_TAG_PATTERN, 0)


def _extract_content(element: Column) -> Column:
    return regexp_extract(element, rf"(?s){_START_TAG_PATTERN}(.*)<", 1)


def _extract_attribute(tag: Column, name: str) -> Column:
    """Return the raw value of a tag's attribute, or an empty string if it is missing."""
    skip_pattern = r"""(?:"[^"]*+"|'[^']*+'|(?!\s%s\s*=)[^"'])*+""" % name
    return regexp_extract(
        tag, rf"""(?s)\A{skip_pattern}\s{name}\s*=\s*(["'])(.*?)\1""", 2
    )
