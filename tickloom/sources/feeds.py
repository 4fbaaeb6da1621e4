"""Strict parser for landed RSS 2.0 feeds. See ``feed_dialects`` for other dialects and malformed feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.columns import let
from tickloom.functions.markup import decode_numeric_references, normalize_markup
from tickloom.functions.text import squeeze
from tickloom.schemas import TEXT, build_schema

_TEXT_ARRAY = ArrayType(TEXT)
_ITEM_SCHEMA = build_schema(
    title=_TEXT_ARRAY, link=_TEXT_ARRAY, description=_TEXT_ARRAY
)
_RSS_SCHEMA = build_schema(
    channel=ArrayType(build_schema(item=ArrayType(_ITEM_SCHEMA)))
)

# ``from_xml`` neither validates the root element's name nor reads past its end tag. Each body is therefore
# wrapped in an envelope, where other roots show up in ``xs_any`` and text outside the root in ``_VALUE``.
_ENVELOPE_SCHEMA = build_schema(
    rss=ArrayType(_RSS_SCHEMA),
    xs_any=_TEXT_ARRAY,
    _VALUE=_TEXT_ARRAY,
    _corrupt_record=TEXT,
)
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true"}

# The prolog, valid only at the start of a document: byte-order mark, XML declaration and DOCTYPE.
# The XML parser never sees a DOCTYPE, so a feed can't make it fetch external resources (XXE) or expand entities.
_PROLOG_PATTERN = (
    r"(?s)\A\x{FEFF}?(?:<\?xml\s.*?\?>)?"
    r"(?:(?>\s+|<!--.*?-->|<\?.*?\?>)*+<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>)?"
)
_ENTITY_PATTERN = r"""<!ENTITY\s+([^\s%]+)\s+(?:"([^"]*)"|'([^']*)')\s*>"""
_CDATA_OR_COMMENT_PATTERN = r"<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)"
# A feed that grows by more than this during entity expansion is treated as an XML bomb.
_MAX_ENTITY_EXPANSION_BYTES = 32 * 1024 * 1024

# ``from_xml`` matches names case-insensitively. Match up to the next tag that differs from a known name only by case.
_TAG_NAMES_PATTERN = "rss|channel|item|title|link|description"
_CASE_MISMATCH_PATTERN = (
    rf"/?+(?!(?:{_TAG_NAMES_PATTERN})[\s/>])(?=(?i:{_TAG_NAMES_PATTERN})[\s/>])"
)
_UP_TO_CASE_MISMATCH_PATTERN = rf"(?s)\G(?:[^<]++|{_CDATA_OR_COMMENT_PATTERN}|<(?!{_CASE_MISMATCH_PATTERN}))*+<{_CASE_MISMATCH_PATTERN}"


def expand_internal_entities() -> Column:
    """Strip the prolog from ``body`` and expand its internal entities; null if expansion exceeds the size limit.

    Entities may reference each other. External and circular entities are left unresolved,
    which makes the feed unparseable.
    """
    prolog, content = regexp_extract("body", _PROLOG_PATTERN, 0), regexp_replace(
        "body", _PROLOG_PATTERN, ""
    )
    prolog = regexp_replace(prolog, f"(?s)({_ENTITY_PATTERN})|<!--.*?-->", "$1")
    names, double_quoted, single_quoted = (
        regexp_extract_all(prolog, lit(_ENTITY_PATTERN), group) for group in (1, 2, 3)
    )
    references = transform(names, lambda name: concat(lit("&"), name, lit(";")))
    values = zip_with(
        double_quoted,
        single_quoted,
        lambda left, right: decode_numeric_references(concat(left, right)),
    )

    def expand_all(entities: Column) -> Column:
        def get_value(reference: Column) -> Column:
            return get(
                entities["values"],
                array_position(entities["references"], reference).cast("int") - 1,
            )

        def find_references(text: Column) -> Column:
            return array_intersect(
                entities["references"], regexp_extract_all(text, lit("&[^&<;]++;"), 0)
            )

        def expand_entity(text: Column, reference: Column) -> Column:
            size = octet_length(text).cast("long")
            occurrences = (
                size - octet_length(replace(text, reference))
            ) / octet_length(reference)
            expanded_size = size + occurrences * (
                octet_length(get_value(reference)) - octet_length(reference)
            )
            is_within_limit = (
                expanded_size - octet_length("body") <= _MAX_ENTITY_EXPANSION_BYTES
            )
            return when(is_within_limit, replace(text, reference, get_value(reference)))

        def expand_next_level(state: Column, _: Column) -> Column:
            next_pending = find_references(
                array_join(transform(state["due"], get_value), " ")
            )
            # Unless there is a cycle, the outermost pending entity can't be pending again at the next level.
            is_circular = F.size(array_except(state["due"], next_pending)) == 0
            text = aggregate(state["due"], state["text"], expand_entity)
            return when(is_circular, state).otherwise(
                struct(text.alias("text"), next_pending.alias("due"))
            )

        initial_state = let(
            normalize_markup(content),
            lambda text: struct(text.alias("text"), find_references(text).alias("due")),
        )
        return aggregate(entities["references"], initial_state, expand_next_level)[
            "text"
        ]

    expanded = let(
        struct(references.alias("references"), values.alias("values")), expand_all
    )
    return when(col("body").contains("<!ENTITY"), expanded).otherwise(content)


def _parse_document(expanded: Column) -> Column:
    content = regexp_replace(expanded, _UP_TO_CASE_MISMATCH_PATTERN, "$0other-")
    return from_xml(
        concat(lit("<landed-feed>"), content, lit("</landed-feed>")),
        _ENVELOPE_SCHEMA,
        _XML_OPTIONS,
    )


def _size_or_zero(values: Column) -> Column:
    return coalesce(array_size(values), lit(0))


def _extract_items(document: Column) -> Column:
    """The ``rss/channel/item`` elements in document order; null if the body isn't well-formed."""
    is_well_formed = (
        document["_corrupt_record"].isNull()
        & (_size_or_zero(document["_VALUE"]) == 0)
        & (_size_or_zero(document["rss"]) + _size_or_zero(document["xs_any"]) == 1)
    )
    items_per_channel = get(document["rss"], 0)["channel"]["item"]
    return when(
        is_well_formed, coalesce(flatten(array_compact(items_per_channel)), array())
    )


def feed_rejection_reason() -> Column:
    """Return the reason a feed yields no data, or null for a valid feed."""

    def get_reason(expanded: Column) -> Column:
        item_count = array_size(let(_parse_document(expanded), _extract_items))
        parse_reason = let(
            item_count,
            lambda count: when(count.isNull(), "bad_body").when(count == 0, "no_data"),
        )
        return when(
            expanded.isNull() & col("body").isNotNull(), "entity_bomb"
        ).otherwise(parse_reason)

    return let(expand_internal_entities(), get_reason)


def feed_items(feeds: DataFrame) -> DataFrame:
    """Parse feeds into one row per item, with cleaned title, link and summary. Malformed feeds yield no rows."""
    item_array = let(_parse_document(expand_internal_entities()), _extract_items)
    items = feeds.select(
        "poll_id", "run_ts", "source", posexplode(item_array).alias("place", "item")
    )
    return items.select(
        "poll_id",
        (col("place") + 1).alias("item_no"),
        "run_ts",
        "source",
        squeeze(get("item.title", 0)).alias("title"),
        squeeze(get("item.link", 0)).alias("link"),
        squeeze(get("item.description", 0)).alias("summary"),
    )
