"""Regex-based XML text processing for input that a parser would reject or cannot handle safely."""

from __future__ import annotations

from collections.abc import Callable
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    conv,
    decode,
    expr,
    format_string,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from tickloom.functions.columns import let

# Entity name to code point: the predefined XML entities, then the remaining HTML 4 entities.
_ENTITIES = {"amp": 38, "lt": 60, "gt": 62, "quot": 34, "apos": 39} | name2codepoint

_NUMERIC_REF_PATTERN = r"#[0-9]++;|#[xX][0-9a-fA-F]++;"
_NAMED_REF_PATTERN = r"[A-Za-z][A-Za-z0-9]*+;"
_CDATA_START, _CDATA_END = "<![CDATA[", "]]>"


def replace_matches(
    text: Column, start_char: str, pattern: str, replacer: Callable[[Column], Column]
) -> Column:
    """Apply ``replacer`` to each match of ``start_char`` followed by ``pattern``; a null result keeps the match."""
    segments = regexp_extract_all(
        text,
        lit(
            f"(?s){start_char}(?:{pattern})|(?:[^{start_char}]++|{start_char}(?!{pattern}))++"
        ),
        0,
    )

    def replace_segment(segment: Column) -> Column:
        return coalesce(
            when(segment.rlike(rf"(?s)\A{start_char}(?:{pattern})"), replacer(segment)),
            segment,
        )

    return array_join(transform(segments, replace_segment), "")


def escape_xml(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for use in XML content."""
    for character, reference in {"&": "&amp;", "<": "&lt;", ">": "&gt;"}.items():
        text = replace(text, lit(character), lit(reference))
    return text


def normalize_markup(document: Column) -> Column:
    """Normalize a document so that its only markup is tags and references.

    CDATA sections become escaped text, and comments and processing instructions are removed. An
    unterminated section is replaced with a single ``<``, so the document still appears truncated there.
    """

    def normalize_section(section: Column) -> Column:
        content = substring(
            section,
            len(_CDATA_START) + 1,
            length(section) - len(_CDATA_START + _CDATA_END),
        )
        return (
            when(
                section.startswith(_CDATA_START) & section.endswith(_CDATA_END),
                escape_xml(content),
            )
            .when(section.rlike(r"(?s)\A(?:<!--.*-->|<\?.*\?>)\z"), "")
            .otherwise("<")
        )

    return replace_matches(
        document,
        "<",
        r"!\[CDATA\[.*?(?:\]\]>|\z)|!--.*?(?:-->|\z)|\?.*?(?:\?>|\z)",
        normalize_section,
    )


def decode_numeric_references(text: Column) -> Column:
    """Decode numeric character references in a single pass, leaving those with invalid code points unchanged."""
    return replace_matches(text, "&", _NUMERIC_REF_PATTERN, _decode_reference)


def unescaped(text: Column) -> Column:
    """Decode numeric references and XML/HTML entities in a single pass, leaving other ampersands unchanged."""
    return when(
        text.contains("&"),
        replace_matches(
            text, "&", f"{_NUMERIC_REF_PATTERN}|{_NAMED_REF_PATTERN}", _decode_reference
        ),
    ).otherwise(text)


def _decode_reference(reference: Column) -> Column:
    name = btrim(reference, lit("&;"))
    entity_map = expr(
        f"map({', '.join(f'{entity!r}, {code}' for entity, code in _ENTITIES.items())})"
    )
    code = (
        when(~name.startswith("#"), try_element_at(entity_map, name))
        .when(
            name.rlike(r"\A#[xX]0*+.{0,6}\z"),
            conv(ltrim(name, lit("#xX")), 16, 10).cast("int"),
        )
        .otherwise(ltrim(name, lit("#")).try_cast("int"))
    )

    def decode_code_point(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        # Prepend a byte-order mark so that a reference to U+FEFF is not itself consumed as the BOM.
        return when(
            is_valid, decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
        )

    return let(code, decode_code_point)
