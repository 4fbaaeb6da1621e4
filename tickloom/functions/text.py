"""Normalization of asset symbols and news text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    md5,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column

# Tag for news that is not asset-specific and therefore applies to every asset.
GENERAL_TAG = "ALL"

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Matches any run of whitespace except a single plain space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s+|(?<! ))"


def squeeze(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim the result; null becomes ``''``."""
    return coalesce(
        trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")), lit("")
    )


def symbol(text: ColumnOrName) -> Column:
    """Trim and uppercase an asset symbol or news tag, preserving nulls."""
    text = as_column(text)
    # Trimming with a character list is slow, so skip it when both ends are printable ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return upper(
        when(is_trimmed, text).otherwise(
            btrim(text, lit("".join(map(chr, _WHITESPACE_CODE_POINTS))))
        )
    )


def is_asset(normalized_symbol: ColumnOrName) -> Column:
    """Check whether a normalized symbol identifies an asset, i.e. is neither empty nor the general tag."""
    return ~as_column(normalized_symbol).isin("", GENERAL_TAG)


def build_sentiment_text(title: ColumnOrName, summary: ColumnOrName) -> Column:
    """Concatenate a cleaned title and summary as two sentences for sentiment scoring."""
    return trim(concat(title, lit(". "), summary))


def stable_id(link: ColumnOrName, title: ColumnOrName) -> Column:
    """Compute a news item's ID as the MD5 hash of its cleaned link and title."""
    return md5(concat(link, lit("||"), title))
