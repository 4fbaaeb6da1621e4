"""Column expressions that format numbers and timestamps for display."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    substring_index,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.functions.times import format_utc

NULL_PLACEHOLDER = "\N{EM DASH}"


def _format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double's exact value with fixed decimals and thousands separators, rounding half to even."""
    # The JVM treats the double nearest to half a unit in the last decimal place (0.0005 at three decimals)
    # as a tie even when it is slightly larger, so round that one value away from zero explicitly.
    half_unit = Decimal(5).scaleb(-decimals - 1)
    if Decimal(float(half_unit)) > half_unit:
        value = when(F.abs(value) == float(half_unit), value * 2).otherwise(value)
    return F.format_number(value, decimals)


def _add_affixes(text: Column, prefix: str = "", suffix: str = "") -> Column:
    return coalesce(concat(lit(prefix), text, lit(suffix)), lit(NULL_PLACEHOLDER))


def format_number(
    value: ColumnOrName, decimals: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a number with an optional prefix and suffix, e.g. ``$1,204.50``; null becomes an em dash."""
    return _add_affixes(_format_fixed_point(as_column(value), decimals), prefix, suffix)


def percent_text(fraction: ColumnOrName, decimals: int = 3) -> Column:
    """Format a fraction as a percentage, e.g. ``-0.125%``; null becomes an em dash."""
    return _add_affixes(
        replace(_format_fixed_point(as_column(fraction) * 100, decimals), lit(",")),
        suffix="%",
    )


def shares_text(counts: Sequence[Column], total: Column) -> Column:
    """Format counts as ``41.7% / 33.3% / 25.0%`` of a total, rounding half to even; a zero total gives an em dash."""

    def format_percent(count: Column) -> Column:
        tenths = call_function("div", count * 1000, total)
        twice_remainder = count * 1000 % total * 2
        tenths += (
            (twice_remainder > total) | (twice_remainder == total) & (tenths % 2 == 1)
        ).cast("long")
        return format_string(
            "%d.%d%%", call_function("div", tenths, lit(10)), tenths % 10
        )

    return _add_affixes(when(total > 0, concat_ws(" / ", *map(format_percent, counts))))


def minute_text(time: ColumnOrName) -> Column:
    """Format a timestamp to the minute, e.g. ``2025-11-03 14:05 UTC``; null becomes an em dash."""
    return _add_affixes(substring_index(format_utc(time), ":", 2), suffix=" UTC")
