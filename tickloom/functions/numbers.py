"""Numeric helpers that return null for missing, infinite or undefined values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import avg, signum, try_divide, when

from tickloom.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite, using comparisons that support Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def finite_columns(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies :func:`finite` to each named column."""
    return {name: finite(name) for name in names}


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero or either input is null."""
    return try_divide(new, old) - 1


def same_sign(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether both values are positive or both are negative. Zero never matches, and nulls propagate."""
    return signum(left) * signum(right) > 0


def fraction_where(condition: ColumnOrName) -> Column:
    """Return an aggregate for the fraction of rows where ``condition`` is true, ignoring nulls."""
    return avg(as_column(condition).cast("double"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal with an optional exponent; return null for anything else (``inf``, ``1,204.5``)."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))
