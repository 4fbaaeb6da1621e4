"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, transform, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def exactly(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a ``CASE WHEN`` expression from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, which is evaluated once per row even if referenced repeatedly."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse this top-level column instead of recomputing it.

    The optimizer inlines a plain expression into every filter that it pushes down, but it can't push
    a filter through a generator.
    """
    return explode(array(value))
