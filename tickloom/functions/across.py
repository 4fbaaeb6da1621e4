"""SQL expressions for row-wise statistics over a few columns. A null in any column makes the result null."""

from __future__ import annotations

from collections.abc import Sequence


def row_mean(columns: Sequence[str]) -> str:
    """Return a SQL expression for the row-wise mean."""
    return f"(({' + '.join(columns)}) / {len(columns)})"


def row_sum_squared_deviations(columns: Sequence[str]) -> str:
    """Return a SQL expression for the row-wise sum of squared deviations from the mean.

    Values are shifted by the first column to avoid catastrophic cancellation and to give exactly 0 when all are equal.
    """
    deltas = [f"({name} - {columns[0]})" for name in columns[1:]]
    sum_of_squares = " + ".join(f"pow({delta}, 2)" for delta in deltas)
    return f"({sum_of_squares} - pow({' + '.join(deltas)}, 2) / {len(columns)})"
