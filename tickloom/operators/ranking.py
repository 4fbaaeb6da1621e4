"""Top-N rows per key, with the limit applied within each input partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from tickloom.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark plans this pattern with a partial ``WindowGroupLimit``, so at most ``limit`` rows per key
    are shuffled from each input partition, regardless of skew.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, with all its columns. Null is a valid key value."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``, with all its columns. Nulls sort lowest."""
    return first_per_key(df, keys, [desc_nulls_last(column) for column in order_by])
