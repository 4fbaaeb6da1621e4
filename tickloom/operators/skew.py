"""Hot key detection and skew-resistant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.session import get_broadcast_bytes, get_slice_rows

MAX_LISTED_KEYS = 1000
MAX_SALTS = 2048
_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than a single task should process. Falsy when empty."""

    values: tuple = ()
    most_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    def covers(self, key: ColumnOrName) -> Column:
        """Return a predicate that matches hot keys, or every key if more than ``MAX_LISTED_KEYS`` are hot."""
        return (
            lit(True)
            if len(self.values) > MAX_LISTED_KEYS
            else as_column(key).isin(*self.values)
        )


def find_hot_keys(rows: DataFrame, key: ColumnOrName = "crypto") -> HotKeys:
    """Return the keys whose row count exceeds the slice size. Scans only the key column."""
    return hot_keys_from_counts(
        rows.groupBy(as_column(key).alias("key")).count(), "key"
    )


def hot_keys_from_counts(counts: DataFrame, key: str) -> HotKeys:
    """Return the non-null keys whose ``count`` exceeds the slice size."""
    top_counts = (
        counts.filter(
            col(key).isNotNull() & (col("count") > get_slice_rows(counts.sparkSession))
        )
        .select(key, "count")
        .orderBy(desc("count"))
        .take(MAX_LISTED_KEYS + 1)
    )
    return HotKeys(
        tuple(row[key] for row in top_counts),
        top_counts[0]["count"] if top_counts else 0,
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's estimated size, including string and nested values, is within the broadcast limit."""
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    nested_cols = [
        to_json(field.name)
        for field in table.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    byte_lengths = (
        zeroifnull(octet_length(column)) for column in [*string_cols, *nested_cols]
    )
    [(total_bytes,)] = table.agg(
        F.sum(
            sum(byte_lengths, lit(_BYTES_PER_FIELD * len(table.columns)).cast("long"))
        )
    ).collect()
    return (total_bytes or 0) <= get_broadcast_bytes(table.sparkSession)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a table of any size with one row per key, salting hot keys to spread them across tasks.

    ``spread_by`` names columns of ``facts`` that vary within a key. The salt is their hash, so it is
    deterministic: a task retried after an executor failure sends every row to the same partition.
    """
    key_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(facts, key_hash)
    if not hot_keys:
        return facts.join(table, list(keys), how)
    num_salts = min(
        hot_keys.most_rows // get_slice_rows(facts.sparkSession) + 1, MAX_SALTS
    )
    # Replicate only the listed hot keys. Any hot key left off the list holds less than 0.1% of the rows.
    salts_per_key = when(key_hash.isin(*hot_keys.values), num_salts).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*spread_by), salts_per_key))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_facts.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A lookup table with one row per key. Its size is estimated once and reused for every join."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)
        self.small = fits_broadcast(table)

    def attach(
        self, facts: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the table to ``facts``, using a broadcast join if it is small and :func:`salted_join` otherwise."""
        if self.small:
            return facts.join(broadcast(self.table), self.keys, how)
        return salted_join(facts, self.table, self.keys, spread_by, how)


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str,
    *,
    spread_by: str = "ts_utc",
    exact: bool = True,
) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df``, which must be distinct.

    A small key set is pushed down to the scan as a filter. A large one requires a semi join, which
    callers that join on the key later anyway can skip with ``exact=False``.
    """
    key_rows = keys_df.select(key).take(MAX_LISTED_KEYS + 1)
    if len(key_rows) <= MAX_LISTED_KEYS:
        return rows.filter(col(key).isin([value for (value,) in key_rows]))
    return (
        LookupTable(keys_df.select(key), [key]).attach(rows, [spread_by], "left_semi")
        if exact
        else rows
    )
