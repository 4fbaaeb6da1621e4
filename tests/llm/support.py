"""Helpers for building small test corpora. All text, including the toxic examples, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import records
from tickloom.operators.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row count key node root fingerprint size start words position score shard slot offset original a.b".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    return create_local_df(
        spark, (dict(zip(struct_type.names, row)) for row in rows), struct_type
    ).coalesce(3)


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return rows.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, with the conflicting columns added."""
    return add_conflicting_columns(table(spark, "doc_id long, text string", rows))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``, asserting that the ids are unique."""
    rows = records(df)
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def query_duckdb(sql: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words, about a third of them from a small high-frequency vocabulary."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouä"
    ]
    return [
        (
            rng.choice(syllables[:12])
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate a single line of ``count`` synthetic words."""
    return " ".join(words(rng, count))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = parent[src] = parent[dst] = min_root
    return {node: find(node) for node in parent}
