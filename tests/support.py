"""Helpers for building small tables and comparing results. All data built in the tests is synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.catalog import QUERIES
from tickloom.operators.frames import create_local_df
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.session import BROADCAST_BYTES_CONF, SLICE_ROWS_CONF
from tickloom.sql_definitions import sql_definition

START = datetime(2025, 3, 8, tzinfo=timezone.utc)

# Exercise the large-data code paths with a few hundred rows: keys are split and broadcast joins are
# disabled. The time zone has a half-hour offset and a DST transition within the synthetic history.
STRESS_CONF = {
    SLICE_ROWS_CONF: "40",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Run(NamedTuple):
    """A query's result rows and executed physical plan."""

    rows: pa.Table
    plan: str


def run_concurrently(
    run_job: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run small jobs concurrently to use all cores. Failures are raised by ``Future.result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def run_all_queries(spark: SparkSession, data_dir: str) -> dict[str, Future]:
    """Run every query against ``data_dir`` and return a future holding each query's :class:`Run`."""

    def run_query(name: str) -> Run:
        result_df = QUERIES[name](spark, data_dir)
        return Run(result_df.toArrow(), get_physical_plan(result_df))

    return run_concurrently(run_query, reversed(QUERIES))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After execution, this is the final plan that ran."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def at(hours: float = 0, **offset: float) -> datetime:
    """Return a timestamp relative to the start of the synthetic history."""
    return START + timedelta(hours=hours, **offset)


def make_tick(
    seq: int,
    crypto: str | None,
    hours: float | None,
    price: float | None,
    **extra_fields,
) -> dict:
    """Build a ``market_ticks`` row."""
    return {
        "seq": seq,
        "crypto": crypto,
        "ts_utc": None if hours is None else at(hours),
        "price_usd": price,
        **extra_fields,
    }


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema. Missing fields are null."""
    return create_local_df(spark, rows, INPUT_SCHEMAS[table_name])


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write input tables to a directory as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(result: DataFrame | pa.Table, *sort_cols: str) -> list[dict]:
    """Collect a result as a list of dicts with UTC timestamps, optionally sorted."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *sort_cols: str) -> list:
    """Collect one column as a list, optionally ordered by ``sort_cols``."""
    return [row[column] for row in records(df, *sort_cols)]


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run a SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(table)
        return connection.sql(sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    rtol: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        assert all(set(row) == set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=rtol, atol=1e-12
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    pdf = table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
    timestamp_cols = [
        field.name for field in table.schema if pa.types.is_timestamp(field.type)
    ]
    return pdf.assign(
        **{name: pdf[name].dt.tz_convert("UTC") for name in timestamp_cols}
    )
