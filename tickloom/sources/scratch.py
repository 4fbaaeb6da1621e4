"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.tally import WriteMetrics
from tickloom.session import get_slice_rows
from tickloom.sources.files import Location, parquet_options

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that exists for the lifetime of the application."""
    return str(
        Location(spark, get_shared_folder(spark)).make_temporary_folder("tickloom")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to avoid recomputation on reuse.

    Unlike a cache, the table survives executor loss, and later scans read only the columns they need.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.options(**parquet_options(rows.schema)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count collected during the write."""
    metrics = WriteMetrics({})
    return materialize(metrics.watched(rows)), metrics.counts()["rows"]


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache ``rows``, such as a micro-batch, for the duration of the context and yield them with their count.

    Lineage is preserved, so partitions on a lost executor are recomputed. The data is unpersisted on exit.
    """
    spark, rows = rows.sparkSession, rows.persist()
    try:
        count = rows.count()
        # Spark doesn't coalesce the small shuffle partitions of a cached plan.
        yield rows.coalesce(
            max(spark.sparkContext.defaultParallelism, count // get_slice_rows(spark))
        ), count
    finally:
        rows.unpersist()
