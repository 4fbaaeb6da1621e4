"""Spark session setup and library tuning settings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SLICE_ROWS_CONF = "spark.tickloom.sliceRows"
BROADCAST_BYTES_CONF = "spark.tickloom.broadcastBytes"
KEY_BUCKETS_CONF = "spark.tickloom.keyBuckets"
DAY_BUCKETS_CONF = "spark.tickloom.dayBuckets"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default cache size of 100, which would force recompiling every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # By default, a stream starts one task for each new file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Recording a Python call site for every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom").config(map=_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in one task before the key is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_CONF, "100000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a lookup table's measured size, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 1024 * 1024)))


def get_key_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new keyed table."""
    return int(spark.conf.get(KEY_BUCKETS_CONF, "16"))


def get_day_buckets(spark: SparkSession) -> int:
    """Return the number of asset buckets per daily partition for a new history table."""
    return int(spark.conf.get(DAY_BUCKETS_CONF, "1"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results once all have finished.

    This keeps a small write from leaving the cluster idle while a large one waits. The first failure is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
