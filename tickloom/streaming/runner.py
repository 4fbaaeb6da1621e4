"""Helpers for reading tables as streams and processing micro-batches with foreachBatch."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.frames import create_empty_df
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.sources.files import Location, normalize_path
from tickloom.sources.published import CommitMarker
from tickloom.streaming.progress import ProgressCallback, ProgressListener

BatchHandler = Callable[[DataFrame, CommitMarker], None]


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream using its declared schema. Files are processed in arrival order."""
    if not (Location(spark, data_dir) / f"{table_name}.parquet").exists():
        raise FileNotFoundError(f"The table {table_name} is missing from {data_dir}.")
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each micro-batch, so that multiple actions read the source only once."""

    def cached_handler(batch_df: DataFrame, marker: CommitMarker) -> None:
        try:
            handler(batch_df.persist(), marker)
        finally:
            batch_df.unpersist()

    return cached_handler


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    output_dir: str,
    checkpoint_name: str,
    trigger_interval: str | None,
    on_progress: ProgressCallback | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, marker)`` per micro-batch, checkpointing under ``output_dir``.

    ``trigger_interval`` is a duration such as ``"1 minute"``. If it is None, the query processes the
    available data and stops. The commit marker includes the checkpoint's query ID because batch IDs
    reset with a new checkpoint. ``on_progress`` receives Spark's progress report for each batch.
    """
    spark = stream_df.sparkSession
    checkpoint = _checkpoint_location(Location(spark, output_dir), checkpoint_name)
    if on_progress:
        spark.streams.addListener(ProgressListener(checkpoint, on_progress))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query runs in a cloned session with its own config. The union rebinds the batch to the caller's session.
        batch_df = create_empty_df(spark, batch_df.schema).union(batch_df)
        handler(
            batch_df,
            CommitMarker((checkpoint / "metadata").read_json()["id"], batch_id),
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", str(checkpoint)).start()


def list_batch_files(
    output_location: Location, checkpoint_name: str, batch_id: int
) -> DataFrame:
    """Return ``path`` and ``arrived_at`` for each file in a micro-batch. The query's only source must be a directory.

    The list comes from the checkpoint's file source log, so it includes empty files that contribute no rows.
    """
    checkpoint = _checkpoint_location(output_location, checkpoint_name)

    def read_next_log_offset(after_batch_id: int) -> int:
        offset_json = (
            (checkpoint / f"offsets/{after_batch_id}").read_text().splitlines()[-1]
        )
        return json.loads(offset_json)["logOffset"] + 1

    log_offsets = range(
        read_next_log_offset(batch_id - 1) if batch_id else 0,
        read_next_log_offset(batch_id),
    )
    log_files = [
        checkpoint / f"sources/0/{offset}{suffix}"
        for offset in log_offsets
        for suffix in ("", ".compact")
    ]
    reader = checkpoint.spark.read.schema("path string, timestamp long, batchId long")
    entries_df = reader.json([str(log) for log in log_files if log.exists()]).filter(
        col("batchId").isin(*log_offsets)
    )
    arrived_at = timestamp_millis("timestamp").alias("arrived_at")
    return entries_df.select(
        normalize_path("path").alias("path"), arrived_at
    ).distinct()


def _checkpoint_location(output_location: Location, checkpoint_name: str) -> Location:
    return output_location / f"checkpoints/{checkpoint_name}"
