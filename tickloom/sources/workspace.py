"""The output folder of one installation: its tables, saved models and status records."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.session import get_day_buckets, get_key_buckets
from tickloom.sources.files import Location
from tickloom.sources.published import CommitMarker, Table, read_parquet

log = logging.getLogger(__name__)

ASSET_TIME_KEY = ("crypto", "ts_utc")


def utc_now_iso() -> str:
    """Return the current UTC time in ISO 8601 format, such as ``2025-11-03T14:05:09Z``."""
    return f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"


class Workspace:
    """Locations and schemas of everything that the jobs store under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.bundles = self.folder / "model_bundles"
        market_options = {"hidden": schemas.MARKET_ORIGIN_SCHEMA, "counted": True}
        self.market_history = self.history(
            "market_history", schemas.MARKET_ROW_SCHEMA, **market_options
        )
        self.market_latest = self.table(
            "market_latest", schemas.MARKET_ROW_SCHEMA, **market_options
        )
        self.features_latest = self.table(
            "features_latest", schemas.FEATURE_ROW_SCHEMA, counted=True
        )
        self.predictions_history = self.history(
            "predictions_history", schemas.PREDICTION_SCHEMA, counted=True
        )
        self.predictions_latest = self.table(
            "predictions_latest", schemas.PREDICTION_SCHEMA, counted=True
        )
        self.live_predictions = self.history(
            "live_predictions", schemas.LIVE_PREDICTION_SCHEMA
        )
        self.news_history = self.history(
            "news_history", schemas.NEWS_ITEM_SCHEMA, hidden=schemas.NEWS_ORIGIN_SCHEMA
        )
        self.news_latest = self.table(
            "news_latest", schemas.POLLED_NEWS_ITEM_SCHEMA, counted=True
        )
        self.bad_payloads = self.table(
            "quarantine/payloads", schemas.BAD_PAYLOAD_SCHEMA, split_by="landed_at"
        )
        self.bad_feeds = self.table(
            "quarantine/feeds", schemas.BAD_PAYLOAD_SCHEMA, split_by="landed_at"
        )

    def table(self, name: str, schema: StructType, **layout) -> Table:
        """Return a table in this workspace."""
        return Table(self.spark, str(self.folder / name), schema, **layout)

    def history(self, name: str, schema: StructType, **layout) -> Table:
        """Return a time-series table partitioned by day and asset bucket, with files sorted by asset and time."""
        partitioning = {
            "split_by": "ts_utc",
            "bucket_by": "crypto",
            "buckets": get_day_buckets(self.spark),
        }
        return self.table(
            name,
            schema,
            **partitioning | {"order": ASSET_TIME_KEY, "merges_by_hour": True} | layout,
        )

    def payloads(self, name: str) -> Table:
        """Return one of the raw payload input tables written by file ingestion."""
        schema = schemas.INPUT_SCHEMAS[name]
        [time_col] = (field.name for field in schema if field.dataType == schemas.TIME)
        return self.table(name, schema, split_by=time_col, order=schema.names[:1])

    def keyed(self, name: str, schema: StructType, key: str = "crypto") -> Table:
        """Return a table hash-bucketed by ``key``, so that buckets can be read and rewritten independently."""
        return self.table(
            name,
            schema,
            bucket_by=key,
            buckets=get_key_buckets(self.spark),
            order=[key],
        )

    def publish(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Atomically overwrite a table with ``df`` and return the written data."""
        table = self.table(name, df.schema, **layout)
        table.replace(df)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read any Parquet table published in this workspace."""
        return read_parquet(self.spark, str(self.folder / name))

    def row_counts(self, *names: str) -> dict[str, int]:
        """Return ``{"<name>_rows": n}`` for the named table attributes, most of which maintain a running count."""
        return {f"{name}_rows": getattr(self, name).count() for name in names}

    def record_status(
        self,
        stage: str,
        ok: bool | None = True,
        mark: CommitMarker | None = None,
        **metrics,
    ) -> dict:
        """Write and return a status record. Records are append-only; a replayed ``mark`` writes nothing.

        A stage that ingests every payload, valid or not, passes ``ok=None`` to omit the success flag.
        """
        status = {
            **({} if ok is None else {"ok": ok}),
            "stage": stage,
            "updated_at_utc": utc_now_iso(),
            **metrics,
        }
        if mark:
            status["batch"] = mark.position
        file = self._status_file(stage, mark)
        if not file.exists():
            file.publish_json(status)
        log.log(logging.WARNING if ok is False else logging.INFO, "%s", status)
        return status

    def status_of(self, stage: str, mark: CommitMarker) -> dict:
        """Return the status record of one batch."""
        return self._status_file(stage, mark).read_json()

    def stages(self) -> list[str]:
        """List the stages that have written a status record."""
        return (self.folder / "status").names()

    def statuses(self, stage: str, last: int | None = None) -> list[dict]:
        """Return a stage's status records, or the ``last`` N, oldest first. Unreadable ones are logged and skipped."""
        folder = self.folder / f"status/{stage}"
        valid_records = filter(
            None,
            (
                _read_status(folder / name)
                for name in reversed(folder.names(by_time=True))
            ),
        )
        return list(islice(valid_records, last))[::-1]

    def _status_file(self, stage: str, mark: CommitMarker | None) -> Location:
        if mark:
            return (
                self.folder / f"status/{stage}/{mark.writer}-{mark.position:010d}.json"
            )
        return (
            self.folder
            / f"status/{stage}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
        )


def _read_status(file: Location) -> dict | None:
    try:
        status = file.read_json()
    except ValueError:
        status = None
    if isinstance(status, dict):
        return status
    log.warning("The status record %s can't be read.", file)
    return None
