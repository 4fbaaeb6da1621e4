"""Tables that use native Spark bucketing, so joins and aggregations on their keys avoid a shuffle.

Spark only reads bucketing metadata from a catalog. Each write goes to a new folder, a small commit file marks
it as the current version, and readers register that folder in their session catalog. No metastore is needed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.sources.files import Location


@dataclass(frozen=True)
class BucketedTable:
    """A table in ``folder``, hash-bucketed on all its ``keys`` and sorted by them within each bucket."""

    folder: Location
    keys: Sequence[str]

    def replace(self, df: DataFrame, num_buckets: int) -> None:
        """Atomically overwrite the table with ``df``, writing one file per bucket."""
        write_id = f"write-{uuid.uuid4().hex}"
        writer = (
            df.repartition(num_buckets, *self.keys)
            .write.bucketBy(num_buckets, *self.keys)
            .sortBy(*self.keys)
        )
        writer.saveAsTable(
            self._catalog_name(write_id),
            "parquet",
            path=(self.folder / write_id).qualified(),
        )
        commit = {
            "write": write_id,
            "buckets": num_buckets,
            "columns": df.schema.toNullable().toDDL(),
        }
        (self._notes() / f"{len(self._notes().names()) + 1:010d}.json").publish_json(
            commit
        )

    def read(self) -> DataFrame:
        """Read the latest committed version of the table, regardless of which session wrote it."""
        spark = self.folder.spark
        commit_files = self._notes().names()
        if not commit_files:
            raise FileNotFoundError(f"The table {self.folder} hasn't been written.")
        commit = (self._notes() / commit_files[-1]).read_json()
        table_name = self._catalog_name(commit["write"])
        keys_sql = ", ".join(self.keys)
        location = (
            (self.folder / commit["write"])
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({commit['columns']}) USING parquet "
            f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {int(commit['buckets'])} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)

    def _notes(self) -> Location:
        return self.folder / "_commits"

    def _catalog_name(self, write_id: str) -> str:
        return (
            "tickloom_"
            + hashlib.sha256((self.folder / write_id).qualified().encode()).hexdigest()[
                :32
            ]
        )
