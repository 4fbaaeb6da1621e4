"""Tables with atomic commits.

Spark writes each change to a new folder. The change becomes visible when a small commit file
listing the table's folders is published. A job that fails midway therefore leaves the previous
version readable, a job can read the table it is rewriting, and no file is ever overwritten.
A table can be partitioned by UTC day, by the hash bucket of a key or by both, and an upsert
rewrites only the affected partitions. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.functions.times import epoch_hour, utc_date
from tickloom.operators.frames import conform_to_schema, create_empty_df
from tickloom.operators.tally import WriteMetrics
from tickloom.sources.files import Location, parquet_options, normalize_path

MAX_FOLDERS_PER_PART = 48

_ROW_COUNT_KEY = "row_count"


class CommitMarker(NamedTuple):
    """A writer's progress, such as a streaming batch id, committed atomically with the data."""

    writer: str
    position: int


@dataclass(frozen=True)
class Table:
    """A published table.

    ``split_by`` is the timestamp column used to partition by day. ``bucket_by`` is the key used to hash the
    table, or each day, into ``buckets``; the bucket count is fixed by the first write. ``order`` is the sort
    order within each file. ``hidden`` columns are stored for use by writers and excluded from normal reads.
    A ``counted`` table maintains a running row count. ``merges_by_hour`` declares that an upsert affects only
    rows in the same hours as its input.

    Given a ``tally`` of named conditions, a write returns the number of ``rows`` written and a count per condition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    split_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 1
    order: Sequence[str] = ()
    hidden: StructType = field(default_factory=StructType)
    counted: bool = False
    merges_by_hour: bool = False
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return self._commit_file(1).exists()

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._head()["version"]

    def bucket_count(self) -> int:
        """Return the table's actual bucket count, which may differ from the configured one."""
        return self._head().get("buckets", 1)

    def parts(self, since: int = 0) -> set[str]:
        """Return the names of non-empty partitions, optionally only those written after version ``since``."""
        return {
            _partition_value(name)
            for name in self._head()["folders"]
            if int(name.split("-")[1]) > since
        }

    def parts_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partitions that ``rows`` belong to, or None (meaning all) for an unpartitioned table."""
        if not (self.split_by or self.bucket_by):
            return None
        return {
            partition
            for (partition,) in rows.select(self._part_name(self.bucket_count()))
            .distinct()
            .collect()
        }

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the current data folders, for other tools to read. A date in ``parts`` selects all its buckets."""
        return [
            f"{self.path}/{name}"
            for name in self._head()["folders"]
            if _matches_partitions(name, parts)
        ]

    def superseded(self) -> list[str]:
        """Return write folders that are no longer referenced. Cleanup is left to the deployment's retention policy."""
        in_use = {name.partition("/")[0] for name in self._head()["folders"]}
        return [
            f"{self.path}/{name}"
            for name in Location(self.spark, self.path).names()
            if name not in in_use
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, or the given partitions, as of the latest commit. A missing table reads as empty."""
        return self._load(self.schema, parts)

    def stored(self, parts: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the hidden columns."""
        return self._load(StructType([*self.schema, *self.hidden]), parts)

    def count(self) -> int:
        """Return the row count, from the running count if available or else from the file footers."""
        row_count = self.position(_ROW_COUNT_KEY)
        return self.read().count() if row_count is None else row_count

    def positions(self) -> dict[str, int]:
        """Return the last committed position of each writer."""
        return self._head()["marks"]

    def position(self, writer: str) -> int | None:
        """Return the last position that ``writer`` committed, if any."""
        return self.positions().get(writer)

    def has_seen(self, mark: CommitMarker) -> bool:
        """Return whether the write with this marker has already been committed."""
        position = self.position(mark.writer)
        return position is not None and position >= mark.position

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        mark: CommitMarker | None = None,
        *extra_marks: CommitMarker,
        tally: Mapping[str, Column] | None = None,
    ) -> dict[str, int]:
        """Overwrite the whole table, or the given partitions, with ``rows``."""
        return self._commit(rows, parts, mark, extra_marks, tally)

    def append(
        self,
        rows: DataFrame,
        mark: CommitMarker | None = None,
        *extra_marks: CommitMarker,
        tally: Mapping[str, Column] | None = None,
    ) -> dict[str, int]:
        """Append ``rows``. The write is skipped if ``mark`` is already committed, so replays are idempotent.

        A partition fragmented by many small appends is compacted into one folder.
        """
        counts = self._commit(rows, (), mark, extra_marks, tally)
        folder_counts = Counter(map(_partition_value, self._head()["folders"]))
        if fragmented := {
            partition
            for partition, count in folder_counts.items()
            if count > MAX_FOLDERS_PER_PART
        }:
            self.replace(self.stored(fragmented), fragmented)
        return counts

    def upsert(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        seed: DataFrame | None = None,
        mark: CommitMarker | None = None,
    ) -> None:
        """Overwrite the partitions that ``rows`` belong to with ``merge(stored, rows)``.

        A new table is initialized from ``seed``, if given. With ``merges_by_hour``, only folders that
        contain the same hours as ``rows`` are rewritten, so rows for a new hour are simply appended.
        """
        if not self.exists():
            self.replace(
                merge(self.stored() if seed is None else seed, rows), mark=mark
            )
            return
        parts = self.parts_of(rows)
        if self.merges_by_hour and self.folders(parts):
            parts = self._folders_sharing_hours(rows, parts)
        self.replace(merge(self.stored(parts), rows), parts, mark)

    def _folders_sharing_hours(
        self, rows: DataFrame, parts: Collection[str]
    ) -> set[str]:
        hour = struct(epoch_hour(self.split_by).alias("number")).alias("hour")
        folder = regexp_extract(
            normalize_path("file_path"), r"([^/]+/[^/]+)/[^/]+\z", 1
        )
        file_hours = self.read(parts).select(hour, "_metadata.file_path").distinct()
        overlapping = file_hours.join(rows.select(hour).distinct(), "hour", "left_semi")
        return {name for (name,) in overlapping.select(folder).distinct().collect()}

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _commit_file(self, version: int) -> Location:
        return self._at(f"_commits/{version:010d}.json")

    def _head(self) -> dict:
        """Return the latest commit. Versions are contiguous from 1, so a binary search avoids a directory listing."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._commit_file(n).exists(),
        )
        if not version:
            return {"version": 0, "folders": [], "marks": {}, "buckets": self.buckets}
        return self._commit_file(version).read_json()

    def _load(self, schema: StructType, parts: Collection[str] | None) -> DataFrame:
        folders = self.folders(parts)
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(folders, self.file_format, schema, **self.options)

    def _part_name(self, buckets: int) -> Column:
        """Build the partition value: a date, a bucket number, or both, as in ``2025-11-03_7``."""
        components = (
            [coalesce(utc_date(self.split_by).cast("string"), lit("unknown"))]
            if self.split_by
            else []
        )
        if self.bucket_by and (buckets > 1 or not self.split_by):
            components.append(
                pmod(xxhash64(self.bucket_by), lit(buckets)).cast("string")
            )
        return concat_ws("_", *components)

    def _commit(
        self,
        rows: DataFrame,
        replaced_parts: Collection[str] | None,
        mark: CommitMarker | None,
        extra_marks: Sequence[CommitMarker],
        conditions: Mapping[str, Column] | None,
    ) -> dict[str, int]:
        if mark and self.has_seen(mark):
            return WriteMetrics(conditions).recount(rows)
        head = self._head()
        metrics = WriteMetrics(
            {} if conditions is None and self.counted else conditions
        )
        version = head["version"] + 1
        retained_folders = [
            name
            for name in head["folders"]
            if not _matches_partitions(name, replaced_parts)
        ]
        new_folders = self._write(
            rows,
            f"write-{version:010d}-{uuid.uuid4().hex[:8]}",
            head.get("buckets", 1),
            metrics,
        )
        counts = metrics.counts()
        marks = head["marks"] | dict([mark, *extra_marks] if mark else extra_marks)
        marks.pop(_ROW_COUNT_KEY, None)
        if self.counted:
            removed_count = (
                self.read(replaced_parts).count()
                if 0 < len(retained_folders) < len(head["folders"])
                else 0
            )
            marks[_ROW_COUNT_KEY] = (
                self.count() - removed_count if retained_folders else 0
            ) + counts["rows"]
        self._commit_file(version).publish_json(
            head
            | {
                "version": version,
                "folders": retained_folders + new_folders,
                "marks": marks,
            }
        )
        return counts

    def _write(
        self, rows: DataFrame, name: str, buckets: int, tally: WriteMetrics
    ) -> list[str]:
        """Write a new folder and return the names of the leaf folders that hold its files."""
        rows = conform_to_schema(
            tally.flagged(rows), StructType([*self.schema, *self.hidden, *tally.flags])
        )
        target = self._at(name)
        options = {**parquet_options(self.schema), **self.options}
        if not (self.split_by or self.bucket_by):
            rows = tally.watched(rows)
            rows = rows.sortWithinPartitions(*self.order) if self.order else rows
            rows.write.save(str(target), self.file_format, **options)
            return [name]
        # Rebalancing coalesces small partitions into few files and splits skewed ones across many tasks.
        partition_col = "day" if self.split_by else "bucket"
        partitioned = rows.select(
            "*", self._part_name(buckets).alias(partition_col)
        ).hint("rebalance", partition_col)
        partitioned = tally.watched(partitioned).sortWithinPartitions(
            partition_col, *self.order
        )
        partitioned.write.save(
            str(target), self.file_format, partitionBy=partition_col, **options
        )
        return [f"{name}/{leaf}" for leaf in target.names()]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a published or plain Parquet table, inferring the schema from its files."""
    return spark.read.parquet(*Table(spark, path, StructType()).folders() or [path])


def _partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _matches_partitions(folder: str, parts: Collection[str] | None) -> bool:
    """Return whether ``parts`` selects a folder by name, partition value or date. None selects every folder."""
    return parts is None or any(
        name in parts
        for name in (
            folder,
            _partition_value(folder),
            _partition_value(folder).split("_")[0],
        )
    )
