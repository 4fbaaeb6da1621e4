"""Split a corpus into shards of roughly equal byte size, using only built-in Spark functions.

Documents are sorted by the hash of their group key, which shuffles the corpus deterministically and keeps
each group together. Shards are contiguous ranges in that order. A binary search finds the minimum
capacity at which greedy packing fits in the requested number of shards, and the corpus is split at
that capacity. The search reads the table of cumulative sizes only near candidate split points.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    lag,
    length,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import exactly
from tickloom.sources.scratch import materialize


@dataclass(frozen=True)
class ShardPlan:
    """An assignment of documents to shards.

    ``assignments`` has ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the consecutive row index within
    the shard. ``documents`` is the input plus a ``shard`` column. ``capacity`` is the size of the largest shard.
    """

    capacity: int
    assignments: DataFrame
    documents: DataFrame

    def write(self, path: str) -> None:
        """Write one ``shard=N`` Parquet directory per shard. Reading its files in name order yields slot order."""
        self.documents.write.partitionBy("shard").parquet(path)


def plan_shards(
    docs: DataFrame,
    num_shards: int = 16,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str | None = None,
    fan_out: int = 512,
) -> ShardPlan:
    """Shard ``docs`` in hash order, minimizing the size of the largest shard without splitting any group.

    Rows are grouped by ``group_col`` if given, otherwise by text; nulls form one group. A row's size is
    its UTF-8 byte length plus 1, with null text treated as empty. Among split points that respect the
    capacity, those closest to an even split are chosen. A group larger than an even share determines the
    capacity. Some shards are empty if there are fewer groups than shards, and all are for empty input.

    Every row gets a slot, including duplicates and rows with a null id; ties are broken by id. An existing
    ``shard`` column is replaced. ``fan_out`` is the number of subranges that a row range is divided into
    at each refinement step of the search; it doesn't affect the result.
    """
    if num_shards < 1 or fan_out < 2:
        raise ValueError(
            "There must be at least one shard, and a fan-out of at least 2."
        )
    content = coalesce(exactly(text_col), lit("")).cast("binary")
    group_key = xxhash64(exactly(group_col or text_col))
    doc_id = exactly(id_col).cast("long")
    size = length(content).cast("long") + 1
    checksum = crc32(content)
    doc_sizes = docs.select(
        group_key.alias("key"),
        doc_id.alias("doc_id"),
        checksum.alias("text_crc32"),
        size.alias("size"),
    )
    doc_offsets = _with_running_totals(materialize(doc_sizes))

    boundaries = _GroupBoundaryIndex(doc_offsets, fan_out)
    capacity = _find_min_capacity(boundaries, num_shards)
    starts = [
        boundaries.at(offset)
        for offset in _find_balanced_offsets(boundaries, num_shards, capacity)
        if offset < boundaries.total
    ]
    first_keys = [start.key for start in starts]
    assignments = doc_offsets.select(
        "doc_id",
        "size",
        "text_crc32",
        _range_lookup(col("key"), first_keys, range(num_shards)).alias("shard"),
        (
            col("row")
            - _range_lookup(
                col("key"), first_keys, [start.row for start in starts] or [0]
            )
        ).alias("slot"),
    )
    sort_cols = [col("shard"), group_key, doc_id, checksum]
    sharded_docs = docs.withColumn(
        "shard", _range_lookup(group_key, first_keys, range(num_shards))
    )
    return ShardPlan(
        capacity,
        assignments,
        sharded_docs.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
    )


def _with_running_totals(df: DataFrame) -> DataFrame:
    """Add the global ``row`` index, the byte ``offset``, and ``opens_group``, which flags each group's first row.

    Rows are range-partitioned by group key and id, so a skewed group is spread across many tasks.
    """
    sort_cols = ["key", "doc_id", "text_crc32", "size"]
    partitioned = materialize(
        df.repartitionByRange(*sort_cols).withColumn("part", spark_partition_id())
    )
    # There is only one row per partition, which keeps both this global window and the broadcast small.
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_exprs = (
        count("*").alias("n"),
        F.sum("size").alias("bytes"),
        F.max("key").alias("last"),
    )
    partition_offsets = (
        partitioned.groupBy("part")
        .agg(*agg_exprs)
        .select(
            "part",
            zeroifnull(F.sum("n").over(preceding_partitions)).alias("rows_before"),
            zeroifnull(F.sum("bytes").over(preceding_partitions)).alias("bytes_before"),
            F.max("last").over(preceding_partitions).alias("key_before"),
        )
    )
    partition_window = Window.partitionBy("part").orderBy(*sort_cols)
    cumulative_bytes = F.sum("size").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialize(
        partitioned.join(broadcast(partition_offsets), "part").select(
            *sort_cols,
            (col("rows_before") + row_number().over(partition_window) - 1).alias("row"),
            (col("bytes_before") + cumulative_bytes - col("size")).alias("offset"),
            (
                ~col("key").eqNullSafe(
                    coalesce(lag("key").over(partition_window), "key_before")
                )
            ).alias("opens_group"),
        )
    )


class _RowRange(NamedTuple):
    """An aligned range of ``width`` rows, with the number of ``groups`` starting in it and the first one's position."""

    offset: int
    row: int
    key: int
    groups: int
    width: int


class _GroupBoundaryIndex:
    """A lazily refined index of the byte offsets at which groups start.

    A lookup inside a range with multiple groups is approximate. Such ranges are recorded in ``doubts`` and
    refined in a batch, so driver memory grows with the shard count and the logarithm of the row count.
    """

    def __init__(self, doc_offsets: DataFrame, fan_out: int) -> None:
        self.starts = doc_offsets.filter("opens_group")
        self.fan_out = fan_out
        num_rows, self.total, first_key = doc_offsets.agg(
            count("*"), zeroifnull(F.sum("size")), F.min("key")
        ).first()
        width = 1
        while width < num_rows:
            width *= fan_out
        self.known = {
            0: _RowRange(0, 0, first_key, num_rows, width),
            self.total: _RowRange(self.total, num_rows, 0, 0, 1),
        }
        self.offsets = sorted(self.known)
        self.doubts: set[_RowRange] = set()

    def at(self, offset: int) -> _RowRange:
        """Return the indexed row range that contains ``offset``."""
        return self.known[self.offsets[bisect_right(self.offsets, offset) - 1]]

    def around(self, offset: int) -> tuple[int, int]:
        """Return the floor and ceiling boundaries of ``offset``, or ``offset`` itself if its range needs refining."""
        offset = min(max(offset, 0), self.total)
        row_range = self.at(offset)
        if row_range.offset == offset:
            return offset, offset
        if row_range.groups > 1:
            self.doubts.add(row_range)
            return offset, offset
        return row_range.offset, self.offsets[bisect_right(self.offsets, offset)]

    def clear_doubts(self) -> None:
        """Refine the row ranges in which lookups were approximate."""
        for width, row_ranges in groupby(
            sorted(self.doubts, key=lambda r: r.width), lambda r: r.width
        ):
            predicate = " OR ".join(
                f"(row >= {r.row} AND row < {(r.row // width + 1) * width})"
                for r in row_ranges
            )
            subrange_width = width // self.fan_out
            subranges = self.starts.filter(predicate).groupBy(
                expr(f"row DIV {subrange_width}")
            )
            for _, *stats in subranges.agg(
                F.min("offset"), F.min("row"), F.min("key"), count("*")
            ).collect():
                self.known[stats[0]] = _RowRange(*stats, subrange_width)
        self.offsets = sorted(self.known)

    def exactly(self, compute_offsets: Callable[[], list[int]]) -> list[int]:
        """Rerun ``compute_offsets``, refining the index until every lookup is exact."""
        while True:
            self.doubts.clear()
            offsets = compute_offsets()
            if not self.doubts:
                return offsets
            self.clear_doubts()


def _find_min_capacity(boundaries: _GroupBoundaryIndex, num_shards: int) -> int:
    low = -(-boundaries.total // num_shards)
    high = boundaries.total
    while low < high:
        middle = (low + high) // 2
        low, high = (
            (low, middle)
            if _fits_in_shards(boundaries, num_shards, middle)
            else (middle + 1, high)
        )
    return low


def _fits_in_shards(
    boundaries: _GroupBoundaryIndex, num_shards: int, capacity: int
) -> bool:
    """Check whether greedy packing fits, refining the index until the lower and upper bounds give the same answer."""
    while True:
        boundaries.doubts.clear()
        lower_bound = upper_bound = 0
        for _ in range(num_shards):
            lower_bound = boundaries.at(lower_bound + capacity).offset
            upper_bound = boundaries.around(upper_bound + capacity)[0]
        if lower_bound == boundaries.total or upper_bound < boundaries.total:
            return lower_bound == boundaries.total
        boundaries.clear_doubts()


def _find_balanced_offsets(
    boundaries: _GroupBoundaryIndex, num_shards: int, capacity: int
) -> list[int]:
    """Return balanced shard start offsets. Filling each shard to capacity would leave the last ones underfilled."""

    def find_earliest_starts() -> list[int]:
        starts = [boundaries.total]
        for _ in range(num_shards - 1):
            starts.append(boundaries.around(starts[-1] - capacity)[1])
        return starts[:0:-1]

    def find_balanced_starts() -> list[int]:
        starts = [0]
        for shard_index, min_start in enumerate(earliest_starts):
            target = starts[-1] + -(
                -(boundaries.total - starts[-1]) // (num_shards - shard_index)
            )
            below, above = boundaries.around(max(target, min_start))
            prefer_above = (
                below < min_start
                or below == starts[-1]
                or above - target < target - below
            )
            starts.append(
                above if prefer_above and above - starts[-1] <= capacity else below
            )
        return starts

    earliest_starts = boundaries.exactly(find_earliest_starts)
    return boundaries.exactly(find_balanced_starts)


def _range_lookup(
    key: Column, first_keys: Sequence[int], values: Sequence[int]
) -> Column:
    """Build a binary search expression for the value of the last of the ascending ``first_keys`` that is <= ``key``."""
    if len(first_keys) <= 1:
        return lit(values[0])
    half = len(first_keys) // 2
    lower = _range_lookup(key, first_keys[:half], values[:half])
    upper = _range_lookup(key, first_keys[half:], values[half:])
    return when(key < first_keys[half], lower).otherwise(upper)
