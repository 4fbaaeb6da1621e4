"""A persistent, scalable Bloom filter that uses under four bytes per key.

It has no false negatives, so only the few possible matches need to be looked up in the table that stores
the keys. A filter can't be resized without its keys, so once it is full, a new *generation* is added
with capacity for another 25%. Full generations are never rewritten. Small batches are appended as
separate rows and compacted into their blocks once their storage overhead becomes significant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, lit, pmod

from tickloom.operators.bloom import (
    KEYS_PER_BLOCK,
    WORD_COLUMNS,
    block_index,
    required_blocks,
    block_might_contain,
    build_block_words,
)
from tickloom.operators.skew import filter_by_keys
from tickloom.schemas import INT, LONG, build_schema
from tickloom.sources.files import Location
from tickloom.sources.published import CommitMarker
from tickloom.sources.scratch import computed_once
from tickloom.sources.workspace import Workspace

_BLOCK_SCHEMA = build_schema(
    generation=INT, block=LONG, **dict.fromkeys(WORD_COLUMNS, LONG)
)
_BLOCK_KEY = ["generation", "block"]
_MIN_KEYS = 5000
_GROWTH_RATIO = 0.25
_KEYS_PER_UNCOMPACTED_ROW = 250
_KEYS_PER_UNCOMPACTED_WRITE = 100_000
_UNCOMPACTED_WRITE_ALLOWANCE = 8
# Each generation increases the false positive rate and the lookup cost.
_MAX_GENERATIONS = 16


@dataclass(frozen=True)
class _FilterMetadata:
    """Block count per generation, total key count, and the rows and writes appended since the last compaction."""

    blocks: tuple[int, ...] = ()
    keys: int = 0
    loose_rows: int = 0
    loose_writes: int = 0

    def is_compact(self) -> bool:
        """Return whether the uncompacted rows and their file footers are still small relative to the blocks."""
        rows_within_limit = (
            self.loose_rows <= max(self.keys, _MIN_KEYS) // _KEYS_PER_UNCOMPACTED_ROW
        )
        return (
            rows_within_limit
            and self.loose_writes
            <= _UNCOMPACTED_WRITE_ALLOWANCE + self.keys // _KEYS_PER_UNCOMPACTED_WRITE
        )

    def marks(self) -> list[CommitMarker]:
        """Serialize the metadata as markers to commit with the rows."""
        sizes = {
            f"blocks_{generation}": blocks
            for generation, blocks in enumerate(self.blocks)
        }
        counts = {
            "keys": self.keys,
            "loose_rows": self.loose_rows,
            "loose_writes": self.loose_writes,
        }
        return [
            CommitMarker(*entry)
            for entry in (sizes | counts | {"generations": len(self.blocks)}).items()
        ]


class KeyBloomFilter:
    """A Bloom filter over the column ``key``, stored in the table ``name``. Keys must be distinct and non-null."""

    def __init__(self, workspace: Workspace, name: str, key: str) -> None:
        self.key = key
        # Use enough buckets that generations rarely share one.
        layout = {"bucket_by": "generation", "buckets": 2**20, "order": ["block"]}
        self.table = workspace.table(
            name,
            _BLOCK_SCHEMA,
            **layout,
            options={"parquet.enable.dictionary": "false"},
        )

    def suspects(self, keys: DataFrame) -> DataFrame:
        """Return the keys that may have been added, with no false negatives and a false positive rate well under 1%.

        For a small set of keys, only the pages that contain their blocks are read.
        """
        metadata = self._shape()
        generations = explode(lit(list(range(len(metadata.blocks)))).cast("array<int>"))
        probes = self._placed(keys, generations, metadata)
        joined = probes.join(
            filter_by_keys(self.table.read(), probes, "block", exact=False), _BLOCK_KEY
        )
        return joined.filter(block_might_contain(self.key)).select(self.key).distinct()

    def extend(self, keys: DataFrame, marker: CommitMarker | None = None) -> None:
        """Add keys incrementally, without rescanning those added earlier. Adding a key again is a no-op."""
        if marker and self.table.has_seen(marker):
            return
        metadata = self._shape()
        self._add(
            (
                keys.join(self.suspects(keys), self.key, "left_anti")
                if metadata.keys
                else keys
            ),
            metadata,
            marker,
        )

    def rebuild(self, keys: DataFrame, marker: CommitMarker | None = None) -> None:
        """Rebuild the filter from the full set of keys as a single generation."""
        self._add(keys, _FilterMetadata(), marker)

    def needs_rebuild(self) -> bool:
        """Return whether the filter doesn't exist yet or has reached the generation limit (about 30x growth)."""
        return not 0 < len(self._shape().blocks) < _MAX_GENERATIONS

    def size(self) -> int:
        """Return the total size of the filter's files in bytes."""
        return sum(
            Location(self.table.spark, folder).size() for folder in self.table.folders()
        )

    def _shape(self) -> _FilterMetadata:
        markers = self.table.positions()
        blocks = tuple(
            markers[f"blocks_{generation}"]
            for generation in range(markers.get("generations", 0))
        )
        return _FilterMetadata(
            blocks,
            *(markers.get(name, 0) for name in ("keys", "loose_rows", "loose_writes")),
        )

    def _placed(
        self, keys: DataFrame, generation: Column, metadata: _FilterMetadata
    ) -> DataFrame:
        num_blocks = lit(list(metadata.blocks)).cast("array<long>")[col("generation")]
        return keys.select(self.key, generation.alias("generation")).withColumn(
            "block", block_index(self.key, num_blocks)
        )

    def _add(
        self, keys: DataFrame, metadata: _FilterMetadata, marker: CommitMarker | None
    ) -> None:
        with computed_once(keys) as (keys, count):
            latest_generation = len(metadata.blocks) - 1
            free_capacity = sum(metadata.blocks) * KEYS_PER_BLOCK - metadata.keys
            needs_new_generation = count > free_capacity or not metadata.blocks
            added_blocks = (
                (
                    required_blocks(
                        max(
                            count - free_capacity,
                            int(metadata.keys * _GROWTH_RATIO),
                            _MIN_KEYS,
                        )
                    ),
                )
                if needs_new_generation
                else ()
            )
            compacted_metadata = _FilterMetadata(
                metadata.blocks + added_blocks, metadata.keys + count
            )
            appended_metadata = _FilterMetadata(
                compacted_metadata.blocks,
                compacted_metadata.keys,
                metadata.loose_rows + count,
                metadata.loose_writes + 1,
            )
            is_overflow = pmod(F.hash(self.key), lit(max(count, 1))) >= free_capacity
            assigned_keys = self._placed(
                keys, latest_generation + is_overflow.cast("int"), compacted_metadata
            )
            new_rows = assigned_keys.groupBy(*_BLOCK_KEY).agg(
                *build_block_words(self.key)
            )

            if not needs_new_generation and appended_metadata.is_compact():
                self.table.append(new_rows, marker, *appended_metadata.marks())
                return
            partitions = self.table.parts_of(
                self.table.spark.range(1).select(
                    lit(latest_generation).alias("generation")
                )
            )
            combined = self.table.read(partitions).unionByName(new_rows)
            merged = combined.groupBy(*_BLOCK_KEY).agg(
                *(bit_or(word).alias(word) for word in WORD_COLUMNS)
            )
            self.table.replace(
                merged if metadata.blocks else new_rows,
                partitions if metadata.blocks else None,
                marker,
                *compacted_metadata.marks(),
            )
