"""Incremental recomputation of the part of a time series that a batch may have changed.

Row-based windows can span gaps of any length, so no fixed time range is guaranteed to contain a changed
row's neighbours. An index of row counts per asset and day identifies exactly which days contain them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when, zeroifnull

from tickloom.functions.times import floor_day
from tickloom.operators.frames import conform_to_schema, union_all
from tickloom.operators.skew import LookupTable, filter_by_keys
from tickloom.schemas import LONG, TEXT, TIME, build_schema
from tickloom.session import run_concurrently
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import computed_once
from tickloom.sources.workspace import Workspace

_ASSET_DAY_KEY = ["crypto", "day_start"]
_NEARBY_DAYS = 2
_INDEX_ROW_SCHEMA = build_schema(crypto=TEXT, ts_utc=TIME, rows=LONG)


class _AssetDays:
    """A lookup of (asset, day) keys, sized once and reused to filter rows and prune partitions."""

    def __init__(self, asset_days: DataFrame) -> None:
        self.lookup = LookupTable(asset_days.select(*_ASSET_DAY_KEY), _ASSET_DAY_KEY)

    def parts(self, table: Table) -> set[str]:
        """Return the partitions of ``table`` that contain these asset-days."""
        return table.parts_of(
            self.lookup.table.withColumnRenamed("day_start", "ts_utc")
        )

    def pick(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter ``df`` to these asset-days, or exclude them if ``how`` is ``left_anti``."""
        with_day_df = df.withColumn("day_start", floor_day("ts_utc"))
        return self.lookup.attach(with_day_df, ["ts_utc"], how).select(*df.columns)


class RecomputeScope:
    """The asset-days affected by a batch, and the input asset-days required to recompute them."""

    def __init__(self, required_days: DataFrame) -> None:
        self.assets = required_days.select("crypto").distinct()
        self._needed, self._affected = run_concurrently(
            required_days.sparkSession,
            lambda: _AssetDays(required_days),
            lambda: _AssetDays(required_days.filter("affected")),
        )

    def context(self, table: Table) -> DataFrame:
        """Read the rows of ``table`` that the affected results depend on."""
        return self._needed.pick(table.stored(self._needed.parts(table)))

    def affected(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the affected asset-days."""
        return self._affected.pick(df)

    def outdated(self, table: Table) -> DataFrame:
        """Read the rows of ``table`` that :meth:`replace` would overwrite."""
        return self.affected(table.read(self._affected.parts(table)))

    def replace(
        self, table: Table, recomputed_df: DataFrame, mark: CommitMarker
    ) -> None:
        """Overwrite the affected asset-days of ``table`` from ``recomputed_df``, deleting rows no longer present."""
        partitions = self._affected.parts(table)
        unaffected_df = self._affected.pick(table.read(partitions), "left_anti")
        table.replace(
            union_all(
                unaffected_df,
                self._affected.pick(conform_to_schema(recomputed_df, table.schema)),
            ),
            partitions,
            mark,
        )


class DayIndex:
    """Row counts per asset and day for a series whose window spans ``before`` preceding and ``after`` following rows.

    The series is derived by applying ``series_of`` to the ``source`` table. The index is partitioned like that
    table, and refreshes the partitions that any writer has changed since the last refresh.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        source: Table,
        series_of: Callable[[DataFrame], DataFrame] = lambda df: df,
        before: int = 0,
        after: int = 0,
    ) -> None:
        self.table = workspace.history(
            f"state/{name}", _INDEX_ROW_SCHEMA, buckets=source.bucket_count()
        )
        self.source = source
        self.series_of = series_of
        self.before = before
        self.after = after

    @contextmanager
    def scope(self, changes_df: DataFrame) -> Iterator[RecomputeScope]:
        """Yield the recompute scope for ``changes_df``, which must already be written to the source.

        Only the index entries of the changed assets are considered.
        """
        self._recount()
        with computed_once(self._needed(changes_df)) as (required_days, _):
            yield RecomputeScope(required_days)

    def _recount(self) -> None:
        indexed_version = self.table.position("source_version")
        changed_partitions = self.source.parts(since=indexed_version or 0)
        series_df = self.series_of(self.source.stored(changed_partitions))
        daily_counts = series_df.groupBy(
            "crypto", floor_day("ts_utc").alias("ts_utc")
        ).agg(count("*").alias("rows"))
        stale_partitions = (
            None
            if indexed_version is None
            else changed_partitions | (self.table.parts() - self.source.parts())
        )
        self.table.replace(
            daily_counts,
            stale_partitions,
            CommitMarker("source_version", self.source.version()),
        )

    def _entries_around(self, changes_df: DataFrame) -> DataFrame:
        """Read the changed assets' index entries near the changed days, widening the range if it has too few rows."""
        changed_day = floor_day("ts_utc")
        change_ranges = changes_df.groupBy("crypto").agg(
            F.min(changed_day).alias("since"), F.max(changed_day).alias("until")
        )
        changed_dates = _partition_dates(self.table.parts_of(changes_df))
        indexed_dates = _partition_dates(self.table.parts())
        earlier_dates = sorted(
            day for day in indexed_dates if day < min(changed_dates, default="")
        )[:-_NEARBY_DAYS]
        later_dates = sorted(
            day for day in indexed_dates if day > max(changed_dates, default="")
        )[_NEARBY_DAYS:]
        nearby_df = filter_by_keys(
            self.table.read(indexed_dates.difference(earlier_dates, later_dates)),
            change_ranges,
            "crypto",
        )

        def read_extra_entries(
            dates: list[str], is_outside_range: Column
        ) -> list[DataFrame]:
            margin_rows = zeroifnull(F.sum(when(is_outside_range, col("rows")))).alias(
                "margin"
            )
            assets_to_extend = (
                change_ranges.join(nearby_df, "crypto", "left")
                .groupBy("crypto")
                .agg(margin_rows)
            )
            assets_to_extend = assets_to_extend.filter(
                col("margin") < self.before + self.after
            )
            return (
                [filter_by_keys(self.table.read(dates), assets_to_extend, "crypto")]
                if dates and not assets_to_extend.isEmpty()
                else []
            )

        day = col("ts_utc")
        return union_all(
            nearby_df,
            *read_extra_entries(earlier_dates, day < col("since")),
            *read_extra_entries(later_dates, day > col("until")),
        )

    def _needed(self, changes_df: DataFrame) -> DataFrame:
        indexed_df = self._entries_around(changes_df)
        entries_df = union_all(
            indexed_df,
            changes_df.select("crypto", "ts_utc", lit(True).alias("changed")),
        )
        daily_counts = entries_df.groupBy(
            "crypto", floor_day("ts_utc").alias("day_start")
        ).agg(
            zeroifnull(F.sum("rows")).alias("rows"),
            (count("changed") > 0).alias("changed"),
        )
        asc_window = Window.partitionBy("crypto").orderBy("day_start")
        desc_window = Window.partitionBy("crypto").orderBy(desc("day_start"))
        is_changed = col("changed")
        end_offset = col("end")
        start_offset = end_offset - col("rows")
        distances_df = daily_counts.withColumn(
            "end", F.sum("rows").over(asc_window)
        ).withColumns(
            {
                "since_change": start_offset
                - F.max(when(is_changed, end_offset)).over(asc_window),
                "until_change": F.min(when(is_changed, start_offset)).over(desc_window)
                - end_offset,
            }
        )

        def is_near_change(rows_since: int, rows_until: int) -> Column:
            is_in_range = (col("since_change") < rows_since) | (
                col("until_change") < rows_until
            )
            return is_changed | coalesce(is_in_range, lit(False))

        window_span = self.before + self.after
        return distances_df.filter(is_near_change(window_span, window_span)).select(
            *_ASSET_DAY_KEY, is_near_change(self.before, self.after).alias("affected")
        )


def _partition_dates(partitions: set[str]) -> set[str]:
    return {partition_name.partition("_")[0] for partition_name in partitions}
