"""Train/test splits that are independent of row order and partitioning."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unix_micros, xxhash64

from tickloom.functions.times import MICROS_PER_HOUR

# Hold out 1/N of the examples as the test set.
TEST_SPLIT_DENOMINATOR = 5

_BIN_MICROS = (MICROS_PER_HOUR, 1_000_000, 1_000, 1)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def is_random_test(seed: int) -> Column:
    """Return a deterministic predicate that selects 20% of the examples by hashing asset, timestamp and seed."""
    return (
        pmod(xxhash64(lit(seed), "crypto", "ts_utc"), lit(TEST_SPLIT_DENOMINATOR)) == 0
    )


@dataclass(frozen=True)
class TimeSplit:
    """A chronological split. ``cut`` is the inclusive training cutoff, or None if there are no examples."""

    examples: int
    cut: datetime | None

    @property
    def is_test(self) -> Column:
        """Predicate that matches examples after the cutoff."""
        return col("ts_utc") > lit(self.cut)


def find_time_split(examples: DataFrame) -> TimeSplit:
    """Find the earliest ``ts_utc`` with at least 80% of the examples at or before it.

    To avoid a global sort, an hourly histogram locates the hour containing the cutoff, and
    progressively finer histograms of that hour narrow it down to a single timestamp.
    """
    timestamps = examples.select(unix_micros("ts_utc").alias("micros"))
    bins = _histogram(timestamps, _BIN_MICROS[0])
    total = sum(time_bin.rows for time_bin in bins)
    if not total:
        return TimeSplit(0, None)
    cutoff_rank = total - total // TEST_SPLIT_DENOMINATOR
    bin_widths = iter(_BIN_MICROS[1:])
    while True:
        for time_bin in bins:
            if cutoff_rank <= time_bin.rows:
                break
            cutoff_rank -= time_bin.rows
        if time_bin.low == time_bin.high:
            return TimeSplit(total, _EPOCH + timedelta(microseconds=time_bin.low))
        bins = _histogram(
            timestamps.filter(col("micros").between(time_bin.low, time_bin.high)),
            next(bin_widths),
        )


def _histogram(timestamps: DataFrame, bin_width: int) -> list[Row]:
    micros = col("micros")
    bins = timestamps.groupBy(micros - pmod(micros, lit(bin_width))).agg(
        F.min(micros).alias("low"),
        F.max(micros).alias("high"),
        count("*").alias("rows"),
    )
    return sorted(bins.collect(), key=lambda time_bin: time_bin.low)
