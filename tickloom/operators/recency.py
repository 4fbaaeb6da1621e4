"""Per-asset lookback windows, measured from each asset's latest timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.functions.times import add_hours
from tickloom.operators.skew import HotKeys, LookupTable, hot_keys_from_counts
from tickloom.sources.scratch import materialize

DEFAULT_WINDOW_HOURS = 72
MIN_WINDOW_HOURS = 24
MAX_WINDOW_HOURS = 336


def validate_window(hours: int) -> int:
    """Return ``hours``, or raise ValueError if it is outside the range that reports support."""
    if not MIN_WINDOW_HOURS <= hours <= MAX_WINDOW_HOURS:
        raise ValueError(
            f"The window must be {MIN_WINDOW_HOURS} to {MAX_WINDOW_HOURS} hours long, not {hours}."
        )
    return hours


class RecentWindow:
    """A lookback window for each asset in ``rows``, starting ``hours`` before its latest ``ts_utc``."""

    def __init__(self, rows: DataFrame, hours: int) -> None:
        window_start = add_hours(F.max("ts_utc"), -validate_window(hours))
        self._assets = materialize(
            rows.groupBy("crypto").agg(
                window_start.alias("_opens"), count("*").alias("count")
            )
        )
        self._opens = LookupTable(self._assets.drop("count"), ["crypto"])

    def hot(self) -> HotKeys:
        """Return the hot keys: assets with too many rows for a single task."""
        return hot_keys_from_counts(self._assets, "crypto")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Filter to rows at or after their asset's window start, keeping older rows out of downstream shuffles."""
        joined_df = self._opens.attach(rows, spread_by=["ts_utc", "seq"])
        return joined_df.filter(col("ts_utc") >= col("_opens")).drop("_opens")
