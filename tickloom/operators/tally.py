"""Row count metrics collected during a write, avoiding a second scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if

from tickloom.schemas import BOOLEAN, build_schema


class WriteMetrics:
    """Count the total ``rows`` of a write and those matching each named condition. A no-op if ``conditions`` is None.

    Conditions are evaluated into flag columns early, while their input columns are still available. The flags
    are counted after the last shuffle, because Spark counts a retried task exactly once only in a job's final stage.
    """

    def __init__(self, conditions: Mapping[str, Column] | None) -> None:
        self._conditions = dict(conditions or {})
        self._observation = None if conditions is None else Observation()
        self.flags = build_schema(
            **{f"_is_{name}": BOOLEAN for name in self._conditions}
        )

    def flagged(self, df: DataFrame) -> DataFrame:
        """Add a boolean column for each condition, as named in ``flags``."""
        return (
            df.withColumns(dict(zip(self.flags.names, self._conditions.values())))
            if self._conditions
            else df
        )

    def watched(self, flagged_df: DataFrame) -> DataFrame:
        """Attach the observation and drop the flag columns. The next action on the result collects the counts."""
        if self._observation is None:
            return flagged_df
        return flagged_df.observe(self._observation, *self._aggregates()).drop(
            *self.flags.names
        )

    def counts(self) -> dict[str, int]:
        """Return the counts. Call this after the observed DataFrame has been written."""
        return {} if self._observation is None else dict(self._observation.get)

    def recount(self, df: DataFrame) -> dict[str, int]:
        """Compute the same counts in a separate pass, for rows already written by an earlier attempt."""
        return (
            {}
            if self._observation is None
            else self.flagged(df).agg(*self._aggregates()).first().asDict()
        )

    def _aggregates(self) -> list[Column]:
        condition_counts = (
            count_if(flag).alias(name)
            for name, flag in zip(self._conditions, self.flags.names)
        )
        return [count("*").alias("rows"), *condition_counts]
