"""Track which landed payloads a job has ingested, so that each run processes only new data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.operators.skew import LookupTable
from tickloom.schemas import LONG, TIME, build_schema
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.workspace import Workspace

_ENTRY_SCHEMA = build_schema(landed_id=LONG, landed_at=TIME)


class IngestLedger:
    """A record of the payloads ingested into the ``target`` table, keyed by id and landing time.

    Payloads may land in any order and in several folders. A run first records the payloads it claims.
    The claim takes effect once the target commits the run's marker, so a run that fails before the
    commit can be retried, and one that fails after it ingests nothing twice.
    """

    def __init__(self, workspace: Workspace, name: str, target: Table) -> None:
        self.name = name
        self.target = target
        self.claimed = workspace.table(f"state/{name}_claimed", _ENTRY_SCHEMA)
        self.taken = workspace.table(
            f"state/{name}_taken", _ENTRY_SCHEMA, split_by="landed_at"
        )

    def claim(
        self, payloads: DataFrame, id_col: str, time_col: str
    ) -> tuple[DataFrame, CommitMarker] | None:
        """Claim and return new payloads with their commit marker, or None if a run after the first finds none."""
        last_run = self.target.position(self.name) or 0
        if last_run:
            self.taken.append(self.claimed.read(), CommitMarker(self.name, last_run))
        entries = payloads.withColumns(
            {"landed_id": col(id_col), "landed_at": col(time_col)}
        )
        ingested = self.taken.read(self.taken.parts_of(entries) if last_run else None)
        self.claimed.replace(
            entries.select(*_ENTRY_SCHEMA.names).join(
                ingested, _ENTRY_SCHEMA.names, "left_anti"
            )
        )
        if last_run:
            [(min_id,)] = self.claimed.read().agg(F.min("landed_id")).collect()
            if min_id is None:
                return None
            # This filter is pushed down to the scan, which then skips the bodies in older files.
            recent = entries.filter(col(id_col) >= min_id)
            entries = LookupTable(self.claimed.read(), _ENTRY_SCHEMA.names).attach(
                recent, ["landed_id"], "left_semi"
            )
        return entries.select(*payloads.columns), CommitMarker(self.name, last_run + 1)

    def forget(self) -> None:
        """Reset the ledger so that the next run re-ingests every payload. Required after rebuilding the target."""
        if last_run := self.target.position(self.name):
            self.taken.append(self.claimed.read(), CommitMarker(self.name, last_run))
            self.taken.replace(self.taken.read().limit(0))
