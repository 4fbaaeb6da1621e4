"""Listener for the progress events that Spark emits after each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import listener

from tickloom.sources.files import Location

ProgressCallback = Callable[[listener.StreamingQueryProgress], None]


class ProgressListener(listener.StreamingQueryListener):
    """Forwards progress events for the query using ``checkpoint`` to ``on_progress``, and unregisters when it terminates.

    Events are delivered asynchronously after each batch, so one may be lost if the application stops before delivery.
    """

    def __init__(self, checkpoint: Location, on_progress: ProgressCallback) -> None:
        self._metadata = checkpoint / "metadata"
        self._on_progress = on_progress
        self._run_id = None

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if (
            self._run_id is None
            and self._metadata.exists()
            and self._metadata.read_json()["id"] == str(event.id)
        ):
            self._run_id = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        if (
            event.progress.runId == self._run_id
            and "addBatch" in event.progress.durationMs
        ):
            self._on_progress(event.progress)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._metadata.spark.streams.removeListener(self)
