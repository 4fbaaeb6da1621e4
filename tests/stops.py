"""Helpers that inject job failures immediately before and after a table commit."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.errors import StreamingQueryException

from tickloom.sources.files import Location

_FAILURE_MESSAGE = "stopped by the test"
_pending_failures: set[tuple[str, str]] = set()


def with_failure_injection(
    publish: Callable[[Location, dict], None],
) -> Callable[[Location, dict], None]:
    """Wrap the commit file writer so that it fails once at each pending failure point."""

    def fail_if_pending(*failure_point: str) -> None:
        if failure_point in _pending_failures:
            _pending_failures.remove(failure_point)
            raise InterruptedError(_FAILURE_MESSAGE)

    def wrapper(file: Location, content: dict) -> None:
        fail_if_pending(file.path, "before")
        publish(file, content)
        fail_if_pending(file.path, "after")

    return wrapper


def run_with_injected_failures(
    job: Callable[[], object], output_dir: str, tables: Sequence[str], version: int
) -> None:
    """Rerun a job, failing it before and after each given table commits ``version``, then run it to completion."""
    commit_paths = (
        f"{output_dir}/{table}/_commits/{version:010d}.json" for table in tables
    )
    failure_points = {
        (path, phase) for path in commit_paths for phase in ("before", "after")
    }
    _pending_failures.update(failure_points)
    while failure_points & _pending_failures:
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match=_FAILURE_MESSAGE
        ):
            job()
    job()
