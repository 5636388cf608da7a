"""Inject failures between a job's writes to simulate a node crash."""

from collections.abc import Callable, Container
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from traceloom.filesystem import Location


class Interruption(Exception):
    pass


def run_with_injected_failures(
    job: Callable[[], object], before: Container[int] = (), after: Container[int] = ()
) -> int:
    """Retry `job` until it succeeds and return the number of failures.

    Batch commit attempts are numbered from 1. The job fails just before the commits listed in
    `before` and just after those listed in `after`.
    """
    original_rename = Location.rename
    attempt_counter = count(1)

    def flaky_rename(location: Location, path: str) -> None:
        attempt = next(attempt_counter)
        if attempt not in before:
            original_rename(location, path)
        if attempt in before or attempt in after:
            raise Interruption(path)

    with patch.object(Location, "rename", flaky_rename):
        for n_failures in count():
            try:
                job()
                return n_failures
            except (Interruption, StreamingQueryException) as error:
                if "Interruption" not in f"{error!r} {error}":
                    raise
