"""Track the months each step has completed so that interrupted jobs can resume."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from riskmart.periods import add_months, as_month, month_range
from riskmart.sources.storage import Storage


def _consecutive_month_ranges(months: Iterable[date]) -> Iterator[tuple[date, date]]:
    """Return the first and last month of each range of consecutive months."""
    months = set(map(as_month, months))
    starts, ends = (
        sorted(month for month in months if add_months(month, offset) not in months)
        for offset in (-1, 1)
    )
    return zip(starts, ends)


class RunLog:
    """An append-only log with one file per event, named by timestamp, month range and new state.

    Data files alone cannot distinguish a completed month from a partially written or empty one.
    The latest event determines a month's state. Encoding events in file names means that one
    directory listing returns a step's full history and an interruption cannot truncate an event.
    Failure event files contain the error message.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder

    @contextmanager
    def step(self, step: str, months: Sequence[date]) -> Iterator[None]:
        """Log the months as started, then as finished on success or failed if the block raises."""
        self._record(step, months, "started")
        try:
            yield
        except Exception as error:
            self._record(step, months, "failed", str(error))
            raise
        self._record(step, months, "finished")

    def states(self, step: str) -> dict[date, str]:
        """Return the latest state of each month logged for the step."""
        states = {}
        for filename in self._storage.names(f"{self._folder}/{step}", "*.event"):
            _, start, end, state = filename.removesuffix(".event").split("_")
            states.update(dict.fromkeys(month_range(start, end), state))
        return states

    def finished(self, step: str) -> set[date]:
        return {
            month for month, state in self.states(step).items() if state == "finished"
        }

    def _record(
        self, step: str, months: Sequence[date], state: str, detail: str = ""
    ) -> None:
        for start, end in _consecutive_month_ranges(months):
            filename = f"{time.time_ns():020d}_{start}_{end}_{state}.event"
            self._storage.write_text(f"{self._folder}/{step}/{filename}", detail)
