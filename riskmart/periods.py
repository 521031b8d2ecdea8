"""Month arithmetic and the time windows of a model run."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ONE_DAY = timedelta(days=1)


def as_date(value: date | str) -> date:
    """A date, or text written exactly ``yyyy-MM-dd``; any other text raises ``ValueError``."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"expected a date written yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(value)


def as_month(value: date | str) -> date:
    """Like :func:`as_date` for jobs that work on whole months, which are named by their first day."""
    day = as_date(value)
    if day.day != 1:
        raise ValueError(f"expected the first day of a month, got {day}")
    return day


def add_months(day: date, months: int) -> date:
    """Move by calendar months; a day that the target month lacks becomes its last day."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_range(first: date | str, last: date | str) -> list[date]:
    """The first days of all months from ``first``'s to ``last``'s, both included."""
    first, last = as_date(first).replace(day=1), as_date(last)
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [add_months(first, offset) for offset in range(count)]


@dataclass(frozen=True)
class Period:
    """A range of snapshot dates, closed at both ends."""

    start: date
    end: date

    def covers(self) -> Column:
        """Whether a row's ``snapshot_date`` lies in the period; this reaches the scan as a filter."""
        return F.col("snapshot_date").between(self.start, self.end)

    def of(self, rows: DataFrame) -> DataFrame:
        """The rows dated in the period."""
        return rows.filter(self.covers())

    def months(self) -> list[date]:
        """The firsts of month in the period."""
        return [
            month for month in month_range(self.start, self.end) if month >= self.start
        ]


@dataclass(frozen=True)
class ModelCalendar:
    """The windows on which a model of a given date is trained, tested and monitored.

    The months just before the model date are held out of time. The development months before
    those are cut in two, the earlier part for training, whose last month is included.
    """

    model_date: date
    development_months: int = 12
    oot_months: int = 2
    train_share: float = 0.8

    @classmethod
    def at(cls, model_date: date | str) -> ModelCalendar:
        """The standard calendar of a model date."""
        return cls(as_date(model_date))

    @property
    def oot(self) -> Period:
        return Period(
            add_months(self.model_date, -self.oot_months), self.model_date - _ONE_DAY
        )

    @property
    def train(self) -> Period:
        start = add_months(self.oot.start, -self.development_months)
        return Period(
            start, add_months(start, int(self.development_months * self.train_share))
        )

    @property
    def test(self) -> Period:
        return Period(self.train.end + _ONE_DAY, self.oot.start - _ONE_DAY)

    @property
    def modelling(self) -> Period:
        """Train, test and out-of-time windows together."""
        return Period(self.train.start, self.oot.end)

    @property
    def current(self) -> Period:
        """The calendar month of the model date."""
        first = self.model_date.replace(day=1)
        return Period(first, add_months(first, 1) - _ONE_DAY)

    def windows(self) -> dict[str, Period]:
        """All four windows by name."""
        return {
            "train": self.train,
            "test": self.test,
            "oot": self.oot,
            "current": self.current,
        }

    def version(self, family: str) -> str:
        """The name under which this date's model of a family is stored."""
        return f"{family}_model_{self.model_date:%Y_%m_%d}"
