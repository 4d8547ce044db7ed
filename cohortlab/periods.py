"""Validated day ranges and the pre/post periods of an experiment."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

Day = date | str

PERIODS = ("pre", "post")

_DATE_PATTERN = re.compile(r"(\d{4})(-?)(\d{2})\2(\d{2})", re.ASCII)


def parse_day(value: Day) -> date:
    """Parse a date, ``yyyy-MM-dd`` or ``yyyyMMdd``; raise ``ValueError`` for anything else."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    parts = _DATE_PATTERN.fullmatch(str(value))
    if not parts:
        raise ValueError(f"malformed day {value!r}: expected yyyy-MM-dd or yyyyMMdd")
    try:
        return date(int(parts[1]), int(parts[3]), int(parts[4]))
    except ValueError as error:
        raise ValueError(f"malformed day {value!r}: {error}") from error


@dataclass(frozen=True, init=False)
class DayRange:
    """An inclusive date range from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None
    end: date | None

    def __init__(self, start: Day | None = None, end: Day | None = None) -> None:
        object.__setattr__(self, "start", None if start is None else parse_day(start))
        object.__setattr__(self, "end", None if end is None else parse_day(end))
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def of(cls, days: Days) -> DayRange:
        """Convert a ``(start, end)`` pair to a range, or return an existing range unchanged."""
        return days if isinstance(days, cls) else cls(*days)

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def __iter__(self) -> Iterator[date]:
        return (
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        )

    @property
    def length(self) -> float:
        """The number of days, or infinity if the range is unbounded."""
        return (self.end - self.start).days + 1 if self.start and self.end else math.inf

    def contains(self, day: str = "day") -> Column:
        """Build a range predicate on the raw column, allowing partition and row group pruning."""
        bounds = ((">=", self.start), ("<=", self.end))
        predicates = [f"`{day}` {op} DATE '{bound}'" for op, bound in bounds if bound]
        return expr(" AND ".join(predicates) or "true")

    def widen(self, before: int = 0, after: int = 0) -> DayRange:
        """Return the range extended by ``before`` days at the start and ``after`` at the end."""
        return DayRange(
            self.start
            and self.start - timedelta(min(before, (self.start - date.min).days)),
            self.end and self.end + timedelta(min(after, (date.max - self.end).days)),
        )

    def overlap(self, other: DayRange) -> DayRange | None:
        """Return the intersection of the two ranges, or ``None`` if they are disjoint."""
        start = max(filter(None, (self.start, other.start)), default=None)
        end = min(filter(None, (self.end, other.end)), default=None)
        return None if start and end and start > end else DayRange(start, end)

    def cover(self, other: DayRange) -> DayRange:
        """Return the smallest range that contains both ranges."""
        return DayRange(
            self.start and other.start and min(self.start, other.start),
            self.end and other.end and max(self.end, other.end),
        )


Days = DayRange | tuple[Day | None, Day | None]

ALL_DAYS = DayRange()


@dataclass(frozen=True, init=False)
class Periods:
    """An experiment's pre and post periods, shared by all arms to keep their dates consistent."""

    pre: DayRange
    post: DayRange

    def __init__(self, pre: Days, post: Days) -> None:
        object.__setattr__(self, "pre", DayRange.of(pre))
        object.__setattr__(self, "post", DayRange.of(post))
        if not (self.pre.end and self.post.start and self.pre.end < self.post.start):
            raise ValueError("the pre period must end before the post period starts")

    @property
    def span(self) -> DayRange:
        """The date range to scan to cover both periods."""
        return self.pre.cover(self.post)

    def label(self, day: str = "day") -> Column:
        """Label each day ``pre`` or ``post``, or null if it is outside both periods."""
        return when(self.pre.contains(day), "pre").when(self.post.contains(day), "post")
