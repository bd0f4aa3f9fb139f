"""Calendar helpers: day and week columns and the report windows derived from ``as_of``."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SUFFIX_FORMAT = "yyyyMMdd"


def parse_day(c: Column | str = "event_date") -> Column:
    """yyyyMMdd text as a date (the input is promised valid; ingest quarantines invalid rows)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c, SUFFIX_FORMAT)


def week_of(day: Column) -> Column:
    """Monday of the week holding ``day``, as a date."""
    return F.trunc(day, "week")


def iso(day: Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(day, "yyyy-MM-dd")


def suffix(d: dt.date) -> str:
    """A date as a daily shard name (yyyyMMdd)."""
    return d.strftime("%Y%m%d")


def monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def sunday(d: dt.date) -> dt.date:
    return monday(d) + dt.timedelta(days=6)


def as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


@dataclass(frozen=True)
class Calendar:
    """Report windows for one ``as_of`` date.

    With M the Monday of the week holding ``as_of``: the current week is [M-7, M-1], the
    previous week [M-14, M-8], the channel window [M-14, M-1], the breakdown window
    [M-28, M-1] and the history [hist_start, M-1]. ``hist_start`` is used as given.
    """

    as_of: dt.date
    hist_start: dt.date

    @property
    def this_monday(self) -> dt.date:
        return monday(self.as_of)

    @property
    def cur_start(self) -> dt.date:
        return self.this_monday - dt.timedelta(days=7)

    @property
    def cur_end(self) -> dt.date:
        return self.this_monday - dt.timedelta(days=1)

    @property
    def prev_start(self) -> dt.date:
        return self.this_monday - dt.timedelta(days=14)

    @property
    def channel_start(self) -> dt.date:
        return self.cur_end - dt.timedelta(days=13)

    @property
    def breakdown_start(self) -> dt.date:
        return self.cur_end - dt.timedelta(days=27)

    def full_weeks(self, weeks: int) -> tuple[dt.date, dt.date]:
        """The ``weeks`` full Monday-to-Sunday weeks ending on the Sunday before as_of's week."""
        return self.this_monday - dt.timedelta(days=7 * weeks), self.cur_end


def calendar(as_of: dt.date | str, hist_start: dt.date | str = "2023-04-03") -> Calendar:
    return Calendar(as_date(as_of), as_date(hist_start))


def prior_period(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """The period of equal length ending the day before ``start``."""
    length = (end - start).days + 1
    return start - dt.timedelta(days=length), start - dt.timedelta(days=1)


def snap_to_weeks(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """Widens a range to whole Monday-to-Sunday weeks."""
    return monday(start), sunday(end)
