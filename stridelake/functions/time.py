"""UTC calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC for every job)."""
    return F.to_date(_c(ts))


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week holding ``ts``, as a date."""
    return F.date_trunc("week", _c(ts)).cast("date")
