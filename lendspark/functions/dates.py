"""Report-time arithmetic.

Every report takes an explicit report time ``as_of`` instead of reading the
clock, so a rerun gives the same answer.  ``as_of`` is a Python value; the
helpers turn it into literals so that date conditions become plain range
filters on the stored date column, which Spark pushes into the Parquet scan
(``datediff(as_of, d) > 30`` is not pushed, ``d < as_of - 30 days`` is).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2026, 6, 1, 0, 0)


def to_datetime(as_of: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise a report time given as datetime, date or ISO text."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def report_date(as_of) -> dt.date:
    """The calendar day of the report time."""
    return to_datetime(as_of).date()


def as_of_literal(as_of) -> Column:
    """The report time as a ``timestamp_ntz`` literal."""
    return F.lit(to_datetime(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def days_since(date_col: Column | str, as_of) -> Column:
    """Whole days from a date to the day of ``as_of`` (midnights crossed)."""
    return F.datediff(date_literal(report_date(as_of)), F.col(date_col) if isinstance(date_col, str) else date_col)


def older_than(date_col: str, as_of, days: int) -> Column:
    """``days_since(date_col) > days`` written as a pushable range filter."""
    return F.col(date_col) < date_literal(report_date(as_of) - dt.timedelta(days=days))


def registered_since(date_col: str, as_of, days: int) -> Column:
    """Dates whose midnight is at or after ``as_of - days * 24h``.

    When that instant is not a midnight, the first qualifying date is the
    following day, so a registration exactly ``days`` earlier is excluded when
    ``as_of`` is later than midnight.
    """
    limit = to_datetime(as_of) - dt.timedelta(days=days)
    first = limit.date() if limit.time() == dt.time(0) else limit.date() + dt.timedelta(days=1)
    return F.col(date_col) >= date_literal(first)


def month_boundaries(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 Jan -> 1 Feb is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def months_since(date_col: str, as_of) -> Column:
    """Month boundaries from a date to the report time."""
    return month_boundaries(F.col(date_col), date_literal(report_date(as_of)))


def within_months(date_col: str, as_of, months: int) -> Column:
    """``months_since(date_col) <= months`` as a pushable range filter.

    It holds exactly for dates on or after the first day of the month that
    lies ``months`` calendar months before the report month; later dates,
    future ones included, qualify too.
    """
    day = report_date(as_of)
    index = day.year * 12 + (day.month - 1) - months
    first = dt.date(index // 12, index % 12 + 1, 1)
    return F.col(date_col) >= date_literal(first)


def month_start(date_col: Column | str) -> Column:
    """First day of the month of a date."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(col, "month")
