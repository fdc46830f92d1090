"""Run clock, month windows and trailing windows.

Report windows are computed once on the driver from the run's ``as_of`` and
enter the plan as ``timestamp_ntz`` literals compared with the raw column, so
Catalyst pushes them into the Parquet scan as range filters.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_datetime(value) -> datetime:
    """Accept a datetime, a date (midnight) or ISO text."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime.combine(value, time())
    if isinstance(value, str):
        return datetime.fromisoformat(value.strip().replace("T", " "))
    raise TypeError(f"not a time: {value!r}")


def as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return as_datetime(value).date()


def as_interval(value) -> timedelta:
    if isinstance(value, timedelta):
        return value
    if isinstance(value, (int, float)):
        return timedelta(seconds=value)
    text = str(value).strip().lower()
    amount, _, unit = text.partition(" ")
    unit = unit.rstrip("s")
    factors = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    if unit not in factors:
        raise ValueError(f"unknown interval {value!r}")
    return timedelta(seconds=float(amount) * factors[unit])


def run_clock(as_of=None) -> datetime:
    """The run's wall-clock time: ``as_of`` when given, else now (read once)."""
    return as_datetime(as_of) if as_of is not None else datetime.now().replace(microsecond=0)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def month_start(value) -> datetime:
    d = as_datetime(value)
    return datetime(d.year, d.month, 1)


def shift_months(value, months: int) -> datetime:
    d = month_start(value)
    index = d.year * 12 + (d.month - 1) + months
    return datetime(index // 12, index % 12 + 1, 1)


def report_month(as_of) -> tuple[datetime, datetime]:
    """``(M1, M0)``: first day of the month before ``as_of``'s month, and of that month."""
    m0 = month_start(as_of)
    return shift_months(m0, -1), m0


def report_window(as_of, include_last_day: bool = False) -> tuple[datetime, datetime]:
    """Half-open ``[lo, hi)`` entry window of a monthly report.

    By default the previous month's last day is left out (``hi = M0 - 1 day``),
    as the outpatient and inpatient reports have always done.
    """
    m1, m0 = report_month(as_of)
    return m1, (m0 if include_last_day else m0 - timedelta(days=1))


def in_range(col: Column | str, lo, hi, closed_right: bool = False) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    upper = (c <= ts_lit(hi)) if closed_right else (c < ts_lit(hi))
    return (c >= ts_lit(lo)) & upper


def month_column(ts: str) -> str:
    """Name of the month partition column a table may carry for ``ts``."""
    return f"{ts}_month"


def where_between(df: DataFrame, ts: str, lo, hi, closed_right: bool = False) -> DataFrame:
    """Rows with ``lo <= ts < hi`` (or ``<= hi``).

    When the table is laid out by month of ``ts`` (a ``<ts>_month`` partition
    column, see :func:`medtally.sources.tables.write_by_month`), the same range
    also prunes partitions, so only the needed months are listed and read.
    """
    rows = df.where(in_range(ts, lo, hi, closed_right))
    part = month_column(ts)
    if part in df.columns:
        rows = rows.where(F.col(part).between(date_lit(month_start(lo)), date_lit(month_start(hi))))
    return rows




def trailing_window(as_of, lookback) -> tuple[datetime, datetime]:
    end = as_datetime(as_of)
    return end - as_interval(lookback), end




def is_last_day_of_month(col: Column | str) -> Column:
    c = F.to_date(F.col(col) if isinstance(col, str) else col)
    return c == F.last_day(c)


def next_month_start(col: Column | str) -> Column:
    """First instant of the month after ``col``'s month, as ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.add_months(F.trunc(F.to_date(c), "month"), 1).cast("timestamp_ntz")


def days_between(start_day, end_day) -> list[date]:
    start, end = as_date(start_day), as_date(end_day)
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def trunc_day(col: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)
