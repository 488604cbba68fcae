"""Date rules of the reporting model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_day(ts: Column | str) -> Column:
    """The day a timestamp rounds to: times from noon on count as the next day."""
    return F.to_date(_c(ts) + F.expr("INTERVAL 12 HOURS"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_c(d)), "month")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from one date to another, negative when reversed."""
    return F.datediff(_c(later), _c(earlier))


def month_parts(first, last) -> list[str]:
    """First days of the months from ``first`` to ``last`` (dates, or text that starts with 'YYYY-MM'), inclusive, as text."""
    (y, m), (ly, lm) = ([int(x) for x in str(d)[:7].split("-")] for d in (first, last))
    return [f"{i // 12:04d}-{i % 12 + 1:02d}-01" for i in range(12 * y + m - 1, 12 * ly + lm)]
