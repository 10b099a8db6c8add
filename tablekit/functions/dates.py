"""Calendar arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, functions as F


def completed_years(as_of: date, start: Column | str) -> Column:
    """Whole years from start to a fixed as-of date.

    The as-of date is a literal, read once, so a plan evaluated later gives
    the same answer. A 29 February start has its anniversary on 1 March in
    common years.
    """
    s = F.col(start) if isinstance(start, str) else start
    before_anniversary = (F.lit(as_of.month) < F.month(s)) | (
        (F.lit(as_of.month) == F.month(s)) & (F.lit(as_of.day) < F.dayofmonth(s)))
    return (F.lit(as_of.year) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def month_start(d: Column | str) -> Column:
    """The first day of the date's month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from earlier to later (negative when later is earlier)."""
    return F.datediff(F.col(later) if isinstance(later, str) else later,
                      F.col(earlier) if isinstance(earlier, str) else earlier)
