"""Calendar arithmetic on month starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    """First day of the date's month; NULL for a NULL date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")


def month_index(c: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month - 1``): consecutive months differ by 1."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 12 + F.month(col) - 1


def month_sequence(start: Column, end: Column) -> Column:
    """Array of month starts from ``start`` through ``end``, one per month."""
    return F.sequence(start, end, F.expr("interval 1 month"))
