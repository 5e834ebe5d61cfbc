"""Report period arithmetic on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_quarter_end(as_of: Column) -> Column:
    """The newest quarter end on or before ``as_of`` (itself when it is one)."""
    return F.date_sub(F.trunc(F.date_add(as_of, 1), "quarter"), 1)


def quarter_period_end(as_of: Column, i: Column) -> Column:
    """The ``i``-th most recent quarter end on or before ``as_of``."""
    return F.last_day(F.add_months(latest_quarter_end(as_of), -3 * i))


def annual_period_end(as_of: Column, i: Column) -> Column:
    """December 31 of year ``Y - i``; ``Y`` is the year of ``as_of`` when it is
    December 31, else the year before."""
    latest_year = F.year(F.date_add(as_of, 1)) - 1
    return F.make_date(latest_year - i, F.lit(12), F.lit(31))
