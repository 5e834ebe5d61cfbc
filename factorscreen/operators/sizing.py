"""Size-checked broadcasting.

A side is broadcast only when a count proves it small; beyond the bound the
plain join is kept, and adaptive execution picks sort-merge (with skew-join
splitting) or a runtime broadcast from real shuffle statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a run-date or lookup table that are safe to ship to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count runs on the small side only (run dates, calendars, masters).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
