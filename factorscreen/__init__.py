"""Point-in-time equity screening and portfolio tracking on Spark.

The package turns landed market tables (quotes, income and balance reports,
dividends, user holding lists and saved run documents) into factor tables,
dividend and growth screens, holding checks, rebalances, closed trades and
performance figures.  Every job is a DataFrame plan: run dates, accounts and
strategies are columns, so one plan serves a single day or a whole history.

Layout:

* ``functions``  column expressions shared by every stage (cleaning, parsing,
  period arithmetic).
* ``sources``    typed readers of the raw tables and the append-only table store.
* ``operators``  DataFrame -> DataFrame building blocks (fundamentals, factors,
  rules, holdings, portfolio, performance, reporting).
* ``plans``      whole jobs taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming variants of the daily jobs.
"""

from factorscreen.config import ScreenConfig, DAILY_RUN, DEFAULT_CONFIG

__all__ = ["ScreenConfig", "DAILY_RUN", "DEFAULT_CONFIG"]
