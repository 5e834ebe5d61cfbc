"""Typed inputs of the jobs, read once per job from a data folder.

Date bounds given by a job are pushed into the scans: the quote scan is
filtered on ``as_of`` and the report scans on ``period_end``, so a one-day
run reads one day of quotes and only the report periods it can use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.config import HISTORY_END, HISTORY_START, ScreenConfig
from factorscreen.operators.factors import factor_table
from factorscreen.sources.calendar import run_dates, trading_calendar
from factorscreen.sources.dividends import dividend_effective
from factorscreen.sources.quotes import daily_quotes
from factorscreen.sources.reports import balance_typed, income_typed
from factorscreen.sources.securities import security_master
from factorscreen.sources.tables import read_raw


class MarketData:
    """Typed tables of one data folder, limited to the dates a job needs."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        start: dt.date = HISTORY_START,
        end: dt.date = HISTORY_END,
        annual_lookback: int = 8,
        dividend_window_days: int = 365,
        report_date: dt.date | None = None,
        fetched_by: dt.date | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.start = start
        self.end = end
        # Oldest report period any run date in [start, end] can use.
        self.first_period = dt.date(start.year - annual_lookback - 1, 12, 31)
        if report_date is not None:
            self.first_period = min(self.first_period, report_date)
        self.first_dividend_day = start - dt.timedelta(days=dividend_window_days)
        # Quotes fetched after this day are ignored (a run sees only its past).
        self.fetched_by = fetched_by

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @cached_property
    def calendar(self) -> DataFrame:
        return trading_calendar(self.spark, self.data_dir)

    def dates(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        return run_dates(self.calendar, start or self.start, end or self.end)

    @cached_property
    def master(self) -> DataFrame:
        return security_master(self.raw("securities"))

    @cached_property
    def _quotes(self) -> tuple[DataFrame, DataFrame]:
        raw = self.raw("quote_snapshots").where(F.col("as_of").between(F.lit(self.start), F.lit(self.end)))
        if self.fetched_by is not None:
            raw = raw.where(F.to_date("fetched_at") <= F.lit(self.fetched_by))
        return daily_quotes(raw, self.calendar, by_stock=True)

    @property
    def quotes(self) -> DataFrame:
        """One clean quote per trading day and stock (``quote_daily``)."""
        return self._quotes[0]

    @property
    def quote_rejects(self) -> DataFrame:
        return self._quotes[1]

    @cached_property
    def income(self) -> DataFrame:
        raw = self.raw("income_reports").where(
            F.col("period_end").between(F.lit(self.first_period), F.lit(self.end))
        )
        return income_typed(raw)

    @cached_property
    def balance(self) -> DataFrame:
        raw = self.raw("balance_reports").where(
            F.col("period_end").between(F.lit(self.first_period), F.lit(self.end))
        )
        return balance_typed(raw)

    @cached_property
    def dividends(self) -> DataFrame:
        return dividend_effective(self.raw("dividend_events")).where(
            F.col("effective_date").between(F.lit(self.first_dividend_day), F.lit(self.end))
        )

    def factors(self, config: ScreenConfig, dates: DataFrame | None = None) -> DataFrame:
        return factor_table(
            self.master,
            self.quotes,
            self.income,
            self.balance,
            self.dividends,
            dates if dates is not None else self.dates(),
            config,
        )


def market(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    config: ScreenConfig | None = None,
    fetched_by: dt.date | None = None,
) -> MarketData:
    cfg = config or ScreenConfig()
    return MarketData(
        spark, data_dir, start, end, cfg.annual_lookback, cfg.dividend_window_days, cfg.report_date, fetched_by
    )
