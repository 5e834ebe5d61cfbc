"""Screening jobs: point-in-time fundamentals, factors, screens and their
history.  Each job reads the raw tables of ``data_dir`` and returns a
DataFrame; jobs that persist results write through the table store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.config import (
    DAILY_RUN,
    DEFAULT_AS_OF,
    DEFAULT_CONFIG,
    HISTORY_END,
    HISTORY_START,
    ScreenConfig,
)
from factorscreen.operators import fundamentals as fund
from factorscreen.operators import screens
from factorscreen.operators.factors import (
    FACTOR_COLUMNS,
    dividend_years,
    three_year_factors,
    ttm_dividend_yield,
)
from factorscreen.operators.factors import quote_table as build_quote_table
from factorscreen.plans.inputs import market
from factorscreen.sources.dividends import dividend_effective
from factorscreen.sources.quotes import daily_quotes, valuation_metrics
from factorscreen.sources.store import TableStore


def quarter_periods(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """The last four quarter ends on or before each run date."""
    m = market(spark, data_dir, start, end)
    return fund.quarter_periods(m.dates())


def annual_periods(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """The last eight year ends on or before each run date."""
    m = market(spark, data_dir, start, end)
    return fund.annual_periods(m.dates())


def disclosed_reports(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Income versions of the last four quarters announced by each run date."""
    m = market(spark, data_dir, start, end)
    return fund.disclosed_reports(m.income, m.dates())


def statement_pairs(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Income and balance versions of one stock and period, both disclosed."""
    m = market(spark, data_dir, start, end)
    return fund.statement_pairs(m.income, m.balance, m.dates())


def financials_as_of(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Each stock's newest disclosed statement pair per run date."""
    m = market(spark, data_dir, start, end)
    return fund.financials_as_of(m.income, m.balance, m.dates())


def financials_fixed_period(
    spark: SparkSession,
    data_dir: str,
    start=HISTORY_START,
    end=HISTORY_END,
    report_date: dt.date = dt.date(2023, 12, 31),
) -> DataFrame:
    """The disclosed statement pair of one pinned period per run date."""
    m = market(spark, data_dir, start, end, DEFAULT_CONFIG.with_(report_date=report_date))
    return fund.financials_fixed_period(m.income, m.balance, m.dates(), report_date).select(
        "as_of",
        "code",
        "period_end",
        "revenue",
        "net_profit",
        "industry",
        "debt_ratio",
        "income_announced",
        "balance_announced",
        "mode",
    )


def annual_history(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Disclosed annual reports per stock and run date with their offset."""
    m = market(spark, data_dir, start, end)
    return fund.annual_history(m.income, m.dates())


def _three_year(spark, data_dir, start, end) -> DataFrame:
    m = market(spark, data_dir, start, end)
    dates = m.dates()
    keys = ("code", "anchor", "t", "t_next")
    states = three_year_factors(fund.annual_states(m.income, dates), keys=keys)
    return fund.at_run_dates(states, dates, fund.year_anchor)


def cagr_endpoints(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Three-year growth endpoints; stocks without a start year get no row."""
    return _three_year(spark, data_dir, start, end).select(
        "as_of",
        "code",
        "cagr_end",
        "cagr_start",
        "revenue_end",
        "revenue_start",
        "profit_end",
        "profit_start",
    )


def growth_cagr(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Three-year compound growth of revenue and net profit, percent a year."""
    return _three_year(spark, data_dir, start, end).select("as_of", "code", "revenue_cagr", "profit_cagr")


def avg_net_margin(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Mean of the yearly net margins of the latest three years."""
    return _three_year(spark, data_dir, start, end).select("as_of", "code", "avg_net_margin")


def avg_roe(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Mean ROE of the latest three annual reports."""
    return _three_year(spark, data_dir, start, end).select("as_of", "code", "avg_roe")


def growth_streaks(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Positive reported revenue and profit growth in each of three years."""
    return _three_year(spark, data_dir, start, end).select(
        "as_of", "code", "revenue_streak", "profit_streak", "dual_streak"
    )


def cash_flow_growth(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Mean of the two latest yearly changes of cash flow per share."""
    return _three_year(spark, data_dir, start, end).select("as_of", "code", "cash_flow_growth")


def ttm_dividend_yield_job(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Trailing twelve-month cash dividend yield per daily quote."""
    m = market(spark, data_dir, start, end)
    return ttm_dividend_yield(m.quotes, m.dividends, m.dates())


def valuation_metrics_job(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Market cap in 100 million CNY and the valuation formula per daily
    quote; every trading day of the feed unless bounds are given."""
    m = market(spark, data_dir)
    raw = m.raw("quote_snapshots")
    if start is not None and end is not None:
        raw = raw.where(F.col("as_of").between(F.lit(start), F.lit(end)))
    quotes, _ = daily_quotes(raw, m.calendar)
    return valuation_metrics(quotes).select(
        "as_of", "code", "price", "pe", "pb", "market_cap_100m", "valuation"
    )


def quote_table(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Every master stock on every run date with its quote, if any."""
    m = market(spark, data_dir, start, end)
    return build_quote_table(m.master, m.quotes, m.dates())


def factor_table(
    spark: SparkSession,
    data_dir: str,
    start=HISTORY_START,
    end=HISTORY_END,
    config: ScreenConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
) -> DataFrame:
    """The point-in-time factor table, written partitioned by ``as_of``."""
    m = market(spark, data_dir, start, end, config)
    store = store or TableStore.for_source(spark, data_dir)
    dates = m.dates()
    store.save(m.factors(config, dates), "factor_table", scope_values=dates)
    return store.read("factor_table", "as_of date").select(*FACTOR_COLUMNS)


def factors_of(spark, data_dir, start, end, config) -> DataFrame:
    m = market(spark, data_dir, start, end, config)
    return m.factors(config)


def valuation_filter(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Factor rows whose valuation is present and below the maximum."""
    f = factors_of(spark, data_dir, start, end, config)
    return screens.valuation_filter(f, config.valuation_formula_max).select("as_of", "code", "valuation")


def dividend_candidates(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stocks passing every dividend rule except the yield test."""
    f = factors_of(spark, data_dir, start, end, config)
    return screens.dividend_candidates(f, config).select("as_of", "code", "name")


def dividend_screen(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Dividend picks: candidates whose trailing yield beats the minimum."""
    f = factors_of(spark, data_dir, start, end, config)
    return screens.dividend_screen(f, config).select(
        "as_of", "code", "name", "ttm_yield", "pb", "valuation", "profit_cagr"
    )


def growth_screen(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Growth picks among technology stocks."""
    f = factors_of(spark, data_dir, start, end, config)
    return screens.growth_screen(f, config).select(
        "as_of", "code", "name", "industry", "pe", "revenue_cagr", "profit_cagr", "ttm_yield"
    )


def candidate_union(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Dividend candidates or growth picks, once each, with both flags."""
    f = factors_of(spark, data_dir, start, end, config)
    return screens.candidate_union(f, config).select(
        "as_of", "code", "name", "is_dividend_candidate", "is_growth_pick", "ttm_yield"
    )


def stage_counts(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DAILY_RUN
) -> DataFrame:
    """Universe size and the size of each final screen per run date."""
    f = factors_of(spark, data_dir, start, end, config)
    return screens.stage_counts(f, config)


def screen_results(
    spark: SparkSession,
    data_dir: str,
    start=HISTORY_START,
    end=HISTORY_END,
    config: ScreenConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
) -> DataFrame:
    """Ranked rows of both screens per run date, written partitioned by
    ``as_of`` and ``strategy``."""
    m = market(spark, data_dir, start, end, config)
    dates = m.dates()
    store = store or TableStore.for_source(spark, data_dir)
    results = screens.screen_results(m.factors(config, dates), config)
    store.save(results, "screen_results", scope_values=dates, partition_by=("strategy", "as_of"))
    return store.read("screen_results", "as_of date").select(*screens.RESULT_COLUMNS)


def sector_exposure(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Picks per industry and run date, to watch how concentrated the screens are."""
    return screens.sector_exposure(market(spark, data_dir, start, end, config).factors(config), config)


def dividend_consistency(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Consecutive years with a cash dividend per stock and run date."""
    m = market(spark, data_dir, start, end)
    return dividend_years(m.master, dividend_effective(m.raw("dividend_events")), m.dates())


def universe_restrict(
    spark: SparkSession,
    data_dir: str,
    watchlist: DataFrame | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    config: ScreenConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Factor rows of ``as_of`` restricted to a watchlist of codes.  Without
    a list every row is kept; an empty list keeps none."""
    f = factors_of(spark, data_dir, as_of, as_of, config)
    return screens.universe_restrict(f, watchlist).select(
        "as_of", "code", "name", "valuation", "ttm_yield", "profit_cagr"
    )
