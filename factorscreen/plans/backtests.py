"""Backtest jobs beyond plain statistics: which thresholds drive the results,
how picks did against the market, and what dividends add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorscreen.config import DAILY_RUN, HISTORY_END, HISTORY_START, ScreenConfig
from factorscreen.operators import portfolio as pf
from factorscreen.operators import returns, sensitivity
from factorscreen.plans.inputs import market
from factorscreen.plans.portfolio import history_picks
from factorscreen.sources.store import checkpoint_dir


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DAILY_RUN
) -> DataFrame:
    """Backtest of both screens with each threshold loosened and tightened in
    turn, from one factor table."""
    m = market(spark, data_dir, start, end, config)
    dates = m.dates()
    return sensitivity.threshold_sensitivity(m.factors(config, dates), dates, m.quotes, config)


def pick_forward_returns(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DAILY_RUN
) -> DataFrame:
    """How newly picked stocks did after 20, 60 and 250 run dates, against the
    whole market over the same days."""
    m = market(spark, data_dir, start, end, config)
    dates = m.dates()
    checkpoint_dir(spark)
    # Medians need their input more than once; the spells behind it are few.
    spells = pf.holding_spells(history_picks(m, config), dates, m.quotes).checkpoint()
    return returns.forward_returns(spells, dates, m.quotes)


def position_total_returns(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DAILY_RUN
) -> DataFrame:
    """Return of every holding spell with the cash dividends received meanwhile."""
    m = market(spark, data_dir, start, end, config)
    dates = m.dates()
    spells = pf.holding_spells(history_picks(m, config), dates, m.quotes)
    return returns.total_returns(spells, dates, m.quotes, m.dividends)
