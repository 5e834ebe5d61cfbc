"""Point-in-time selection of financial statements.

Financial rows have two time axes: the period they describe and the day they
were announced.  A row is visible on a run date only once announced.  Per-date
outputs (disclosed reports, statement pairs) expand run dates to their
candidate periods (4 quarter ends, 8 year ends), which turns the as-of join
into an equi-join on ``period_end`` against a run-date table bounded by the
calendar.  Top-1 choices are evaluated per point-in-time state (see below)
as ``max`` aggregates over structs, combined map-side before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.functions import annual_period_end, latest_quarter_end, quarter_period_end
from factorscreen.operators.sizing import bounded_broadcast
from factorscreen.sources.reports import balance_versions

MODE_LATEST = "latest_disclosed_as_of_quote_date"
MODE_FIXED = "fixed_report_date"


def quarter_periods(dates: DataFrame, lookback: int = 4) -> DataFrame:
    """``(as_of, i, period_end)``: the last ``lookback`` quarter ends on or
    before each run date, newest first (``i = 0``)."""
    return dates.select(
        "as_of", F.explode(F.sequence(F.lit(0), F.lit(lookback - 1))).alias("i")
    ).withColumn("period_end", quarter_period_end(F.col("as_of"), F.col("i")))


def annual_periods(dates: DataFrame, lookback: int = 8) -> DataFrame:
    """``(as_of, i, period_end)``: the last ``lookback`` year ends."""
    return dates.select(
        "as_of", F.explode(F.sequence(F.lit(0), F.lit(lookback - 1))).alias("i")
    ).withColumn("period_end", annual_period_end(F.col("as_of"), F.col("i")))


def disclosed_reports(income: DataFrame, dates: DataFrame, lookback: int = 4) -> DataFrame:
    """Income versions of the last quarters already announced on each date.
    Versions that differ in any column of the report stay apart."""
    periods = bounded_broadcast(quarter_periods(dates, lookback).select("as_of", "period_end"))
    return (
        income.distinct()
        .join(periods, "period_end")
        .where(F.col("income_announced").isNotNull() & (F.col("income_announced") <= F.col("as_of")))
        .select("as_of", "code", "period_end", "income_announced", "revenue", "net_profit")
    )


_PAIR_INCOME = (
    "code",
    "period_end",
    "income_announced",
    "revenue",
    "revenue_yoy",
    "net_profit",
    "profit_yoy",
    "roe",
    "ocf_per_share",
    "industry",
)


def version_pairs(income: DataFrame, balance: DataFrame, every_balance: bool = False) -> DataFrame:
    """Every announced income version paired with every announced balance
    version of the same ``(code, period_end)``, with the day the pair becomes
    visible.  This pairs only restatements of one report, so a group holds a
    handful of rows whatever the data size.  Of balance versions announced the
    same day only the largest debt ratio is paired, unless ``every_balance``."""
    inc = income.where(F.col("income_announced").isNotNull()).select(*_PAIR_INCOME).distinct()
    bal = balance.where(F.col("balance_announced").isNotNull())
    bal = bal.distinct() if every_balance else balance_versions(bal)
    return inc.join(bal, ["code", "period_end"]).withColumn(
        "visible_from", F.greatest("income_announced", "balance_announced")
    )


def statement_pairs(income: DataFrame, balance: DataFrame, dates: DataFrame, lookback: int = 4) -> DataFrame:
    """Income/balance version pairs of the last quarters, both disclosed by
    the run date."""
    periods = bounded_broadcast(quarter_periods(dates, lookback).select("as_of", "period_end"))
    return (
        version_pairs(income, balance, every_balance=True)
        .join(periods, "period_end")
        .where(F.col("visible_from") <= F.col("as_of"))
        .select(
            "as_of",
            "code",
            "period_end",
            "income_announced",
            "balance_announced",
            "revenue",
            "net_profit",
            "debt_ratio",
        )
    )


_LATEST_ORDER = ("period_end", "income_announced", "balance_announced", "revenue", "net_profit")
_LATEST_PAYLOAD = ("revenue_yoy", "profit_yoy", "roe", "ocf_per_share", "industry", "debt_ratio")
FINANCIAL_COLUMNS = (
    "period_end",
    "revenue",
    "revenue_yoy",
    "net_profit",
    "profit_yoy",
    "roe",
    "ocf_per_share",
    "industry",
    "income_announced",
    "debt_ratio",
    "balance_announced",
)


# Point-in-time states.
#
# What a stock shows on a run date depends only on its anchor period (the
# newest quarter end, or year end, on or before the date) and on which
# report versions are announced by then.  Inside one anchor period that
# changes only on announcement days, so the choice is made once per state
# ``(code, anchor, t)``, valid for run dates in ``[t, t_next)``, and run
# dates are matched to states by an equi-join on ``(code, anchor)``.  A
# state is evaluated on a few rows instead of on every run date.


def quarter_anchor(d: Column) -> Column:
    return latest_quarter_end(d)


def year_anchor(d: Column) -> Column:
    """Year of the newest year end on or before ``d``."""
    return F.year(F.date_add(d, 1)) - 1


def _anchors_of(dates: DataFrame, anchor_of) -> DataFrame:
    return bounded_broadcast(dates.select(anchor_of(F.col("as_of")).alias("anchor")).distinct())


def _state_points(relevant: DataFrame, visible_col: str, window_start: Column, window_end: Column) -> DataFrame:
    """``(code, anchor, t, t_next)``: the days inside each anchor window on
    which the visible versions change; versions announced before the window
    are all visible from its first day."""
    points = (
        relevant.where(F.col(visible_col) < window_end)
        .select("code", "anchor", F.greatest(window_start, F.col(visible_col)).alias("t"))
        .distinct()
    )
    nxt = F.lead("t").over(Window.partitionBy("code", "anchor").orderBy("t"))
    return points.withColumn("t_next", nxt)


def _best_so_far(timed: DataFrame, mode: str) -> DataFrame:
    """The best pair visible in each state: of those of ``(code, anchor)`` with
    the same or an earlier ``t``, the first by ``_LATEST_ORDER``."""
    so_far = Window.partitionBy("code", "anchor").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    best = F.max(F.struct(*_LATEST_ORDER, *_LATEST_PAYLOAD)).over(so_far)
    per_state = timed.select("code", "anchor", "t", best.alias("best")).groupBy("code", "anchor", "t").agg(
        F.max("best").alias("best")
    )
    nxt = F.lead("t").over(Window.partitionBy("code", "anchor").orderBy("t"))
    return per_state.select(
        "code",
        "anchor",
        "t",
        nxt.alias("t_next"),
        *[F.col(f"best.{c}").alias(c) for c in FINANCIAL_COLUMNS],
        F.lit(mode).alias("mode"),
    )


def financial_states(income: DataFrame, balance: DataFrame, dates: DataFrame, lookback: int = 4) -> DataFrame:
    """Newest disclosed statement pair per state ``(code, anchor, t)``; the
    anchor is a quarter end and a pair of period ``p`` competes while ``p`` is
    one of the anchor's last ``lookback`` quarter ends.

    A state's choice is the best pair visible by ``t``: a running ``max``
    over the anchor's pairs ordered by the day they become visible inside
    the anchor window, so each pair is read once rather than once per later
    state.  The window's partitioning on ``(code, anchor)`` also serves the
    per-state aggregate and ``t_next``, with no further shuffle.
    """
    window_end = quarter_window_end(F.col("anchor"))
    timed = (
        version_pairs(income, balance)
        .withColumn(
            "anchor",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(lookback - 1)),
                    lambda k: F.last_day(F.add_months(F.col("period_end"), k * 3)),
                )
            ),
        )
        .join(_anchors_of(dates, quarter_anchor), "anchor", "left_semi")
        .where(F.col("visible_from") < window_end)
        .withColumn("t", F.greatest(F.col("anchor"), F.col("visible_from")))
    )
    return _best_so_far(timed, MODE_LATEST)


def at_run_dates(states: DataFrame, dates: DataFrame, anchor_of) -> DataFrame:
    """Each state on every run date it covers (``t <= as_of < t_next``)."""
    days = bounded_broadcast(dates.select("as_of", anchor_of(F.col("as_of")).alias("anchor")))
    covered = (F.col("as_of") >= F.col("t")) & (F.col("t_next").isNull() | (F.col("as_of") < F.col("t_next")))
    return states.join(days, "anchor").where(covered)


def quarter_window_end(anchor: Column) -> Column:
    """First day behind the dates that have a quarter end as their anchor."""
    return F.last_day(F.add_months(anchor, 3))


def year_window_end(anchor: Column) -> Column:
    """First day behind the dates that have a year as their anchor."""
    return F.make_date(anchor + 1, F.lit(12), F.lit(31))


def attach_states(grid: DataFrame, states: DataFrame, until: Column, columns: tuple[str, ...]) -> DataFrame:
    """Left join of ``(as_of, code, ...)`` rows to the state covering them,
    which begins on day ``t`` and ends before ``until``.

    Rows and states meet by stock alone, so a grid that is partitioned by stock
    stays where it is however many kinds of states are attached.  A stock has a
    few states a year; they are looked up in memory without sorting the grid.
    """
    st = states.select(
        F.col("code").alias("_s_code"), F.col("t").alias("_s_t"), until.alias("_s_until"), *columns
    ).hint("shuffle_hash")
    covered = (grid["as_of"] >= st["_s_t"]) & (grid["as_of"] < st["_s_until"])
    return grid.join(st, (grid["code"] == st["_s_code"]) & covered, "left").drop("_s_code", "_s_t", "_s_until")


def financials_as_of(income: DataFrame, balance: DataFrame, dates: DataFrame, lookback: int = 4) -> DataFrame:
    """Each stock's newest disclosed statement pair per run date.

    Order: newest period, then latest income announcement, then latest
    balance announcement, then larger revenue and net profit (missing
    lowest).  A report announced after the run date never changes the row.
    """
    states = financial_states(income, balance, dates, lookback)
    return at_run_dates(states, dates, quarter_anchor).select("as_of", "code", *FINANCIAL_COLUMNS, "mode")


def financials_fixed_period(
    income: DataFrame, balance: DataFrame, dates: DataFrame, report_date: dt.date
) -> DataFrame:
    """The disclosed pair of one pinned period per run date, with no fallback
    to other periods.  The filter on ``period_end`` reaches the scans.

    A state lasts until the next version is announced, which can take years,
    so it is repeated for each year end that a run date in it can have as its
    anchor; run dates then meet states by an equi-join."""
    pinned_income = income.where(F.col("period_end") == F.lit(report_date))
    pinned_balance = balance.where(F.col("period_end") == F.lit(report_date))
    timed = version_pairs(pinned_income, pinned_balance).select(
        "*", F.col("period_end").alias("anchor"), F.col("visible_from").alias("t")
    )
    newest = F.lit(dates.agg(F.max("as_of")).first()[0]).cast("date")
    until = F.least("t_next", newest)
    states = (
        _best_so_far(timed, MODE_FIXED)
        .where(F.col("t") <= newest)
        .withColumn("anchor", F.explode(F.sequence(year_anchor(F.col("t")), year_anchor(until))))
    )
    return at_run_dates(states, dates, year_anchor).select("as_of", "code", *FINANCIAL_COLUMNS, "mode")


def _is_year_end(c):
    return (F.month(c) == 12) & (F.dayofmonth(c) == 31)


_ANNUAL_PAYLOAD = ("revenue", "net_profit", "revenue_yoy", "profit_yoy", "roe", "ocf_per_share")


def annual_versions(income: DataFrame) -> DataFrame:
    """Announced annual reports, one per ``(code, year, income_announced)``
    (same-day versions keep the larger revenue, then net profit)."""
    annual = income.where(_is_year_end(F.col("period_end")) & F.col("income_announced").isNotNull())
    return (
        annual.groupBy("code", F.year("period_end").alias("year"), "income_announced")
        .agg(F.max(F.struct(*_ANNUAL_PAYLOAD)).alias("v"))
        .select("code", "year", "income_announced", *[F.col(f"v.{c}").alias(c) for c in _ANNUAL_PAYLOAD])
    )


def annual_states(income: DataFrame, dates: DataFrame, lookback: int = 8) -> DataFrame:
    """Visible annual history per state ``(code, anchor, t)``: one row per
    year among the anchor year's last ``lookback`` (latest announcement
    wins), with ``offset`` from the stock's newest visible year."""
    relevant = (
        annual_versions(income)
        .withColumn("anchor", F.explode(F.sequence(F.col("year"), F.col("year") + (lookback - 1))))
        .join(_anchors_of(dates, year_anchor), "anchor", "left_semi")
    )
    start = F.make_date(F.col("anchor"), F.lit(12), F.lit(31))
    end = year_window_end(F.col("anchor"))
    points = _state_points(relevant, "income_announced", start, end)
    keys = ("code", "anchor", "t", "t_next")
    chosen = F.max(F.struct("income_announced", *_ANNUAL_PAYLOAD)).alias("v")
    per_year = (
        points.join(relevant, ["code", "anchor"])
        .where(F.col("income_announced") <= F.col("t"))
        .groupBy(*keys, "year")
        .agg(chosen)
    )
    latest = F.max("year").over(Window.partitionBy(*keys))
    return per_year.select(
        *keys,
        "year",
        (latest - F.col("year")).alias("offset"),
        *[F.col(f"v.{c}").alias(c) for c in _ANNUAL_PAYLOAD],
    )


def annual_history(income: DataFrame, dates: DataFrame, lookback: int = 8) -> DataFrame:
    """Disclosed annual reports among the last ``lookback`` year ends, one per
    ``(as_of, code, year)`` (latest announcement, then larger revenue and net
    profit), with ``offset = Y - year`` where ``Y`` is the stock's own latest
    year on that date."""
    return at_run_dates(annual_states(income, dates, lookback), dates, year_anchor).select(
        "as_of", "code", "year", "offset", *_ANNUAL_PAYLOAD
    )
