"""Factor computation: three-year factors, dividend yield, quote table and
the point-in-time factor table.

All factors of one stock and run date come from a single ``groupBy`` over
the annual history, using conditional aggregates on ``offset`` instead of
self-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.config import ScreenConfig
from factorscreen.operators.fundamentals import (
    annual_states,
    attach_states,
    financial_states,
    financials_fixed_period,
    quarter_window_end,
    year_window_end,
)
from factorscreen.operators.sizing import bounded_broadcast
from factorscreen.sources.quotes import valuation_metrics
from factorscreen.sources.securities import master_codes

THREE_YEAR_COLUMNS = (
    "cagr_end",
    "cagr_start",
    "revenue_cagr",
    "profit_cagr",
    "avg_net_margin",
    "avg_roe",
    "cash_flow_growth",
    "revenue_streak",
    "profit_streak",
    "dual_streak",
)


def _at(offset: int, c: str) -> Column:
    return F.max(F.when(F.col("offset") == offset, F.col(c)))


def _in_window(years: int) -> Column:
    return F.col("offset") < years


def _cagr(end: Column, start: Column, years: int) -> Column:
    ok = end.isNotNull() & start.isNotNull() & (end > 0) & (start > 0)
    return F.when(ok, (F.pow(end / start, F.lit(1.0 / years)) - 1) * 100)


def _change(new: Column, base: Column) -> Column:
    """Percent change, skipped (NULL) when the base is 0."""
    return F.when(base != 0, (new - base) / F.abs(base) * 100)


def three_year_factors(history: DataFrame, years: int = 3, keys: tuple[str, ...] = ("as_of", "code")) -> DataFrame:
    """Per ``(as_of, code)`` with a start year ``Y - years``: CAGR endpoints,
    CAGRs, mean net margin, mean ROE, growth streaks and cash-flow growth.

    The window is years ``Y .. Y - years + 1`` and is complete when all of
    them exist.  A stock without the start year gets no row at all.
    """
    w = _in_window(years)
    margin = F.when(
        w & (F.col("revenue") > 0) & F.col("net_profit").isNotNull(),
        F.col("net_profit") / F.col("revenue") * 100,
    )
    agg = history.groupBy(*keys).agg(
        _at(0, "year").alias("end_year"),
        F.max(F.when(F.col("offset") == years, F.lit(True))).alias("has_start"),
        _at(0, "revenue").alias("revenue_end"),
        _at(years, "revenue").alias("revenue_start"),
        _at(0, "net_profit").alias("profit_end"),
        _at(years, "net_profit").alias("profit_start"),
        F.count_if(margin.isNotNull()).alias("n_margin"),
        F.avg(margin).alias("margin_mean"),
        F.count(F.when(w, F.col("roe"))).alias("n_roe"),
        F.avg(F.when(w, F.col("roe"))).alias("roe_mean"),
        F.count_if(w & (F.col("revenue_yoy") > 0)).alias("n_revenue_up"),
        F.count_if(w & (F.col("profit_yoy") > 0)).alias("n_profit_up"),
        F.count(F.when(w, F.col("ocf_per_share"))).alias("n_ocf"),
        *[_at(k, "ocf_per_share").alias(f"ocf{k}") for k in range(years)],
    )
    # Yearly changes of cash flow per share inside the window, oldest first.
    changes = [_change(F.col(f"ocf{k}"), F.col(f"ocf{k + 1}")) for k in range(years - 1)]
    n_changes = sum((c.isNotNull().cast("int") for c in changes), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in changes), F.lit(0.0))
    cash_growth = F.when((F.col("n_ocf") == years) & (n_changes > 0), total / n_changes)
    revenue_streak = F.col("n_revenue_up") == years
    profit_streak = F.col("n_profit_up") == years
    return agg.where(F.col("has_start")).select(
        *keys,
        F.make_date("end_year", F.lit(12), F.lit(31)).alias("cagr_end"),
        F.make_date(F.col("end_year") - years, F.lit(12), F.lit(31)).alias("cagr_start"),
        "revenue_end",
        "revenue_start",
        "profit_end",
        "profit_start",
        _cagr(F.col("revenue_end"), F.col("revenue_start"), years).alias("revenue_cagr"),
        _cagr(F.col("profit_end"), F.col("profit_start"), years).alias("profit_cagr"),
        F.when(F.col("n_margin") == years, F.col("margin_mean")).alias("avg_net_margin"),
        F.when(F.col("n_roe") == years, F.col("roe_mean")).alias("avg_roe"),
        cash_growth.alias("cash_flow_growth"),
        revenue_streak.alias("revenue_streak"),
        profit_streak.alias("profit_streak"),
        (revenue_streak & profit_streak).alias("dual_streak"),
    )


def ttm_dividend_sums(dividends: DataFrame, dates: DataFrame, window_days: int = 365) -> DataFrame:
    """``(as_of, code, ttm_cash_per_10)``: cash of the events with
    ``as_of - window_days < effective_date <= as_of``.

    A range join written as an equi-join: each event is tagged with the
    calendar years its window can reach, and run dates are joined on their
    own year, so no run date meets events more than a window away.
    """
    events = dividends.select(
        "code",
        "effective_date",
        "cash_per_10",
        F.explode(
            F.sequence(
                F.year("effective_date"),
                F.year(F.date_add("effective_date", window_days - 1)),
            )
        ).alias("bucket"),
    )
    days = bounded_broadcast(dates.select("as_of", F.year("as_of").alias("bucket")))
    return (
        events.join(days, "bucket")
        .where(
            (F.col("effective_date") <= F.col("as_of"))
            & (F.col("effective_date") > F.date_sub(F.col("as_of"), window_days))
        )
        .groupBy("as_of", "code")
        .agg(F.sum("cash_per_10").alias("ttm_cash_per_10"))
    )


def dividend_states(dividends: DataFrame, window_days: int = 365) -> DataFrame:
    """``(code, t, until, ttm_cash_per_10)``: the sums of :func:`ttm_dividend_sums`
    for all dates from ``t`` on and before ``until``.

    A sum changes only on the day an event takes effect and on the day it leaves
    the window, so a stock has two rows for each of its dividend days at most.
    """
    enters = F.struct(F.col("effective_date").alias("t"), F.col("cash_per_10").alias("cash"))
    leaves = F.struct(F.date_add("effective_date", window_days).alias("t"), F.lit(None).cast("double").alias("cash"))
    changes = dividends.select("code", F.inline(F.array(enters, leaves))).groupBy("code", "t").agg(F.sum("cash").alias("cash"))
    by_day = Window.partitionBy("code").orderBy(F.unix_date("t"))
    return changes.select(
        "code",
        "t",
        F.coalesce(F.lead("t").over(by_day), F.date_add("t", 1)).alias("until"),
        F.sum("cash").over(by_day.rangeBetween(1 - window_days, 0)).alias("ttm_cash_per_10"),
    )


def dividend_years(master: DataFrame, dividends: DataFrame, dates: DataFrame) -> DataFrame:
    """``(as_of, code, dividend_years)``: unbroken years with a cash dividend.

    The run ends in the run date's year once that has paid, before that in the
    year before; it is 0 when neither paid.  Each stock has one row per year,
    matched to the run dates by year.
    """
    paid = dividends.groupBy("code", F.year("effective_date").alias("year")).agg(F.min("effective_date").alias("since"))
    place = F.row_number().over(Window.partitionBy("code").orderBy("year"))
    runs = paid.withColumn("run", F.col("year") - place).withColumn(
        "length", F.row_number().over(Window.partitionBy("code", "run").orderBy("year"))
    )
    years = (
        runs.select("code", "year", "since", "length", F.lit(None).cast("int").alias("before"))
        .union(runs.select("code", F.col("year") + 1, F.lit(None), F.lit(None), "length"))
        .groupBy("code", "year")
        .agg(*[F.max(c).alias(c) for c in ("since", "length", "before")])
    )
    days = dates.select("as_of", F.year("as_of").alias("year"))
    grid = master.select("code").distinct().crossJoin(bounded_broadcast(days))
    length = F.when(F.col("since") <= F.col("as_of"), F.col("length")).otherwise(F.col("before"))
    return grid.join(years, ["code", "year"], "left").select(
        "as_of", "code", F.coalesce(length, F.lit(0)).cast("int").alias("dividend_years")
    )


def yield_from_cash(cash: Column, price: Column) -> Column:
    """Trailing yield in percent; missing without dividends or with a price
    that is missing or not positive."""
    return F.when(price > 0, cash / 10 / price * 100)


def ttm_dividend_yield(quotes: DataFrame, dividends: DataFrame, dates: DataFrame, window_days: int = 365) -> DataFrame:
    """``(as_of, code, ttm_yield)`` for each daily quote on the run dates."""
    q = quotes.join(dates.select("as_of"), "as_of", "left_semi").select("as_of", "code", "price")
    sums = ttm_dividend_sums(dividends, dates, window_days)
    return q.join(sums, ["as_of", "code"], "left").select(
        "as_of", "code", yield_from_cash(F.col("ttm_cash_per_10"), F.col("price")).alias("ttm_yield")
    )


def quote_table(master: DataFrame, quotes: DataFrame, dates: DataFrame) -> DataFrame:
    """Every master stock on every run date with its quote, if any.

    The grid of stocks by run dates is the required output.  A stock's quotes
    are gathered, at most one for each run date, and its other run dates are
    added to them, so the grid is built where the quotes are and never
    shuffled.  Quotes of stocks absent from the master are dropped and the
    master's name wins.
    """
    stocks, days = master_codes(master), dates.select("as_of").distinct()
    figures = ("price", "pe", "pb", "market_cap")
    quoted = quotes.join(bounded_broadcast(days), "as_of", "left_semi").groupBy("code").agg(
        F.collect_list(F.struct("as_of", *figures)).alias("quotes")
    )
    run_days = days.agg(F.collect_list("as_of").alias("days"))
    found = F.coalesce("quotes", F.array())
    none = [F.lit(None).cast("double").alias(c) for c in figures]
    others = F.transform(F.array_except("days", F.coalesce("quotes.as_of", F.array())), lambda day: F.struct(day.alias("as_of"), *none))
    grid = stocks.join(quoted, "code", "left").crossJoin(F.broadcast(run_days))
    return valuation_metrics(grid.select("code", "name", F.inline(F.concat(found, others)))).select(
        "as_of", "code", "name", "price", "pe", "pb", "market_cap_100m", "valuation"
    )


FACTOR_COLUMNS = (
    "as_of",
    "code",
    "name",
    "price",
    "pe",
    "pb",
    "market_cap_100m",
    "valuation",
    "ttm_yield",
    "period_end",
    "revenue",
    "net_profit",
    "industry",
    "debt_ratio",
    "cagr_end",
    "cagr_start",
    "revenue_cagr",
    "profit_cagr",
    "avg_net_margin",
    "avg_roe",
    "cash_flow_growth",
    "revenue_streak",
    "profit_streak",
    "dual_streak",
)


def factor_table(
    master: DataFrame,
    quotes: DataFrame,
    income: DataFrame,
    balance: DataFrame,
    dividends: DataFrame,
    dates: DataFrame,
    config: ScreenConfig = ScreenConfig(),
) -> DataFrame:
    """One row per quote-table row, left joined on ``(as_of, code)`` to the
    latest disclosed financials, the three-year factors and the trailing
    dividend yield.  All three are computed once per point-in-time state and
    matched to the run dates stock by stock, so the rows of the table are not
    shuffled once the quotes are partitioned by stock.

    With ``config.report_date`` set, financials come from that pinned period;
    the three-year factors always use the latest annual reports.
    """
    base = quote_table(master, quotes, dates)
    fin_cols = ("period_end", "revenue", "net_profit", "industry", "debt_ratio")
    if config.report_date is None:
        states = financial_states(income, balance, dates, config.quarter_lookback)
        with_fin = attach_states(base, states, _until(quarter_window_end), fin_cols)
    else:
        fin = financials_fixed_period(income, balance, dates, config.report_date).select("as_of", "code", *fin_cols)
        with_fin = base.join(fin, ["as_of", "code"], "left")
    history = annual_states(income, dates, config.annual_lookback)
    three = three_year_factors(history, config.cagr_years, STATE_KEYS).select(*STATE_KEYS, *THREE_YEAR_COLUMNS)
    cash = dividend_states(dividends, config.dividend_window_days)
    with_three = attach_states(with_fin, three, _until(year_window_end), THREE_YEAR_COLUMNS)
    return (
        attach_states(with_three, cash, F.col("until"), ("ttm_cash_per_10",))
        .withColumn("ttm_yield", yield_from_cash(F.col("ttm_cash_per_10"), F.col("price")))
        .select(*FACTOR_COLUMNS)
    )


STATE_KEYS = ("code", "anchor", "t", "t_next")


def _until(window_end) -> Column:
    """The day before which a state of an anchor period ends."""
    return F.coalesce("t_next", window_end(F.col("anchor")))
