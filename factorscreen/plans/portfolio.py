"""Portfolio jobs: one rebalancing step against saved state, and the
positions, trades and statistics of a whole screened history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.config import DAILY_RUN, DEFAULT_AS_OF, DEFAULT_CONFIG, HISTORY_END, HISTORY_START, ScreenConfig
from factorscreen.operators import performance as perf
from factorscreen.operators import portfolio as pf
from factorscreen.operators import screens
from factorscreen.operators.reporting import display_text, signed_percent
from factorscreen.plans.inputs import MarketData, market
from factorscreen.sources import run_documents as rd
from factorscreen.sources.store import TableStore

# Portfolio whose returns the report tables show.
DEFAULT_PORTFOLIO = 900000000


def prior_state(m: MarketData) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(portfolios, prior positions, prior ledger)`` from each portfolio's
    newest readable document; names are mapped to codes through the master
    (names matching no code or several are dropped from positions)."""
    docs = rd.parse_documents(m.raw("run_documents"))
    portfolios = docs.select("portfolio_id").distinct()
    latest = rd.latest_readable(docs)
    positions = pf.name_to_code(
        rd.positions_backfill(latest).select("portfolio_id", "strategy", "name", "entry_date", "entry_price"),
        m.master,
    )
    ledger = pf.name_to_code(rd.state_trades_restore(latest), m.master, "left")
    return portfolios, positions, ledger


def _apply_picks(m: MarketData, picks: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(rebalanced, prior ledger, prices)`` of every portfolio on ``as_of``."""
    portfolios, prior, ledger = prior_state(m)
    prices = m.quotes.where(F.col("as_of") == F.lit(as_of)).select("code", "price")
    return pf.rebalance(prior, pf.picks_by_portfolio(portfolios, picks), prices, as_of), ledger, prices


def _step(spark, data_dir, as_of: dt.date, config: ScreenConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
    m = market(spark, data_dir, as_of, as_of, config)
    return _apply_picks(m, screens.screen_picks(m.factors(config), config), as_of)


def portfolio_update(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Open positions of every portfolio after applying ``as_of``'s picks."""
    rebalanced, _, _ = _step(spark, data_dir, as_of, config)
    return pf.positions_after(rebalanced)


def rebalance_diff(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stocks added to and removed from each portfolio's strategies."""
    rebalanced, _, _ = _step(spark, data_dir, as_of, config)
    return pf.rebalance_diff(rebalanced, as_of)


def closed_trades(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    config: ScreenConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
) -> DataFrame:
    """The restored ledger plus one closed trade per position dropped on
    ``as_of``; the new trades are appended to the ledger table."""
    store = store or TableStore.for_source(spark, data_dir)
    rebalanced, ledger, _ = _step(spark, data_dir, as_of, config)
    cols = ("portfolio_id", "strategy", "code", "name", "entry_date", "entry_price", "exit_date", "exit_price", "pnl")
    fresh = pf.new_trades(rebalanced, as_of).select(*cols)
    day = spark.range(1).select(F.lit(as_of).cast("date").alias("exit_date"))
    store.save(fresh, "trade_ledger_appended", scope_values=day)
    appended = store.read("trade_ledger_appended", "exit_date date").where(F.col("exit_date") == F.lit(as_of))
    return ledger.select(*cols).unionByName(appended.select(*cols))


def mark_to_market(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return since entry of every open position on ``as_of``."""
    rebalanced, _, prices = _step(spark, data_dir, as_of, config)
    return pf.mark_to_market(pf.positions_after(rebalanced), prices)


def report_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    config: ScreenConfig = DEFAULT_CONFIG,
    portfolio_id: int = DEFAULT_PORTFOLIO,
    store: TableStore | None = None,
) -> DataFrame:
    """Display rows of ``as_of``'s screen results with the default
    portfolio's return since entry; one CSV is written per strategy.  The
    screen runs once: its stored results are both the picks and the rows."""
    store = store or TableStore.for_source(spark, data_dir)
    m = market(spark, data_dir, as_of, as_of, config)
    day = spark.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    store.save(screens.screen_results(m.factors(config), config), "report_results", scope_values=day)
    results = store.read("report_results", "as_of date").where(F.col("as_of") == F.lit(as_of))
    rebalanced, _, prices = _apply_picks(m, results, as_of)
    returns = pf.mark_to_market(
        pf.positions_after(rebalanced).where(F.col("portfolio_id") == portfolio_id), prices
    ).select("strategy", "code", "return_pct")
    rows = results.join(returns, ["strategy", "code"], "left").select(
        "strategy",
        "rank",
        "code",
        "name",
        *[display_text(F.col(c), "double").alias(c) for c in ("pb", "ttm_yield", "valuation", "market_cap_100m")],
        signed_percent(F.col("return_pct")).alias("return_pct_text"),
        F.when(F.col("return_pct") > 0, "gain").otherwise("loss").alias("return_class"),
    )
    store.save(
        rows.withColumn("as_of", F.lit(as_of).cast("date")),
        "report_tables_csv",
        scope_values=day,
        partition_by=("strategy",),
        fmt="csv",
    )
    return rows


def history_picks(m: MarketData, config: ScreenConfig) -> DataFrame:
    return screens.screen_picks(m.factors(config), config).select("as_of", "strategy", "code")


def position_history(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DAILY_RUN
) -> DataFrame:
    """Holding spells of each strategy over the run history, as repeated
    daily rebalancing gives."""
    m = market(spark, data_dir, start, end, config)
    return pf.holding_spells(history_picks(m, config), m.dates(), m.quotes)


def _history_trades(spark, data_dir, start, end, config) -> DataFrame:
    spells = position_history(spark, data_dir, start, end, config)
    return perf.completed_trades(spells).withColumn("name", F.col("code"))


def backtest_stats(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DAILY_RUN
) -> DataFrame:
    """Trades, win rate and summed return of each strategy over the whole
    screened history, with the end of its running-return curve."""
    trades = _history_trades(spark, data_dir, start, end, config)
    stats = perf.strategy_stats(trades)
    curve = perf.running_curve(perf.with_overall(trades), (), ("strategy", "code"))
    ends = curve.groupBy(F.col("curve").alias("strategy")).agg(
        F.max_by("cumulative_return_pct", "seq").alias("curve_end")
    )
    return stats.join(ends, "strategy", "left")


def curve_drawdown(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DAILY_RUN
) -> DataFrame:
    """Largest fall of each strategy's running summed return from its
    earlier peak over the history."""
    trades = _history_trades(spark, data_dir, start, end, config).withColumn("position", F.lit(0))
    curve = perf.equity_curve(trades, (), ("strategy", "code"))
    return perf.max_drawdown(curve)


def screen_turnover(
    spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, config: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Daily additions, removals and holdings count of each strategy."""
    m = market(spark, data_dir, start, end, config)
    return pf.screen_turnover(history_picks(m, config), m.dates())
