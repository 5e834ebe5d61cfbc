"""The scheduled daily job, its history backfill and the run manifest.

A daily run writes, for its date: screen results, open positions and newly
closed trades, and last a manifest row.  Readers only see a date once its
manifest-bearing tables are committed, and a rerun of a date replaces that
date (see ``TableStore``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.config import DAILY_RUN, DEFAULT_AS_OF, HISTORY_END, HISTORY_START, STRATEGIES, ScreenConfig
from factorscreen.functions import quarter_period_end
from factorscreen.operators import portfolio as pf
from factorscreen.operators import screens
from factorscreen.operators.fundamentals import MODE_FIXED, MODE_LATEST
from factorscreen.plans.inputs import MarketData, market
from factorscreen.plans.portfolio import prior_state
from factorscreen.sources.deliveries import outdated_dates
from factorscreen.sources.run_documents import parse_documents
from factorscreen.sources.store import TableStore

DAILY_COLUMNS = (
    "as_of",
    "strategy",
    "rank",
    "code",
    "name",
    "pb",
    "ttm_yield",
    "valuation",
    "profit_cagr",
    "revenue_cagr",
)

POSITION_COLUMNS = ("portfolio_id", "strategy", "code", "name", "entry_date", "entry_price")
TRADE_COLUMNS = (*POSITION_COLUMNS, "exit_date", "exit_price", "pnl")


def is_trading_day(m: MarketData, day: dt.date) -> bool:
    return m.calendar.where(F.col("trade_date") == F.lit(day)).limit(1).count() > 0


def run_settings(dates: DataFrame, mode: str, config: ScreenConfig) -> DataFrame:
    """One row per run date: mode, period choice, candidate periods
    (``YYYYMMDD``, newest first) and every threshold as JSON text (nulls kept)."""
    periods = F.transform(
        F.sequence(F.lit(0), F.lit(config.quarter_lookback - 1)),
        lambda i: F.date_format(quarter_period_end(F.col("as_of"), i), "yyyyMMdd"),
    )
    thresholds = F.to_json(
        F.struct(*[F.lit(v).alias(k) for k, v in config.thresholds().items()]),
        {"ignoreNullFields": "false"},
    )
    return dates.select(
        "as_of",
        F.lit(mode).alias("mode"),
        F.lit(MODE_FIXED if config.report_date else MODE_LATEST).alias("financial_selection_mode"),
        periods.alias("candidate_report_dates"),
        F.lit(config.report_date).cast("string").alias("report_date"),
        thresholds.alias("thresholds"),
    )


def run_manifest(dates: DataFrame, master: DataFrame, results: DataFrame, config: ScreenConfig) -> DataFrame:
    """The settings of each run date's screen and its stage counts: all stocks
    of the master, quoted or not, and the results of each strategy."""
    universe = master.agg(F.count_distinct("code").alias("quote_stage"))
    finals = results.groupBy("as_of").agg(
        *[F.count_if(F.col("strategy") == s).alias(f"{s}_final") for s in STRATEGIES]
    )
    return (
        run_settings(dates, "screen_all", config)
        .crossJoin(universe)
        .join(finals, "as_of", "left")
        .fillna(0, [f"{s}_final" for s in STRATEGIES])
    )


def _prior_positions(store: TableStore, m: MarketData, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """``(portfolios, positions)`` before ``as_of``: the positions of the
    newest committed earlier run, or, before any run, each portfolio's
    newest readable saved document."""
    portfolios, doc_positions, _ = prior_state(m)
    if store.exists("daily_positions"):
        runs = store.committed_runs("daily_positions", "as_of date")
        last = runs.where(F.col("as_of") < F.lit(as_of)).agg(F.max("as_of")).first()[0]
        if last is not None:  # a run that ended without positions counts too
            held = store.read("daily_positions", "as_of date").where(F.col("as_of") == F.lit(last))
            return portfolios, held.select(*POSITION_COLUMNS)
    return portfolios, doc_positions.select(*POSITION_COLUMNS)


def daily_screen_run(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    config: ScreenConfig = DAILY_RUN,
    store: TableStore | None = None,
) -> DataFrame:
    """The whole daily job for one trading day: ingest, factors, both
    screens and the rebalance.  Only data known on ``as_of`` is used: reports
    announced later and dividends effective later cannot change the result;
    a late re-fetch of the day's own quotes corrects it.  A non-trading day does nothing."""
    store = store or TableStore.for_source(spark, data_dir)
    m = market(spark, data_dir, as_of, as_of, config)
    day = spark.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    if not is_trading_day(m, as_of):
        return spark.createDataFrame([], "as_of date").select(
            "as_of",
            *[F.lit(None).cast(t).alias(c) for c, t in (
                ("strategy", "string"), ("rank", "int"), ("code", "string"), ("name", "string"),
                ("pb", "double"), ("ttm_yield", "double"), ("valuation", "double"),
                ("profit_cagr", "double"), ("revenue_cagr", "double"))],
        ).limit(0)

    store.save(
        m.quote_rejects.where(F.col("as_of") == F.lit(as_of)), "daily_quote_quarantine", scope_values=day
    )
    docs = parse_documents(m.raw("run_documents"))
    store.save(
        docs.where(~F.col("readable")).select("portfolio_id", "saved_at", "doc"),
        "run_documents_quarantine",
    )
    found = screens.screen_results(m.factors(config), config)
    store.save(found, "daily_results", scope_values=day, partition_by=("strategy",))
    results = store.read("daily_results", "as_of date").where(F.col("as_of") == F.lit(as_of))

    portfolios, prior = _prior_positions(store, m, as_of)
    prices = m.quotes.where(F.col("as_of") == F.lit(as_of)).select("code", "price")
    rebalanced = pf.rebalance(prior, pf.picks_by_portfolio(portfolios, results), prices, as_of)
    rebalanced = rebalanced.persist()
    store.save(pf.positions_after(rebalanced).withColumn("as_of", F.lit(as_of).cast("date")), "daily_positions", scope_values=day)
    store.save(pf.new_trades(rebalanced, as_of).withColumn("as_of", F.lit(as_of).cast("date")), "daily_trades", scope_values=day)
    store.save(run_manifest(day, m.master, results, config), "run_manifest", scope_values=day, fmt="json")
    rebalanced.unpersist()
    return results.select(*DAILY_COLUMNS)


def _open_dates(store: TableStore, table: str, dates: DataFrame, outdated: DataFrame) -> DataFrame:
    """Run dates without a committed run, or whose newest one is outdated."""
    if not store.exists(table):
        return dates
    done = store.committed_runs(table, "as_of date").groupBy("as_of").agg(F.max("committed_at").alias("done_at"))
    current = done.join(outdated, "as_of", "left").where(
        F.col("outdated_at").isNull() | (F.col("done_at") > F.col("outdated_at"))
    )
    return dates.join(current, "as_of", "left_anti")


def screen_history_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    config: ScreenConfig = DAILY_RUN,
    store: TableStore | None = None,
) -> DataFrame:
    """Screen results of every trading day of the history, written by
    ``as_of`` one calendar year per commit.  A restart after a stop resumes
    at the first date without a committed run; each year is one job over
    its open dates, not a loop over days.  Dates that a later delivery touches
    are computed again (see ``outdated_dates``).  Every configuration has a
    table of its own."""
    store = store or TableStore.for_source(spark, data_dir)
    rules = hashlib.sha1(repr(config).encode()).hexdigest()[:8]
    table = f"history_results_{start:%Y%m%d}_{end:%Y%m%d}_{rules}"
    dates = market(spark, data_dir, start, end, config).dates()
    outdated = outdated_dates(store, f"{table}_inputs", data_dir, dates)
    todo = _open_dates(store, table, dates, outdated)
    for year in sorted(r[0] for r in todo.select(F.year("as_of")).distinct().collect()):
        lo, hi = max(start, dt.date(year, 1, 1)), min(end, dt.date(year, 12, 31))
        part = market(spark, data_dir, lo, hi, config)
        part_dates = _open_dates(store, table, part.dates(), outdated)
        results = screens.screen_results(part.factors(config, part_dates), config)
        store.save(results, table, scope_values=part_dates)
    written = store.read(table, "as_of date").join(F.broadcast(dates.select("as_of")), "as_of", "left_semi")
    return written.select("as_of", "strategy", "rank", "code", "name", "pb", "ttm_yield")


def run_export(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    config: ScreenConfig = DAILY_RUN,
    store: TableStore | None = None,
) -> DataFrame:
    """Manifest of each run date's screen.  Results, positions (open spells)
    and the ledger (closed spells) are written first, the manifest last, as
    UTF-8 JSON."""
    store = store or TableStore.for_source(spark, data_dir)
    m = market(spark, data_dir, start, end, config)
    dates = m.dates()
    found = screens.screen_results(m.factors(config, dates), config)
    store.save(found, "export_results", scope_values=dates, partition_by=("strategy",))
    results = store.read("export_results", "as_of date").join(F.broadcast(dates.select("as_of")), "as_of", "left_semi")
    # Only picked stocks need prices.  Both tables of spells come from one computation.
    prices = m.quotes.join(results.select("code").distinct(), "code", "left_semi")
    store.save(pf.holding_spells(results.select("as_of", "strategy", "code"), dates, prices), "export_spells")
    spells = store.read("export_spells")
    store.save(spells.where(F.col("exit_date").isNull()), "export_positions")
    store.save(spells.where(F.col("exit_date").isNotNull()), "export_ledger")
    store.save(run_manifest(dates, m.master, results, config), "export_manifest", scope_values=dates, fmt="json")
    out = store.read("export_manifest", "as_of date", fmt="json")
    return out.select(
        "as_of",
        "mode",
        "financial_selection_mode",
        "candidate_report_dates",
        "report_date",
        "thresholds",
        *[F.col(c).cast("bigint").alias(c) for c in ("quote_stage", "dividend_final", "growth_final")],
    )
