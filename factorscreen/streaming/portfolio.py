"""Positions and trades kept current as daily quote snapshots arrive.

Each batch lands its quotes, then applies, in date order, every trading day
that is complete: one job screens those days and extends the open holding
spells across them.  Positions are written per day, so late quotes of an
applied day start again from the day before it.  The manifest of the applied
days is written last, after positions and trades, so an interrupted batch is
simply applied again.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.config import DAILY_RUN, HISTORY_END, HISTORY_START, ScreenConfig
from factorscreen.operators import portfolio as pf
from factorscreen.operators import screens
from factorscreen.operators.factors import factor_table
from factorscreen.plans.inputs import market
from factorscreen.sources.quotes import QUOTE_COLUMNS
from factorscreen.sources.store import TableStore
from factorscreen.sources.tables import table_path
from factorscreen.streaming.common import file_stream, run_available, stream_checkpoint
from factorscreen.streaming.quotes import upsert_daily_quotes

SPELL_COLUMNS = ("strategy", "code", "entry_date", "entry_price", "exit_date", "exit_price", "pnl")


def extend_spells(
    picks: DataFrame,
    dates: DataFrame,
    prices: DataFrame,
    open_spells: DataFrame | None,
    last_day: dt.date | None,
) -> DataFrame:
    """Spells over ``dates`` continuing the spells open on ``last_day``.

    The open spells are fed in as picks of ``last_day`` and keep their
    original entry date and price."""
    if open_spells is None or last_day is None:
        return pf.holding_spells(picks, dates, prices)
    carried = open_spells.select(F.lit(last_day).cast("date").alias("as_of"), "strategy", "code")
    all_dates = dates.select("as_of").unionByName(
        dates.sparkSession.range(1).select(F.lit(last_day).cast("date").alias("as_of"))
    )
    spells = pf.holding_spells(picks.select("as_of", "strategy", "code").unionByName(carried), all_dates, prices)
    state = open_spells.select(
        "strategy",
        "code",
        F.lit(last_day).cast("date").alias("entry_date"),
        F.col("entry_date").alias("kept_entry_date"),
        F.col("entry_price").alias("kept_entry_price"),
        F.lit(True).alias("carried"),
    )
    merged = spells.join(state, ["strategy", "code", "entry_date"], "left")
    carried_flag = F.coalesce("carried", F.lit(False))
    entry_price = F.when(carried_flag, F.col("kept_entry_price")).otherwise(F.col("entry_price"))
    return merged.select(
        "strategy",
        "code",
        F.when(carried_flag, F.col("kept_entry_date")).otherwise(F.col("entry_date")).alias("entry_date"),
        entry_price.alias("entry_price"),
        "exit_date",
        "exit_price",
        F.when(F.col("exit_date").isNotNull(), pf.trade_pnl(entry_price, F.col("exit_price"))).alias("pnl"),
    )


def portfolio_stream(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    config: ScreenConfig = DAILY_RUN,
    store: TableStore | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the quote feed as a stream and keep positions and trades up to
    date.  Returns closed trades and open positions over everything read so
    far; it equals the batch position history of the same run dates.

    A run date is applied once quotes of a later one have arrived, or at the
    end of what has landed.  Late quotes of an applied date apply it again,
    and every date after it."""
    store = store or TableStore.for_source(spark, data_dir)
    source = source_path or table_path(data_dir, "quote_snapshots")
    tag = f"{start:%Y%m%d}_{end:%Y%m%d}_{hashlib.sha1(repr(config).encode()).hexdigest()[:8]}"
    quotes_table = f"pstream_quotes_{tag}"
    positions_table = f"pstream_positions_{tag}"
    trades_table = f"pstream_trades_{tag}"
    manifest_table = f"pstream_manifest_{tag}"
    m = market(spark, data_dir, start, end, config)

    def newest(table: str, before: dt.date | None = None) -> dt.date | None:
        """Newest date written to ``table``, or the newest before a date."""
        if not store.exists(table):
            return None
        dates = store.committed_runs(table, "as_of date")
        if before is not None:
            dates = dates.where(F.col("as_of") < F.lit(before))
        return dates.agg(F.max("as_of")).first()[0]

    def run_days(first: dt.date, until: dt.date, batch_id: int) -> None:
        """Apply the run dates from ``first`` to ``until`` on top of the positions before them."""
        last = newest(manifest_table, first)
        days = m.dates(last + dt.timedelta(days=1) if last else start, until).persist()
        # Earlier days are in the positions, so their quotes are not read again.
        needed = F.col("as_of").between(F.lit(last or start), F.lit(until))
        quotes = store.read(quotes_table, "as_of date").where(needed).select(*QUOTE_COLUMNS)
        factors = factor_table(m.master, quotes, m.income, m.balance, m.dividends, days, config)
        picks = screens.screen_picks(factors, config).select("as_of", "strategy", "code")
        held = None
        if last is not None:
            held = store.read(positions_table, "as_of date").where(F.col("as_of") == F.lit(last))
        spells = extend_spells(picks, days, quotes, held, last).persist()
        exits = days.select(F.col("as_of").alias("exit_date"))
        store.save(spells.where(F.col("exit_date").isNotNull()), trades_table, scope_values=exits)
        # The calendar bounds the run dates, so they can meet every spell.
        holding = (F.col("entry_date") <= F.col("as_of")) & (F.col("exit_date").isNull() | (F.col("exit_date") > F.col("as_of")))
        positions = spells.join(F.broadcast(days), holding).select("as_of", "strategy", "code", "entry_date", "entry_price")
        store.save(positions, positions_table, scope_values=days)
        store.save(days.withColumn("batch_id", F.lit(batch_id).cast("bigint")), manifest_table, scope_values=days)
        spells.unpersist()
        days.unpersist()

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("as_of").between(F.lit(start), F.lit(end)))
        touched = upsert_daily_quotes(store, quotes_table, rows, m.calendar, batch_id, f"pstream_quarantine_{tag}")
        first = touched.agg(F.min("as_of")).first()[0]
        touched.unpersist()
        # Dates applied at the end of earlier input are corrected as well.
        applicable = (newest(quotes_table, newest(quotes_table)), newest(manifest_table))
        until = max((day for day in applicable if day is not None), default=None)
        if first is not None and until is not None and first <= until:
            run_days(first, until, batch_id)

    run_available(file_stream(spark, source, max_files_per_trigger), apply, stream_checkpoint(store, manifest_table))
    # The input has ended, so every run date is complete, also one without quotes.
    last, final = newest(manifest_table), m.dates().agg(F.max("as_of")).first()[0]
    if newest(quotes_table) is not None and (last is None or last < final):
        run_days(last + dt.timedelta(days=1) if last else start, final, -1)
        last = final
    if last is None:
        return spark.createDataFrame(
            [],
            "strategy string, code string, entry_date date, entry_price double, exit_date date, "
            "exit_price double, pnl double",
        )
    closed = store.read(trades_table, "exit_date date").select(*SPELL_COLUMNS)
    still_open = (
        store.read(positions_table, "as_of date")
        .where(F.col("as_of") == F.lit(last))
        .withColumns({"exit_date": F.lit(None).cast("date"), "exit_price": F.lit(None).cast("double"), "pnl": F.lit(None).cast("double")})
        .select(*SPELL_COLUMNS)
    )
    return closed.unionByName(still_open)
