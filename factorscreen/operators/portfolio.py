"""Rebalancing: positions, additions, removals, closed trades, and the
holding spells a repeated daily rebalance produces over a history.

Positions are keyed by ``(strategy, code)``; names in saved documents are
mapped to codes through the master first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.config import STRATEGIES
from factorscreen.operators.sizing import bounded_broadcast

# Copies of a day's picks (at most the listed stocks) that portfolios join.
PICK_COPIES = 64


def trade_pnl(entry_price: Column, exit_price: Column) -> Column:
    """``exit / entry - 1``; 0 unless the entry price is positive, even
    without an exit price; else missing when the exit price is missing."""
    return F.when(entry_price > 0, exit_price / entry_price - 1).otherwise(F.lit(0.0))


def unique_name_codes(master: DataFrame) -> DataFrame:
    """``(name, code)`` for names that belong to exactly one master code."""
    return (
        master.groupBy("name")
        .agg(F.count_distinct("code").alias("n"), F.min("code").alias("code"))
        .where(F.col("n") == 1)
        .drop("n")
    )


def name_to_code(df: DataFrame, master: DataFrame, how: str = "inner") -> DataFrame:
    """Adds ``code`` by exact name match; names matching none or several
    codes are dropped (``how='inner'``) or kept with a NULL code."""
    return df.join(bounded_broadcast(unique_name_codes(master)), "name", how)


def portfolio_strategies(portfolios: DataFrame) -> DataFrame:
    """Every portfolio runs every strategy."""
    return portfolios.select(
        "portfolio_id", F.explode(F.array(*[F.lit(s) for s in STRATEGIES])).alias("strategy")
    )


def picks_by_portfolio(portfolios: DataFrame, picks: DataFrame) -> DataFrame:
    """Every portfolio with the picks of each strategy it runs.

    There are only a few strategies, so portfolios are dealt to
    ``PICK_COPIES`` groups, each with its own copy of the day's picks: the
    join spreads over that many keys per strategy."""
    group = F.pmod(F.xxhash64("portfolio_id"), F.lit(PICK_COPIES)).cast("int")
    copies = picks.select(
        "strategy", "code", "name", F.explode(F.sequence(F.lit(0), F.lit(PICK_COPIES - 1))).alias("copy")
    )
    return (
        portfolio_strategies(portfolios).withColumn("copy", group).join(copies, ["strategy", "copy"]).drop("copy")
    )


def rebalance(prior: DataFrame, picks: DataFrame, prices: DataFrame, as_of: dt.date) -> DataFrame:
    """One full outer join of prior positions and today's picks per
    ``(portfolio_id, strategy, code)``, classified as ``kept``, ``added`` or
    ``removed``, with today's price.

    ``prior``: portfolio_id, strategy, code, name, entry_date, entry_price.
    ``picks``: portfolio_id, strategy, code, name.
    ``prices``: code, price (the whole universe on ``as_of``).
    A stock held under two names counts once, with its earliest known entry.
    """
    keys = ["portfolio_id", "strategy", "code"]
    entry = F.struct(F.col("entry_date").isNull(), "entry_date", F.col("entry_price").isNull(), "entry_price", "name")
    p = prior.groupBy(*keys).agg(F.min(entry).alias("first")).select(*keys, "first.*").select(
        "portfolio_id",
        "strategy",
        "code",
        F.col("name").alias("prior_name"),
        "entry_date",
        "entry_price",
        F.lit(True).alias("held"),
    )
    n = picks.select("portfolio_id", "strategy", "code", F.col("name").alias("pick_name"), F.lit(True).alias("picked"))
    both = p.join(n, keys, "full_outer").join(
        prices.select("code", "price"), "code", "left"
    )
    held = F.coalesce("held", F.lit(False))
    picked = F.coalesce("picked", F.lit(False))
    action = F.when(held & picked, "kept").when(picked, "added").otherwise("removed")
    return both.select(
        "portfolio_id",
        "strategy",
        "code",
        action.alias("action"),
        F.coalesce("pick_name", "prior_name").alias("name"),
        F.when(held, F.col("entry_date")).otherwise(F.lit(as_of).cast("date")).alias("entry_date"),
        F.when(held, F.col("entry_price")).otherwise(F.col("price")).alias("entry_price"),
        "price",
        "prior_name",
    )


def positions_after(rebalanced: DataFrame) -> DataFrame:
    """Open positions after the rebalance: kept ones keep their entry, added
    ones open today at today's price."""
    return rebalanced.where(F.col("action") != "removed").select(
        "portfolio_id", "strategy", "code", "name", "entry_date", "entry_price"
    )


def rebalance_diff(rebalanced: DataFrame, as_of: dt.date) -> DataFrame:
    out = rebalanced.where(F.col("action") != "kept")
    removed = F.col("action") == "removed"
    return out.select(
        "portfolio_id",
        "strategy",
        "action",
        "code",
        F.when(removed, F.col("prior_name")).otherwise(F.col("name")).alias("name"),
        "entry_price",
        F.when(removed, F.col("price")).alias("exit_price"),
        F.when(removed, trade_pnl(F.col("entry_price"), F.col("price"))).alias("pnl"),
    )


def new_trades(rebalanced: DataFrame, as_of: dt.date) -> DataFrame:
    """One closed trade per position dropped on ``as_of``."""
    return rebalanced.where(F.col("action") == "removed").select(
        "portfolio_id",
        "strategy",
        "code",
        F.col("prior_name").alias("name"),
        "entry_date",
        "entry_price",
        F.lit(as_of).cast("date").alias("exit_date"),
        F.col("price").alias("exit_price"),
        trade_pnl(F.col("entry_price"), F.col("price")).alias("pnl"),
    )


def mark_to_market(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return since entry of every open position, in percent, by the rules of
    :func:`trade_pnl`."""
    ret = trade_pnl(F.col("entry_price"), F.col("price")) * 100
    return positions.join(prices.select("code", "price"), "code", "left").select(
        "portfolio_id", "strategy", "code", "entry_price", "price", ret.alias("return_pct")
    )


def indexed_dates(dates: DataFrame) -> DataFrame:
    """Run dates with a dense index ``idx`` (0, 1, ...) in date order.

    The run-date table is bounded by the calendar (a few hundred rows a
    year), so ordering it in one partition is cheap.
    """
    return dates.select("as_of").distinct().withColumn(
        "idx", F.row_number().over(Window.orderBy("as_of")) - 1
    )


def holding_spells(picks: DataFrame, dates: DataFrame, prices: DataFrame) -> DataFrame:
    """Holding spells of each ``(strategy, code)``: maximal runs of
    consecutive run dates on which it is picked.

    Gaps and islands on the run-date index, so no dense date-by-stock grid
    is built: ``idx - row_number()`` is constant inside a run.  The exit date
    is the first run date after the spell (none when the spell reaches the
    last run date); entry and exit prices are the daily quotes of those days.

    ``picks``: as_of, strategy, code.  ``prices``: as_of, code, price.
    """
    days = bounded_broadcast(indexed_dates(dates))
    ranked = picks.select("as_of", "strategy", "code").distinct().join(days, "as_of")
    run = F.col("idx") - F.row_number().over(Window.partitionBy("strategy", "code").orderBy("idx"))
    spells = (
        ranked.withColumn("run", run)
        .groupBy("strategy", "code", "run")
        .agg(F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"))
    )
    return price_spells(spells, days, prices).select(
        "strategy", "code", "entry_date", "entry_price", "exit_date", "exit_price", "pnl"
    )


def price_spells(spells: DataFrame, days: DataFrame, prices: DataFrame) -> DataFrame:
    """Adds the entry and exit dates, prices and return to spells that are
    given by ``code, first_idx, last_idx`` on the run-date index ``days``."""
    entry_days = days.select(F.col("idx").alias("first_idx"), F.col("as_of").alias("entry_date"))
    exit_days = days.select(F.col("idx").alias("exit_idx"), F.col("as_of").alias("exit_date"))
    px = prices.select("as_of", "code", "price")
    entry_px = px.select(F.col("as_of").alias("entry_date"), "code", F.col("price").alias("entry_price"))
    exit_px = px.select(F.col("as_of").alias("exit_date"), "code", F.col("price").alias("exit_price"))
    return (
        spells.withColumn("exit_idx", F.col("last_idx") + 1)
        .join(entry_days, "first_idx")
        .join(exit_days, "exit_idx", "left")
        .join(entry_px, ["entry_date", "code"], "left")
        .join(exit_px, ["exit_date", "code"], "left")
        .withColumn(
            "pnl", F.when(F.col("exit_date").isNotNull(), trade_pnl(F.col("entry_price"), F.col("exit_price")))
        )
    )


def screen_turnover(picks: DataFrame, dates: DataFrame, strategies=STRATEGIES) -> DataFrame:
    """Per run date and strategy: picks held, added since the previous run
    date and removed since it (every pick is added on the first date)."""
    days = bounded_broadcast(indexed_dates(dates))
    p = picks.select("as_of", "strategy", "code").distinct().join(days, "as_of")
    prev = p.select("strategy", "code", (F.col("idx") + 1).alias("idx"), F.lit(True).alias("was"))
    now = p.select("strategy", "code", "idx", F.lit(True).alias("is_now"))
    moves = now.join(prev, ["strategy", "code", "idx"], "full_outer")
    per_day = moves.groupBy("strategy", "idx").agg(
        F.count_if(F.col("is_now")).alias("held"),
        F.count_if(F.col("is_now") & F.col("was").isNull()).alias("added"),
        F.count_if(F.col("was") & F.col("is_now").isNull()).alias("removed"),
    )
    grid = days.select("as_of", "idx", F.explode(F.array(*[F.lit(s) for s in strategies])).alias("strategy"))
    return grid.join(per_day, ["strategy", "idx"], "left").select(
        "as_of",
        "strategy",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("held", "added", "removed")],
    )
