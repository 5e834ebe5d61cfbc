"""Performance of closed trades: statistics, running-return curves and
drawdowns, per strategy and overall (``ALL``).

Curves are running sums of ``pnl * 100`` (no compounding).  The overall
curve would be one window partition holding every trade, so running sums
are built in two levels: totals per day first (one row per day), a running
total over days, then a running sum inside each day.  No window partition
grows with the number of trades on more than one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.config import STRATEGY_LABELS

ALL = "ALL"


def completed_trades(ledger: DataFrame) -> DataFrame:
    """Trades with an exit date and a return; a missing strategy becomes
    ``unknown``."""
    return ledger.where(F.col("exit_date").isNotNull() & F.col("pnl").isNotNull()).withColumn(
        "strategy", F.coalesce(F.col("strategy"), F.lit("unknown"))
    )


def with_overall(trades: DataFrame) -> DataFrame:
    """Each trade once under its strategy (``curve``) and once under ``ALL``."""
    return trades.withColumn("curve", F.explode(F.array(F.col("strategy"), F.lit(ALL))))


def strategy_stats(trades: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per strategy and ``ALL``: trade count, win rate in percent (a flat
    trade is not a win) and summed return in percent.  No trades, no rows.

    A rollup over ``(*group, strategy)``; the level without strategy is
    labelled ``ALL`` and the grand total across groups is dropped.
    """
    agg = trades.rollup(*group, "strategy").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("pnl") > 0).alias("wins"),
        F.sum(F.col("pnl") * 100).alias("total_return_pct"),
        F.grouping("strategy").alias("g_strategy"),
        *[F.grouping(c).alias(f"g_{c}") for c in group],
    )
    keep = F.lit(True)
    for c in group:
        keep = keep & (F.col(f"g_{c}") == 0)
    return agg.where(keep).select(
        *group,
        F.when(F.col("g_strategy") == 1, F.lit(ALL)).otherwise(F.col("strategy")).alias("strategy"),
        F.col("trades").cast("bigint").alias("trades"),
        (F.col("wins") / F.col("trades") * 100).alias("win_rate"),
        "total_return_pct",
    )


def running_curve(
    trades: DataFrame,
    group: tuple[str, ...],
    order: tuple[str, ...],
    date_col: str = "exit_date",
) -> DataFrame:
    """Running sum of ``pnl * 100`` per ``group + (curve,)``, one point per
    trade, ordered by ``date_col`` then ``order``.

    Adds ``seq`` (1, 2, ...), ``cumulative_return_pct`` and ``day_before``
    (the value at the end of the previous day).
    """
    keys = [*group, "curve"]
    daily = trades.groupBy(*keys, date_col).agg(
        F.sum(F.col("pnl") * 100).alias("day_total"), F.count(F.lit(1)).alias("day_trades")
    )
    over_days = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        *keys,
        date_col,
        F.coalesce(F.sum("day_total").over(over_days), F.lit(0.0)).alias("day_before"),
        F.coalesce(F.sum("day_trades").over(over_days), F.lit(0)).alias("trades_before"),
    )
    in_day = Window.partitionBy(*keys, date_col).orderBy(*order)
    in_day_sum = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        trades.withColumn("in_day", F.sum(F.col("pnl") * 100).over(in_day_sum))
        .withColumn("in_day_seq", F.row_number().over(in_day))
        .join(daily, [*keys, date_col])
        .select(
            *[c for c in trades.columns],
            (F.col("trades_before") + F.col("in_day_seq")).cast("int").alias("seq"),
            (F.col("day_before") + F.col("in_day")).alias("cumulative_return_pct"),
            "day_before",
        )
    )


def curve_origin(trades: DataFrame, group: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """The point 0 of each curve: on the entry date of its first trade (its
    exit date when the entry date is missing)."""
    first = F.min(F.struct("exit_date", *order, F.coalesce("entry_date", "exit_date").alias("start")))
    return trades.groupBy(*group, "curve").agg(first.alias("f")).select(
        *group,
        "curve",
        F.lit(0).alias("seq"),
        F.col("f.start").alias("date"),
        F.lit(0.0).alias("cumulative_return_pct"),
    )


def equity_curve(trades: DataFrame, group: tuple[str, ...] = (), order: tuple[str, ...] = ("strategy", "name", "position")) -> DataFrame:
    """Points ``(seq, date, cumulative_return_pct)`` of each strategy's and
    the overall curve; the last point equals the summed return."""
    tagged = with_overall(trades)
    points = running_curve(tagged, group, order).select(
        *group, "curve", "seq", F.col("exit_date").alias("date"), "cumulative_return_pct"
    )
    return (
        curve_origin(tagged, group, order)
        .unionByName(points)
        .withColumnRenamed("curve", "strategy")
    )


def max_drawdown(curve: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Largest fall of each curve from its earlier peak, with the dates of
    that peak and of the low; 0 when the curve never falls.  The earliest
    pair wins ties.

    ``curve``: group, strategy, seq, date, cumulative_return_pct (seq 0 is
    the origin).  Like the running sums, the running peak is built per day
    first and then inside each day, so no window holds a whole curve.
    """
    keys = [*group, "strategy"]
    # The origin comes before every day; its own date is that of an entry.
    day = F.when(F.col("seq") > 0, F.col("date")).otherwise(F.lit("0001-01-01").cast("date"))
    # Highest value so far; the earliest point reaching it gives its date.
    point = F.struct("cumulative_return_pct", (-F.col("seq")).alias("neg_seq"), "date")
    points = curve.withColumns({"day": day, "point": point})
    over_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        points.groupBy(*keys, "day")
        .agg(F.max("point").alias("day_peak"))
        .select(*keys, "day", F.max("day_peak").over(over_days).alias("peak_before"))
    )
    in_day = Window.partitionBy(*keys, "day").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("peak_in_day", F.max("point").over(in_day)).join(earlier, [*keys, "day"])
    falls = points.withColumn("peak", F.greatest("peak_before", "peak_in_day")).select(
        *keys,
        "seq",
        (F.col("peak.cumulative_return_pct") - F.col("cumulative_return_pct")).alias("fall"),
        F.col("peak.date").alias("peak_date"),
        F.col("date").alias("trough_date"),
    )
    deepest = F.max(F.struct("fall", (-F.col("seq")).alias("neg_seq"), "peak_date", "trough_date"))
    return falls.groupBy(*keys).agg(deepest.alias("d")).select(
        *keys,
        F.col("d.fall").alias("max_drawdown_pct"),
        F.col("d.peak_date").alias("peak_date"),
        F.col("d.trough_date").alias("trough_date"),
    )


def trade_ledger(trades: DataFrame, group: tuple[str, ...] = ("portfolio_id",)) -> DataFrame:
    """Display ledger, newest first, with strategy labels and outcome."""
    labels = F.create_map(*[x for k, v in STRATEGY_LABELS.items() for x in (F.lit(k), F.lit(v))])
    order = Window.partitionBy(*group).orderBy(
        F.desc("exit_date"), F.desc("strategy"), F.desc("name"), F.desc("position")
    )
    return trades.select(
        *group,
        F.row_number().over(order).cast("int").alias("rank"),
        F.coalesce(labels[F.col("strategy")], F.col("strategy")).alias("label"),
        "name",
        "entry_date",
        "entry_price",
        "exit_date",
        "exit_price",
        (F.col("pnl") * 100).alias("return_pct"),
        F.when(F.col("pnl") > 0, "win").when(F.col("pnl") < 0, "loss").otherwise("flat").alias("outcome"),
    )
