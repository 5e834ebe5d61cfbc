"""Returns of picks: against the whole market over fixed horizons, and with the
dividends received while they were held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.operators.portfolio import indexed_dates, trade_pnl
from factorscreen.operators.sizing import bounded_broadcast

HORIZONS = (20, 60, 250)
#: Width of the classes that values are counted in before a median is looked up.
CLASS_WIDTH = 0.1


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: float = CLASS_WIDTH) -> DataFrame:
    """``keys, median``: the exact median of ``value`` in each group, the mean of the middle two of an even count.

    Values are counted in classes first; only the rows of the class or two in
    the middle of a group are then put in order, so no task holds a whole group.
    Groups must be few enough for two rows of each to be sent to every task.
    """
    classed = rows.select(*keys, value, F.floor(F.col(value) / width).alias("class"))
    in_group = Window.partitionBy(*keys)
    up_to = in_group.orderBy("class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (
        classed.groupBy(*keys, "class")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"last": F.sum("n").over(up_to), "total": F.sum("n").over(in_group)})
        .withColumn("first", F.col("last") - F.col("n") + 1)
    )
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = counts.where((F.col("last") >= low) & (F.col("first") <= high))
    place = F.col("first") + F.row_number().over(Window.partitionBy(*keys, "class").orderBy(value)) - 1
    ordered = classed.join(F.broadcast(middle), [*keys, "class"]).withColumn("place", place)
    return ordered.where(F.col("place").isin(low, high)).groupBy(*keys).agg(F.avg(value).alias("median"))


def market_returns(prices: DataFrame, days: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """``code, first_idx, later``: what every stock returned from each run date on.

    ``later`` has a ``horizon, return_pct`` for each horizon after which the
    stock is priced above 0 again.  Later prices are looked up within a stock.
    """
    priced = prices.where("price > 0").join(days, "as_of").select("code", F.col("idx").alias("first_idx"), "price")
    by_stock = Window.partitionBy("code").orderBy("first_idx")
    ends = {f"after_{h}": F.max("price").over(by_stock.rangeBetween(h, h)) for h in horizons}
    returns = [
        F.struct(F.lit(h).alias("horizon"), ((F.col(end) / F.col("price") - 1) * 100).alias("return_pct"))
        for h, end in zip(horizons, ends)
    ]
    later = F.filter(F.array(*returns), lambda x: x["return_pct"].isNotNull())
    return priced.withColumns(ends).select("code", "first_idx", later.alias("later"))


def forward_returns(spells: DataFrame, dates: DataFrame, prices: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per strategy and horizon: how the entries of holding spells did after so
    many run dates, held or not, against the market's median over the same days.

    An entry counts when its stock is priced above 0 on both days.  Entries are
    kept in the session's checkpoint folder while their medians are looked up.
    The market's returns are computed once: entries are marked in them, and read
    from them with the median of their day.
    """
    days = bounded_broadcast(indexed_dates(dates))
    entries = spells.join(days, spells["entry_date"] == days["as_of"]).select("strategy", "code", F.col("idx").alias("first_idx"))
    # At most one for each run date.
    starts = bounded_broadcast(entries.select("first_idx").distinct())
    # Partitioned like the returns, which are many more and then stay in place.
    entered = entries.repartition("code").groupBy("code", "first_idx").agg(F.collect_list("strategy").alias("strategies"))
    over_market = (
        market_returns(prices, days, horizons)
        .join(starts, "first_idx")
        .join(entered, ["code", "first_idx"], "left")
        .select("strategies", "first_idx", F.inline("later"))
    )
    # One task holds a group: the stocks of the market on one day.
    same_days = Window.partitionBy("first_idx", "horizon")
    own = (
        over_market.withColumn("median", F.median("return_pct").over(same_days))
        .select(F.explode("strategies").alias("strategy"), "horizon", "return_pct", "median")
        .withColumn("excess_pct", F.col("return_pct") - F.col("median"))
        .checkpoint()
    )
    keys = ["strategy", "horizon"]
    counted = own.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"), (F.count_if(F.col("return_pct") > F.col("median")) / F.count(F.lit(1)) * 100).alias("beat_share_pct")
    )
    medians = [
        exact_medians(own, keys, value).withColumnRenamed("median", f"median_{value}") for value in ("return_pct", "excess_pct")
    ]
    return (
        counted.join(medians[0], keys)
        .join(medians[1], keys)
        .select(*keys, "entries", "median_return_pct", "median_excess_pct", "beat_share_pct")
    )


def total_returns(spells: DataFrame, dates: DataFrame, prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Return of each holding spell without and with the cash dividends that
    took effect after its entry and until its end; an open spell ends at the
    last run date.  Repeated dividend events count each time."""
    last = dates.agg(F.max("as_of").alias("last_date"))
    last_prices = prices.join(F.broadcast(last), F.col("as_of") == F.col("last_date")).select("code", F.col("price").alias("last_price"))
    still_open = F.col("exit_date").isNull()
    ended = (
        spells.join(last_prices, "code", "left")
        .join(F.broadcast(last))
        .withColumn("end_date", F.coalesce("exit_date", "last_date"))
        .withColumn("end_price", F.when(still_open, F.col("last_price")).otherwise(F.col("exit_price")))
    )
    # Days on which a stock pays are few, so its spells can meet all of them.
    paid = dividends.groupBy("code", "effective_date").agg(F.sum(F.col("cash_per_10") / 10).alias("cash"))
    key = ["strategy", "code", "entry_date"]
    held = (paid["effective_date"] > ended["entry_date"]) & (paid["effective_date"] <= ended["end_date"])
    received = (
        ended.join(paid, (ended["code"] == paid["code"]) & held)
        .groupBy("strategy", ended["code"], "entry_date")
        .agg(F.sum("cash").alias("dividends_per_share"))
    )
    cash = F.coalesce("dividends_per_share", F.lit(0.0))
    price_return = trade_pnl(F.col("entry_price"), F.col("end_price"))
    return ended.join(received, key, "left").select(
        *key[:2],
        "entry_date",
        "end_date",
        "entry_price",
        "end_price",
        cash.alias("dividends_per_share"),
        (price_return * 100).alias("price_return_pct"),
        (trade_pnl(F.col("entry_price"), F.col("end_price") + cash) * 100).alias("total_return_pct"),
    )
