import pytest
from pyspark.sql import functions as F

from factorscreen.operators.portfolio import (
    holding_spells,
    new_trades,
    picks_by_portfolio,
    positions_after,
    rebalance,
    rebalance_diff,
    screen_turnover,
    trade_pnl,
)
from factorscreen.streaming.portfolio import extend_spells
from tests.builders import D

DAYS = [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5)]
# A is in, in, out, in at 10, 11, 12, 8; B is out, in, in, out at 19, 20, 18, 15.
A = ("600000", [True, True, False, True], [10.0, 11.0, 12.0, 8.0])
B = ("600001", [False, True, True, False], [19.0, 20.0, 18.0, 15.0])


def example(spark):
    picks, prices = [], []
    for code, flags, px in (A, B):
        for d, f, p in zip(DAYS, flags, px):
            prices.append((d, code, p))
            if f:
                picks.append((d, "dividend", code))
    picks = spark.createDataFrame(picks, "as_of date, strategy string, code string")
    prices = spark.createDataFrame(prices, "as_of date, code string, price double")
    dates = spark.createDataFrame([(d,) for d in DAYS], "as_of date")
    return picks, prices, dates


def test_spells(spark):
    picks, prices, dates = example(spark)
    got = sorted(tuple(r) for r in holding_spells(picks, dates, prices).collect())
    assert got == [
        ("dividend", "600000", D(2024, 1, 2), 10.0, D(2024, 1, 4), 12.0, pytest.approx(0.2)),
        ("dividend", "600000", D(2024, 1, 5), 8.0, None, None, None),
        ("dividend", "600001", D(2024, 1, 3), 20.0, D(2024, 1, 5), 15.0, pytest.approx(-0.25)),
    ]


def test_stepwise_rebalancing_equals_spells(spark):
    """Applying the days one by one (as the stream does) gives the spells of
    the whole history computed at once."""
    picks, prices, dates = example(spark)
    whole = sorted(tuple(r) for r in holding_spells(picks, dates, prices).collect())
    closed, open_spells, last = [], None, None
    for d in DAYS:
        day = spark.createDataFrame([(d,)], "as_of date")
        spells = extend_spells(picks.where(F.col("as_of") == d), day, prices, open_spells, last)
        closed += [tuple(r) for r in spells.where(F.col("exit_date").isNotNull()).collect()]
        open_spells = spark.createDataFrame(spells.where(F.col("exit_date").isNull()).collect(), spells.schema)
        last = d
    stepwise = sorted(closed + [tuple(r) for r in open_spells.collect()])
    assert stepwise == whole


def test_turnover(spark):
    picks, _, dates = example(spark)
    got = {(r.as_of, r.strategy): (r.held, r.added, r.removed) for r in screen_turnover(picks, dates).collect()}
    assert [got[(d, "dividend")] for d in DAYS] == [(1, 1, 0), (2, 1, 0), (1, 0, 1), (1, 1, 1)]
    assert all(got[(d, "growth")] == (0, 0, 0) for d in DAYS)


def test_pnl_rules(spark):
    df = spark.createDataFrame(
        [(0.0, 12.0), (10.0, None), (None, 5.0), (10.0, 12.0), (None, None), (0.0, None)], "e double, x double"
    )
    got = [r[0] for r in df.select(trade_pnl(F.col("e"), F.col("x"))).collect()]
    assert got[0] == 0.0 and got[1] is None and got[2] == 0.0 and got[3] == pytest.approx(0.2)
    assert got[4:] == [0.0, 0.0]


def test_rebalance_law(spark):
    """New positions equal old minus removed plus added; kept entries keep
    their (possibly unknown) entry date."""
    prior = spark.createDataFrame(
        [(1, "dividend", "600000", "a", None, 5.0), (1, "dividend", "600001", "b", D(2024, 1, 2), 7.0)],
        "portfolio_id bigint, strategy string, code string, name string, entry_date date, entry_price double",
    )
    picks = spark.createDataFrame([(1, "dividend", "600000", "a"), (1, "dividend", "600002", "c")],
                                  "portfolio_id bigint, strategy string, code string, name string")
    prices = spark.createDataFrame([("600000", 6.0), ("600001", 14.0)], "code string, price double")
    day = D(2024, 1, 9)
    r = rebalance(prior, picks, prices, day)
    pos = {x.code: (x.entry_date, x.entry_price) for x in positions_after(r).collect()}
    assert pos == {"600000": (None, 5.0), "600002": (day, None)}
    diff = {(x.action, x.code): (x.entry_price, x.exit_price, x.pnl) for x in rebalance_diff(r, day).collect()}
    assert diff[("removed", "600001")] == (7.0, 14.0, pytest.approx(1.0))
    assert diff[("added", "600002")] == (None, None, None)
    trades = new_trades(r, day).collect()
    assert [(t.code, t.exit_date) for t in trades] == [("600001", day)]


def test_a_stock_held_under_two_names_is_one_position(spark):
    held = "portfolio_id long, strategy string, code string, name string, entry_date date, entry_price double"
    prior = spark.createDataFrame(
        [(1, "growth", "600000", "new", D(2024, 1, 3), 11.0), (1, "growth", "600000", "old", D(2024, 1, 2), 10.0)], held
    )
    picks = prior.select("portfolio_id", "strategy", "code", F.lit("new").alias("name")).distinct()
    prices = spark.createDataFrame([("600000", 12.0)], "code string, price double")
    kept = positions_after(rebalance(prior, picks, prices, D(2024, 1, 4))).collect()
    assert [(r.name, r.entry_date, r.entry_price) for r in kept] == [("new", D(2024, 1, 2), 10.0)]
    (sold,) = new_trades(rebalance(prior, picks.limit(0), prices, D(2024, 1, 4)), D(2024, 1, 4)).collect()
    assert sold.entry_price == 10.0 and sold.exit_price == 12.0


def test_every_portfolio_gets_all_picks(spark):
    portfolios = spark.range(300).withColumnRenamed("id", "portfolio_id")
    picks = spark.createDataFrame(
        [("growth", "600000", "a"), ("growth", "600001", "b"), ("dividend", "600000", "a")], "strategy string, code string, name string"
    )
    got = picks_by_portfolio(portfolios, picks)
    assert got.count() == got.distinct().count() == 900
    assert got.columns == ["strategy", "portfolio_id", "code", "name"]
