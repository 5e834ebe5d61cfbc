"""Backtests, alerts and account documents on hand-worked cases."""

import datetime as dt
import os
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from factorscreen.config import DAILY_RUN
from factorscreen.operators import portfolio as pf
from factorscreen.operators import returns, sensitivity
from factorscreen.operators.rules import dividend_pick, growth_pick
from factorscreen.sources.quotes import refetch_list, split_payloads
from factorscreen.sources.store import checkpoint_dir
from tests.conftest import rows

DAYS = [dt.date(2024, 1, d) for d in range(1, 13)]
GOOD = dict(valuation=5.0, ttm_yield=4.0, market_cap_100m=150.0, avg_net_margin=20.0, profit_cagr=25.0, revenue_cagr=25.0,
            avg_roe=15.0, debt_ratio=30.0, pe=8.0, cash_flow_growth=1.0, industry="半导体", revenue_streak=True,
            profit_streak=True, dual_streak=True)


def factors(spark, changes):
    """Factor rows of made-up stocks: ``GOOD`` with ``changes[code][day]``."""
    types = {str: "string", bool: "boolean", float: "double"}
    schema = ", ".join(["as_of date", "code string", *[f"{k} {types[type(v)]}" for k, v in GOOD.items()]])
    made = [(d, code, *{**GOOD, **by_day.get(i, {})}.values()) for code, by_day in changes.items() for i, d in enumerate(DAYS)]
    return spark.createDataFrame(made, schema)


def test_every_setting_equals_its_own_backtest(spark):
    rng = random.Random(1)
    odd = lambda: {rng.choice(["valuation", "ttm_yield", "market_cap_100m", "debt_ratio", "avg_roe", "profit_cagr"]): rng.choice([3.5, 6.0, 11.0, 45.0, 60.0, 120.0, None])}
    table = factors(spark, {str(code): {i: odd() for i in range(len(DAYS)) if rng.random() < 0.6} for code in range(12)}).cache()
    dates = spark.createDataFrame([(d,) for d in DAYS], "as_of date")
    prices = table.select("as_of", "code", (F.abs(F.xxhash64("as_of", "code")) % 50).cast("double").alias("price")).cache()
    found = {(r["strategy"], r["parameter"], r["value"]): r for r in sensitivity.threshold_sensitivity(table, dates, prices, DAILY_RUN).collect()}
    assert len(found) == 60 and sum(r["trades"] for r in found.values()) > 60
    for setting in random.Random(2).sample(sensitivity.threshold_settings(DAILY_RUN), 8):
        cfg = DAILY_RUN.with_(**{setting.parameter: setting.value})
        pick = (dividend_pick if setting.strategy == "dividend" else growth_pick)(cfg)
        picks = table.where(pick).select("as_of", "code", F.lit("x").alias("strategy"))
        pnl = [r["pnl"] for r in pf.holding_spells(picks, dates, prices).where("pnl is not null").collect()]
        row = found[setting.strategy, setting.parameter, setting.value]
        assert (row["picks"], row["trades"]) == (picks.count(), len(pnl))
        assert row["total_return_pct"] == (pytest.approx(sum(pnl) * 100) if pnl else None)


def test_exact_medians(spark):
    rng = random.Random(3)
    groups = {k: [rng.choice([rng.gauss(0, 1), 0.05, -7.0]) for _ in range(k)] for k in (1, 2, 3, 10, 101, 400)}
    table = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, v double")
    assert rows(returns.exact_medians(table, ["k"], "v")) == [(k, pytest.approx(median(v))) for k, v in groups.items()]
    assert returns.exact_medians(table.limit(0), ["k"], "v").count() == 0


def test_entries_against_the_market(spark):
    checkpoint_dir(spark)
    dates = spark.createDataFrame([(d,) for d in DAYS], "as_of date")
    # After two days a doubles, b gains half, c falls by a tenth and d has no price.
    later = {"a": 20.0, "b": 15.0, "c": 9.0, "d": None}
    prices = spark.createDataFrame([(DAYS[i], c, p) for c, end in later.items() for i, p in ((1, 10.0), (3, end))], "as_of date, code string, price double")
    spells = spark.createDataFrame([("s", c, DAYS[1]) for c in "acd"], "strategy string, code string, entry_date date")
    (found,) = returns.forward_returns(spells, dates, prices, (2, 5)).collect()
    assert tuple(found) == ("s", 2, 2, pytest.approx(45.0), pytest.approx(-5.0), 50.0)


def test_market_returns_are_computed_once(spark):
    """Both strategies pick a, one of them twice; b has a repeated quote and one stock has no code."""
    checkpoint_dir(spark)
    dates = spark.createDataFrame([(d,) for d in DAYS], "as_of date")
    ends = [("a", 20.0), ("b", 15.0), ("c", 9.0), (None, 30.0)]
    quoted = [(DAYS[1], c, 10.0) for c, _ in ends] + [(DAYS[3], c, p) for c, p in ends] + [(DAYS[1], "b", 10.0)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    prices = spark.createDataFrame(spark.sparkContext.parallelize(quoted).map(counted), "as_of date, code string, price double")
    picked = [("s", "a"), ("s", "a"), ("s", "c"), ("s", None), ("t", "a"), (None, "a")]
    spells = spark.createDataFrame([(s, c, DAYS[1]) for s, c in picked], "strategy string, code string, entry_date date")
    found = returns.forward_returns(spells, dates, prices, (2, 5))
    near = pytest.approx
    assert rows(found) == [("s", 2, 3, near(100.0), near(50.0), near(200 / 3)), ("t", 2, 1, near(100.0), near(50.0), 100.0)]
    assert read.value == len(quoted)
    assert returns.forward_returns(spells.limit(0), dates, prices, (2, 5)).count() == 0


def test_dividends_count_between_entry_and_end(spark):
    dates = spark.createDataFrame([(d,) for d in DAYS], "as_of date")
    prices = spark.createDataFrame([(DAYS[-1], "b", 12.0)], "as_of date, code string, price double")
    schema = "strategy string, code string, entry_date date, entry_price double, exit_date date, exit_price double, pnl double"
    spells = spark.createDataFrame([("s", "a", DAYS[0], 10.0, DAYS[5], 11.0, 0.1), ("s", "b", DAYS[3], 10.0, None, None, None), ("s", "c", DAYS[3], None, None, None, None)], schema)
    paid = [("a", DAYS[0], 9.0), ("a", DAYS[5], 2.5), ("a", DAYS[5], 2.5), ("a", DAYS[6], 9.0), ("b", DAYS[-1], 10.0)]
    found = returns.total_returns(spells, dates, prices, spark.createDataFrame(paid, "code string, effective_date date, cash_per_10 double"))
    got = rows(found, "code", "end_date", "dividends_per_share", "price_return_pct", "total_return_pct")
    near = pytest.approx
    assert got == [("a", DAYS[5], 0.5, near(10.0), near(15.0)), ("b", DAYS[-1], 1.0, near(20.0), near(30.0)), ("c", DAYS[-1], 0.0, 0.0, 0.0)]


def test_stocks_to_fetch_again(spark):
    day, other = dt.date(2025, 1, 2), '{"data":{"diff":[{"f12":"600001"},{"f12":2,"f2":"-"}]}}'
    answers = [
        (1, day, "1.600000,1.600001", None), (2, day, "1.600000,0.2,nothing", other), (2, day, "1.600000,0.2,nothing", other),
        (3, day, "0.3, 0.3", '{"data":null}'), (4, day, "0.4", other + "}"), (5, dt.date(2025, 1, 3), None, other),
    ]
    responses, unreadable = split_payloads(spark.createDataFrame(answers, "response_id long, as_of date, secids string, body string"))
    assert rows(refetch_list(responses)) == [(day, "000003", 1, 1), (day, "000004", 1, 1), (day, "600000", 2, 1)]
    assert rows(unreadable, "response_id") == [(4,)]
