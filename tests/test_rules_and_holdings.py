import pytest
from pyspark.sql import functions as F

from factorscreen.config import DEFAULT_CONFIG
from factorscreen.operators.screens import dividend_candidates, dividend_screen, growth_screen, valuation_filter
from factorscreen.sources.quotes import valuation_metrics
from tests.builders import D

FACTOR_SCHEMA = (
    "as_of date, code string, name string, price double, pe double, pb double, market_cap_100m double, "
    "valuation double, ttm_yield double, period_end date, revenue double, net_profit double, industry string, "
    "debt_ratio double, cagr_end date, cagr_start date, revenue_cagr double, profit_cagr double, "
    "avg_net_margin double, avg_roe double, cash_flow_growth double, revenue_streak boolean, "
    "profit_streak boolean, dual_streak boolean"
)

PASSING = dict(
    as_of=D(2024, 6, 28), code="600000", name="a", price=10.0, pe=8.0, pb=2.0, market_cap_100m=150.0,
    valuation=4.0, ttm_yield=4.0, period_end=D(2024, 3, 31), revenue=1.0, net_profit=1.0, industry="半导体",
    debt_ratio=30.0, cagr_end=D(2023, 12, 31), cagr_start=D(2020, 12, 31), revenue_cagr=25.0,
    profit_cagr=25.0, avg_net_margin=15.0, avg_roe=15.0, cash_flow_growth=5.0, revenue_streak=True,
    profit_streak=True, dual_streak=True,
)


def factor_rows(spark, *changes):
    cols = [c.split()[0] for c in FACTOR_SCHEMA.split(", ")]
    data = []
    for k, ch in enumerate(changes):
        row = {**PASSING, "code": f"60000{k}", **ch}
        data.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(data, FACTOR_SCHEMA)


def test_valuation_formula_examples(spark):
    q = spark.createDataFrame([(12.0, 2.0), (20.0, 2.0), (8.0, 0.5), (8.0, 0.0)], "pe double, pb double")
    q = q.withColumn("market_cap", F.lit(1e10))
    got = [r.valuation for r in valuation_metrics(q).collect()]
    assert got == [6.0, 10.0, -8.0, None]
    kept = valuation_filter(valuation_metrics(q), 10.0).collect()
    assert [r.valuation for r in kept] == [6.0, -8.0]


def test_screens_are_strict_and_null_fails(spark):
    df = factor_rows(
        spark,
        {},
        {"ttm_yield": 3.0},
        {"debt_ratio": None},
        {"cash_flow_growth": -5.0},
        {"pe": -5.0},
        {"industry": "其他电子II"},
    )
    assert {r.code for r in dividend_screen(df, DEFAULT_CONFIG).collect()} == {"600000", "600004", "600005"}
    assert {r.code for r in dividend_candidates(df, DEFAULT_CONFIG).collect()} == {
        "600000", "600001", "600004", "600005"
    }
    assert {r.code for r in growth_screen(df, DEFAULT_CONFIG).collect()} == {"600000", "600001", "600003", "600004"}


def test_continuous_growth_switch_never_changes_screens(spark):
    df = factor_rows(spark, {}, {"dual_streak": False, "profit_streak": False}, {"revenue_streak": None})
    on = DEFAULT_CONFIG.with_(require_continuous_growth=True)
    for screen in (dividend_screen, growth_screen, dividend_candidates):
        assert sorted(screen(df, DEFAULT_CONFIG).collect()) == sorted(screen(df, on).collect())


def master(spark):
    return spark.createDataFrame(
        [("600000", "浦发银行"), ("600001", "twin"), ("600002", "twin"), ("000001", "平安银行"), ("000001", "平安")],
        "code string, name string",
    )
