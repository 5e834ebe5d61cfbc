import datetime as dt

from pyspark.sql import functions as F

from factorscreen.operators.fundamentals import (
    annual_history,
    financials_as_of,
    financials_fixed_period,
    statement_pairs,
)
from tests.builders import D, balance, dates, income


def test_as_of_skips_a_pair_not_fully_announced(spark):
    inc = income(spark, [
        dict(period_end=D(2024, 3, 31), income_announced=D(2024, 4, 20), revenue=5.0),
        dict(period_end=D(2023, 12, 31), income_announced=D(2024, 3, 30), revenue=9.0),
    ])
    bal = balance(spark, [
        dict(period_end=D(2024, 3, 31), balance_announced=D(2024, 4, 28)),
        dict(period_end=D(2023, 12, 31), balance_announced=D(2024, 3, 30)),
    ])
    got = financials_as_of(inc, bal, dates(spark, D(2024, 4, 25))).collect()
    assert [(r.period_end, r.revenue, r.mode) for r in got] == [
        (D(2023, 12, 31), 9.0, "latest_disclosed_as_of_quote_date")
    ]
    pinned = financials_fixed_period(inc, bal, dates(spark, D(2024, 4, 25)), D(2024, 3, 31))
    assert pinned.count() == 0
    later = financials_as_of(inc, bal, dates(spark, D(2024, 4, 28))).first()
    assert later.period_end == D(2024, 3, 31)


def test_restatement_visible_only_after_its_announcement(spark):
    inc = income(spark, [
        dict(period_end=D(2023, 12, 31), income_announced=D(2024, 3, 1), revenue=10.0),
        dict(period_end=D(2023, 12, 31), income_announced=D(2024, 5, 1), revenue=11.0),
    ])
    bal = balance(spark, [dict(period_end=D(2023, 12, 31), balance_announced=D(2024, 3, 1))])
    got = {r.as_of: r.revenue for r in financials_as_of(inc, bal, dates(spark, D(2024, 4, 1), D(2024, 6, 1))).collect()}
    assert got == {D(2024, 4, 1): 10.0, D(2024, 6, 1): 11.0}
    pairs = statement_pairs(inc, bal, dates(spark, D(2024, 6, 1)))
    assert pairs.count() == 2


def test_reports_announced_later_change_nothing(spark):
    """No look-ahead: adding rows announced after the run date leaves the
    chosen pair of that date unchanged."""
    base_inc = [dict(period_end=D(2023, 9, 30), income_announced=D(2023, 10, 20), revenue=3.0)]
    base_bal = [dict(period_end=D(2023, 9, 30), balance_announced=D(2023, 10, 20))]
    future_inc = base_inc + [dict(period_end=D(2023, 12, 31), income_announced=D(2024, 3, 1), revenue=4.0),
                             dict(period_end=D(2023, 9, 30), income_announced=D(2024, 2, 1), revenue=99.0)]
    future_bal = base_bal + [dict(period_end=D(2023, 12, 31), balance_announced=D(2024, 3, 1))]
    day = dates(spark, D(2024, 1, 15))
    a = financials_as_of(income(spark, base_inc), balance(spark, base_bal), day).collect()
    b = financials_as_of(income(spark, future_inc), balance(spark, future_bal), day).collect()
    assert a == b


def test_annual_history_offsets_per_stock(spark):
    inc = income(spark, [
        dict(code="600000", period_end=D(2022, 12, 31), income_announced=D(2023, 3, 1)),
        dict(code="600000", period_end=D(2023, 12, 31), income_announced=D(2024, 3, 1)),
        dict(code="600001", period_end=D(2022, 12, 31), income_announced=D(2023, 3, 1)),
        dict(code="600001", period_end=D(2023, 9, 30), income_announced=D(2023, 10, 1)),
    ])
    got = sorted((r.code, r.year, r.offset) for r in annual_history(inc, dates(spark, D(2024, 6, 3))).collect())
    assert got == [("600000", 2022, 1), ("600000", 2023, 0), ("600001", 2022, 0)]


def test_annual_history_keeps_latest_version(spark):
    inc = income(spark, [
        dict(period_end=D(2023, 12, 31), income_announced=D(2024, 3, 1), revenue=1.0),
        dict(period_end=D(2023, 12, 31), income_announced=D(2024, 4, 1), revenue=2.0),
        dict(period_end=D(2023, 12, 31), income_announced=D(2024, 4, 1), revenue=3.0),
    ])
    got = annual_history(inc, dates(spark, D(2024, 5, 6))).select("revenue").collect()
    assert [r[0] for r in got] == [3.0]
    assert annual_history(inc, dates(spark, D(2024, 3, 15))).select(F.col("revenue")).first()[0] == 1.0


def test_pinned_period_lasts_until_its_next_version(spark):
    """A version stays valid over year ends, and no run date gives no rows."""
    period = D(2021, 9, 30)
    inc = income(spark, [
        dict(period_end=period, income_announced=D(2021, 10, 20), revenue=1.0),
        dict(period_end=period, income_announced=D(2023, 12, 31), revenue=2.0),
    ])
    bal = balance(spark, [dict(period_end=period, balance_announced=D(2021, 10, 25))])
    days = [D(2021, 10, 24), D(2021, 10, 25), D(2022, 12, 31), D(2023, 12, 30), D(2023, 12, 31), D(2025, 6, 2)]
    got = {r.as_of: r.revenue for r in financials_fixed_period(inc, bal, dates(spark, *days), period).collect()}
    assert got == dict(zip(days[1:], [1.0, 1.0, 1.0, 2.0, 2.0]))
    assert financials_fixed_period(inc, bal, dates(spark, D(2024, 1, 2)).limit(0), period).count() == 0
