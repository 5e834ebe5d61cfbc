import pytest
from pyspark.sql import functions as F

from factorscreen.operators.factors import dividend_states, three_year_factors, ttm_dividend_sums, ttm_dividend_yield
from factorscreen.operators.fundamentals import annual_history
from tests.builders import D, annual_series, dates

AS_OF = D(2024, 6, 3)


def factors(spark, inc):
    return three_year_factors(annual_history(inc, dates(spark, AS_OF)))


def test_cagr_and_margin(spark):
    inc = annual_series(spark, [2020, 2021, 2022, 2023], revenue=[100.0, 125.0, 160.0, 200.0],
                        profit=[10.0, 15.0, 24.0, 30.0])
    r = factors(spark, inc).first()
    assert r.revenue_cagr == pytest.approx(25.9921, abs=1e-4)
    assert r.profit_cagr == pytest.approx(44.2250, abs=1e-4)
    assert r.avg_net_margin == pytest.approx(14.0)
    assert (r.cagr_end, r.cagr_start) == (D(2023, 12, 31), D(2020, 12, 31))


def test_no_start_year_no_row(spark):
    inc = annual_series(spark, [2021, 2022, 2023], revenue=[125.0, 160.0, 200.0])
    assert factors(spark, inc).count() == 0


def test_gap_keeps_cagr_but_voids_window(spark):
    inc = annual_series(spark, [2020, 2022, 2023], revenue=[100.0, 160.0, 200.0], profit=[10.0, 24.0, 30.0])
    r = factors(spark, inc).first()
    assert r.revenue_cagr == pytest.approx(25.9921, abs=1e-4)
    assert r.avg_net_margin is None and r.avg_roe is None and r.cash_flow_growth is None
    assert (r.revenue_streak, r.profit_streak, r.dual_streak) == (False, False, False)


def test_roe_and_streaks_need_every_value(spark):
    inc = annual_series(spark, [2020, 2021, 2022, 2023], roe=[10.0, 12.0, None, 18.0],
                        revenue_yoy=[5.0, 5.0, 0.0, 5.0])
    r = factors(spark, inc).first()
    assert r.avg_roe is None
    assert r.revenue_streak is False and r.profit_streak is True


@pytest.mark.parametrize(
    "ocf, expected",
    [([-1.0, 1.0, 1.5], 125.0), ([0.0, 1.0, 1.5], 50.0), ([0.0, 0.0, 1.0], None), ([1.0, None, 2.0], None)],
)
def test_cash_flow_growth(spark, ocf, expected):
    inc = annual_series(spark, [2020, 2021, 2022, 2023], ocf=[9.0, *ocf])
    got = factors(spark, inc).first().cash_flow_growth
    assert got == (pytest.approx(expected) if expected is not None else None)


def test_ttm_yield_window_ends(spark):
    events = spark.createDataFrame(
        [
            ("600000", D(2023, 7, 1), 9.0),
            ("600000", D(2023, 7, 2), 3.0),
            ("600000", D(2024, 1, 10), 2.0),
            ("600000", D(2024, 6, 30), 3.0),
            ("600000", D(2024, 7, 1), 9.0),
        ],
        "code string, effective_date date, cash_per_10 double",
    )
    quotes = spark.createDataFrame(
        [(D(2024, 6, 30), "600000", 20.0), (D(2024, 6, 30), "600001", 20.0), (D(2024, 6, 30), "600002", None)],
        "as_of date, code string, price double",
    )
    got = {r.code: r.ttm_yield for r in ttm_dividend_yield(quotes, events, dates(spark, D(2024, 6, 30))).collect()}
    assert got["600000"] == pytest.approx(4.0)
    assert got["600001"] is None and got["600002"] is None


def test_ttm_yield_many_dates_match_single_dates(spark):
    events = spark.createDataFrame(
        [("600000", D(2022, 12, 30), 5.0), ("600000", D(2023, 12, 29), 7.0), ("600000", D(2023, 1, 3), 1.0)],
        "code string, effective_date date, cash_per_10 double",
    )
    days = [D(2023, 1, 2), D(2023, 12, 29), D(2023, 12, 30), D(2024, 1, 2), D(2024, 1, 3)]
    quotes = spark.createDataFrame([(d, "600000", 10.0) for d in days], "as_of date, code string, price double")
    many = {r.as_of: r.ttm_yield for r in ttm_dividend_yield(quotes, events, dates(spark, *days)).collect()}
    for d in days:
        one = ttm_dividend_yield(quotes, events, dates(spark, d)).where(F.col("as_of") == d).first().ttm_yield
        assert many[d] == one
    assert many[D(2023, 12, 29)] == pytest.approx((5.0 + 7.0 + 1.0) / 10 / 10 * 100)
    assert many[D(2024, 1, 3)] == pytest.approx(7.0 / 10 / 10 * 100)


def test_dividend_states_hold_the_sums_of_every_date(spark):
    events = spark.createDataFrame(
        [("1", D(2023, 3, 1), 2.0), ("1", D(2023, 3, 1), 1.0), ("1", D(2023, 9, 1), 4.0), ("2", D(2023, 3, 5), None), ("1", D(2024, 3, 1), 8.0)],
        "code string, effective_date date, cash_per_10 double",
    )
    days = spark.sql("select explode(sequence(date'2023-02-20', date'2025-03-10')) as as_of")
    states = dividend_states(events).where("ttm_cash_per_10 is not null")
    found = states.join(days, (F.col("as_of") >= F.col("t")) & (F.col("as_of") < F.col("until")))
    expected = ttm_dividend_sums(events, days).where("ttm_cash_per_10 is not null")
    rows = lambda df: sorted(map(tuple, df.select("as_of", "code", "ttm_cash_per_10").collect()))
    assert len(rows(found)) > 700 and rows(found) == rows(expected)
