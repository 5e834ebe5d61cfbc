"""Small typed inputs built row by row for hand-worked cases."""

from __future__ import annotations

import datetime as dt

D = dt.date

INCOME_SCHEMA = (
    "code string, name string, period_end date, revenue double, revenue_yoy double, net_profit double, "
    "profit_yoy double, roe double, ocf_per_share double, industry string, income_announced date"
)
BALANCE_SCHEMA = "code string, period_end date, debt_ratio double, balance_announced date"


def income(spark, rows):
    """``rows``: dicts with any income columns; the rest default."""
    base = dict(code="600000", name="a", period_end=None, revenue=100.0, revenue_yoy=10.0, net_profit=20.0,
                profit_yoy=10.0, roe=12.0, ocf_per_share=1.0, industry="银行", income_announced=None)
    cols = [c.split()[0] for c in INCOME_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], INCOME_SCHEMA)


def balance(spark, rows):
    base = dict(code="600000", period_end=None, debt_ratio=30.0, balance_announced=None)
    cols = [c.split()[0] for c in BALANCE_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], BALANCE_SCHEMA)


def dates(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "as_of date")


def annual_series(spark, years, revenue=None, profit=None, roe=None, revenue_yoy=None, ocf=None, code="600000"):
    """Annual reports of ``years`` (oldest first), announced in March after."""
    out = []
    for k, y in enumerate(years):
        r = dict(code=code, period_end=D(y, 12, 31), income_announced=D(y + 1, 3, 1))
        if revenue is not None:
            r["revenue"] = revenue[k]
        if profit is not None:
            r["net_profit"] = profit[k]
        if roe is not None:
            r["roe"] = roe[k]
        if revenue_yoy is not None:
            r["revenue_yoy"] = revenue_yoy[k]
        if ocf is not None:
            r["ocf_per_share"] = ocf[k]
        out.append(r)
    return income(spark, out)
