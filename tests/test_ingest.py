"""Cleaning of the master and merging of partial report deliveries."""

import os
import tempfile

from factorscreen.plans.ingest import report_store_merge
from factorscreen.sources.securities import security_master
from tests.conftest import rows


def test_blank_codes_are_dropped(spark):
    raw = spark.createDataFrame([(" \t", "a"), ("", "b"), (None, "c"), ("0", "d"), ("600000", "\u3000"), (" 1", "e")], "code string, name string")
    assert rows(security_master(raw), "code", "name") == [("000000", "d"), ("000001", "e")]


def deliver(spark, income, balance):
    """A new folder with these report versions; all figures are made up."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    figures = "revenue double, revenue_yoy double, net_profit double, profit_yoy double, roe double, ocf_per_share double"
    income = [(code, "a", period, revenue, 1.0, 2.0, 1.0, 1.0, 1.0, "x", day) for code, period, revenue, day in income]
    balance = [(code, "a", period, debt, day) for code, period, debt, day in balance]
    for name, made, schema in (
        ("income_reports", income, f"code string, name string, period_end string, {figures}, industry string, announced string"),
        ("balance_reports", balance, "code string, name string, period_end string, debt_ratio double, announced string"),
    ):
        table = spark.createDataFrame(made, schema)
        table.withColumn("period_end", table.period_end.cast("date")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_partial_deliveries_give_the_store_of_a_full_one(spark, store):
    first = [("1", "2023-12-31", 10.0, "2024-03-01"), ("2", "2023-12-31", 5.0, "2024-03-02"), ("1", "2022-12-31", 9.0, None)]
    debts = [("1", "2023-12-31", 40.0, "2024-03-01"), ("badcode", "2023-12-31", 1.0, None)]
    restated, late = [("1", "2023-12-31", 11.0, "2024-06-01")], [("2", "2023-12-31", 30.0, "2024-07-01")]
    for income, balance in ((first, debts), (restated, []), ([], late), ([], late)):
        merged = report_store_merge(spark, deliver(spark, income, balance), store=store)
    whole = report_store_merge(spark, deliver(spark, first + restated, debts + late), store=type(store)(spark, f"{store.root}-whole"))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, merged.collect())) == sorted(map(key, whole.collect())) and merged.count() == 4
    corrected = report_store_merge(spark, deliver(spark, [("1", "2023-12-31", 12.0, "2024-06-01")], []), store=store)
    assert sorted(r["revenue"] for r in corrected.where("code = '000001'").collect()) == [9.0, 10.0, 12.0]
