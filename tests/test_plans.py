"""Plan shape (no Python evaluation, filters reach the scans, pruned columns
are not read) and what whole runs record."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from factorscreen.config import DAILY_RUN
from factorscreen.operators.portfolio import indexed_dates
from factorscreen.operators.returns import market_returns
from factorscreen.operators.screens import screen_results
from factorscreen.operators.sensitivity import setting_picks, threshold_settings
from factorscreen.plans.daily import run_export, screen_history_backfill
from factorscreen.plans.inputs import market
from factorscreen.sources.deliveries import SCREEN_TABLES
from factorscreen.sources.tables import read_raw


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_screen_plan_is_jvm_only_and_pushed_down(spark, data_root):
    day = dt.date(2024, 12, 31)
    m = market(spark, os.path.join(data_root, "sf0.001"), day, day, DAILY_RUN)
    text = plan_text(screen_results(m.factors(DAILY_RUN), DAILY_RUN))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "GreaterThanOrEqual(as_of,2024-12-31), LessThanOrEqual(as_of,2024-12-31)" in text
    assert "GreaterThanOrEqual(period_end,2015-12-31)" in text
    assert "ReadSchema: struct<code:string,period_end:date,debt_ratio:double,announced:string>" in text


def test_rows_of_the_factor_table_stay_with_their_stock(spark, data_root):
    """Quotes are shuffled once, by stock; financials and dividends come to them."""
    m = market(spark, os.path.join(data_root, "sf0.001"), config=DAILY_RUN)
    text = plan_text(m.factors(DAILY_RUN))
    assert "hashpartitioning(code" in text
    assert not re.search(r"hashpartitioning\(as_of#\d+, code#", text)


def test_later_prices_are_found_within_a_stock(spark, data_root):
    m = market(spark, os.path.join(data_root, "sf0.001"), config=DAILY_RUN)
    later = market_returns(m.quotes, F.broadcast(indexed_dates(m.dates())))
    assert plan_text(later).count("hashpartitioning(code") == 1


def test_settings_are_compared_only_where_the_other_rules_pass(spark, data_root):
    m = market(spark, os.path.join(data_root, "sf0.001"), config=DAILY_RUN)
    text = plan_text(setting_picks(m.factors(DAILY_RUN), DAILY_RUN, threshold_settings(DAILY_RUN)))
    masks = re.findall(r"mask, CASE WHEN \(*(\w+)", text)
    assert masks and not {"valuation", "market_cap_100m"} & set(masks)


def test_export_prices_its_spells_once(spark, store, data_root, monkeypatch):
    plans, save = {}, store.save
    monkeypatch.setattr(store, "save", lambda df, table, **kw: (plans.update({table: plan_text(df)}), save(df, table, **kw))[1])
    run_export(spark, os.path.join(data_root, "sf0.001"), store=store)
    assert "quote_snapshots" in plans["export_results"]
    assert "quote_snapshots" not in plans["export_positions"] + plans["export_ledger"]


def test_backfill_redoes_the_dates_that_a_delivery_touches(spark, store, data_root, tmp_path):
    source, start, end = os.path.join(data_root, "odd"), dt.date(2024, 12, 2), dt.date(2024, 12, 31)
    for name in SCREEN_TABLES:
        raw = read_raw(spark, source, name)
        if name == "quote_snapshots":
            raw = raw.where(F.col("as_of").between(F.lit(start), F.lit(end)))
        raw.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    run = lambda: sorted(map(tuple, screen_history_backfill(spark, str(tmp_path), start, end, store=store).collect()))
    table = f"history_results_{start:%Y%m%d}_{end:%Y%m%d}"
    commits = lambda: next(
        store.committed_runs(name, "as_of date").groupBy("run_id").agg(F.collect_set("as_of")).collect()
        for name in os.listdir(f"{store.root}/_commits") if name.startswith(table) and not name.endswith("_inputs")
    )
    first = run()
    assert first and run() == first and len(commits()) == 1
    # A late fetch says that a picked stock was worth next to nothing that day.
    day, code = first[-1][0], first[-1][3]
    quotes = read_raw(spark, str(tmp_path), "quote_snapshots")
    late = quotes.where((F.col("as_of") == F.lit(day)) & (F.lpad(F.trim("code"), 6, "0") == code)).limit(1)
    late = late.withColumn("fetched_at", F.lit(dt.datetime(2025, 3, 1))).withColumn("market_cap", F.lit("1"))
    late.write.mode("append").parquet(f"{tmp_path}/quote_snapshots.parquet")
    second = run()
    assert not [r for r in second if r[0] == day and r[3] == code]
    assert [r for r in second if r[0] != day] == [r for r in first if r[0] != day]
    assert sorted(len(days) for _, days in commits())[0] == 1 and len(commits()) == 2
    # Without dividends no stock passes the dividend screen on any date.
    read_raw(spark, source, "dividend_events").limit(0).write.mode("overwrite").parquet(f"{tmp_path}/dividend_events.parquet")
    assert not [r for r in run() if r[1] == "dividend"] and len(commits()) == 3
