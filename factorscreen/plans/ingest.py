"""Ingestion jobs: clean and type the landed feeds, set bad rows aside and
maintain the stored dimension and report tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorscreen.config import HISTORY_END
from factorscreen.sources import calendar as cal
from factorscreen.sources import quotes as qt
from factorscreen.sources import reports as rp
from factorscreen.sources.dividends import dividend_effective as dividends_usable
from factorscreen.sources.securities import exchange_ids as master_exchange_ids
from factorscreen.sources.securities import security_master as clean_master
from factorscreen.sources.store import TableStore
from factorscreen.sources.tables import read_raw


def security_master(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean security master, written as the master table."""
    store = store or TableStore.for_source(spark, data_dir)
    store.save(clean_master(read_raw(spark, data_dir, "securities")), "security_master")
    return store.read("security_master")


def exchange_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange-qualified identifier of every cleaned master code."""
    return master_exchange_ids(clean_master(read_raw(spark, data_dir, "securities")))


def master_upsert(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the cleaned master into the maintained dimension table by
    ``(code, name)``: new pairs are inserted, existing ones updated.  A rerun
    on the same input changes nothing."""
    store = store or TableStore.for_source(spark, data_dir)
    incoming = clean_master(read_raw(spark, data_dir, "securities"))
    table = "security_dimension"
    if store.exists(table):
        current = store.read(table).select("code", "name", F.col("exchange_id").alias("old_exchange_id"))
        merged = current.join(incoming, ["code", "name"], "full_outer").select(
            "code", "name", F.coalesce("exchange_id", "old_exchange_id").alias("exchange_id")
        )
    else:
        merged = incoming
    store.save(merged, table)
    return store.read(table)


def quote_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, rescaled quote rows, one per raw feed row."""
    return qt.normalize_quotes(read_raw(spark, data_dir, "quote_snapshots"))


def quote_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quoted stock of every landed response of the quote feed."""
    return qt.flatten_quote_payloads(read_raw(spark, data_dir, "quote_payloads"))


def quote_refetch_list(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stocks to fetch again: requested on a day but returned by no response.
    Responses that are not valid JSON go to a quarantine table."""
    store = store or TableStore.for_source(spark, data_dir)
    responses, unreadable = qt.split_payloads(read_raw(spark, data_dir, "quote_payloads"))
    store.save(unreadable, "quote_payload_quarantine")
    return qt.refetch_list(responses)


def quote_daily(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """One clean quote per trading day and stock (latest fetch wins),
    written partitioned by ``as_of``; rejected rows go to a quarantine
    table with their reason."""
    store = store or TableStore.for_source(spark, data_dir)
    raw = read_raw(spark, data_dir, "quote_snapshots")
    if start is not None and end is not None:
        raw = raw.where(F.col("as_of").between(F.lit(start), F.lit(end)))
    calendar = cal.trading_calendar(spark, data_dir)
    kept, rejected = qt.daily_quotes(raw, calendar)
    store.save(rejected, "quote_quarantine")
    store.save(kept, "quote_daily", partition_by=("as_of",))
    return store.read("quote_daily").select(*qt.QUOTE_COLUMNS)


def income_typed(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed income rows, every version kept, written by ``period_end``."""
    store = store or TableStore.for_source(spark, data_dir)
    store.save(rp.income_typed(read_raw(spark, data_dir, "income_reports")), "income_typed", partition_by=("period_end",))
    return store.read("income_typed").select(
        "code", "name", "period_end", *rp.INCOME_FIGURES, "industry", "income_announced"
    )


def balance_typed(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed balance rows, every version kept, written by ``period_end``."""
    store = store or TableStore.for_source(spark, data_dir)
    store.save(rp.balance_typed(read_raw(spark, data_dir, "balance_reports")), "balance_typed", partition_by=("period_end",))
    return store.read("balance_typed").select("code", "period_end", "debt_ratio", "balance_announced")


def report_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and balance rows as one long table tagged by kind."""
    return rp.report_panel(
        rp.income_typed(read_raw(spark, data_dir, "income_reports")),
        rp.balance_typed(read_raw(spark, data_dir, "balance_reports")),
    )


REPORT_STORE_KEY = ("code", "period_end", "income_announced", "balance_announced")


def _merge_versions(store: TableStore, table: str, incoming: DataFrame) -> DataFrame:
    """Merge statement versions into a stored table and return all of it.

    A version is known by its code, period and announcement date; of a repeated
    one the newest delivery counts.  Only the periods of ``incoming`` are
    written again.
    """
    key, figures = incoming.columns[:3], incoming.columns[3:]
    periods = incoming.select("period_end").distinct()
    rows = incoming.withColumn("delivery", F.lit(1))
    if store.exists(table):
        held = store.read(table, "period_end date").join(periods, "period_end", "left_semi")
        rows = rows.unionByName(held.withColumn("delivery", F.lit(0)))
    newest = rows.groupBy(*key).agg(F.max(F.struct("delivery", *figures)).alias("newest"))
    store.save(newest.select(*key, *[f"newest.{c}" for c in figures]), table, scope_values=periods)
    return store.read(table, "period_end date")


def report_store_merge(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge landed report versions into the point-in-time report store.

    Income and balance versions are stored on their own, so a delivery may hold
    any part of them: stored versions stay, a balance sheet that arrives late
    completes its rows, a correction of a version wins over the old figures, and
    merging the same input again changes nothing.  The store pairs them anew for
    the delivered periods.  Rows whose code is not six digits are set aside.
    """
    store = store or TableStore.for_source(spark, data_dir)
    income = rp.income_versions(rp.income_typed(read_raw(spark, data_dir, "income_reports")))
    balance = rp.balance_versions(rp.balance_typed(read_raw(spark, data_dir, "balance_reports")))
    periods = income.select("period_end").union(balance.select("period_end")).distinct()
    versions = [
        _merge_versions(store, table, rows).join(periods, "period_end", "left_semi")
        for table, rows in (("income_versions", income), ("balance_versions", balance))
    ]
    rows, rejected = rp.report_store_rows(*versions)
    store.save(rejected, "report_store_quarantine", scope_values=periods)
    store.save(rows, "report_pairs", scope_values=periods)
    return store.read("report_pairs", "period_end date").select(*REPORT_STORE_KEY, "revenue", "net_profit", "debt_ratio")


def dividend_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable cash dividend events with their effective date."""
    return dividends_usable(read_raw(spark, data_dir, "dividend_events"))


def trading_day_filter(
    spark: SparkSession,
    data_dir: str,
    candidates: DataFrame | None = None,
    start: dt.date = dt.date(2021, 1, 1),
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Requested run dates that are exchange trading days (Monday to Friday
    only when the calendar is empty)."""
    if candidates is None:
        candidates = cal.calendar_days(spark, start, end)
    return cal.trading_day_filter(candidates, cal.trading_calendar(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Spells of each stock's quoted name: maximal runs of consecutive quoted
    days with one name (gaps and islands per code)."""
    raw = read_raw(spark, data_dir, "quote_snapshots")
    kept, _ = qt.daily_quotes(raw, cal.trading_calendar(spark, data_dir))
    by_code = Window.partitionBy("code").orderBy("as_of")
    by_name = Window.partitionBy("code", "name").orderBy("as_of")
    runs = kept.select(
        "code",
        "name",
        "as_of",
        (F.row_number().over(by_code) - F.row_number().over(by_name)).alias("run"),
    )
    return runs.groupBy("code", "name", "run").agg(
        F.min("as_of").alias("first_date"),
        F.max("as_of").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    ).drop("run")

