import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorscreen.config import DAILY_RUN
from factorscreen.operators.factors import factor_table
from factorscreen.operators.portfolio import holding_spells
from factorscreen.plans import ingest, portfolio
from factorscreen.plans.inputs import market
from factorscreen.sources.store import TableStore
from factorscreen.streaming import portfolio as streamed_portfolio
from factorscreen.streaming.common import file_stream, run_available
from factorscreen.streaming.holdings import holding_check_stream
from factorscreen.streaming.portfolio import portfolio_stream
from factorscreen.streaming.quotes import quote_stream_ingest

START, END = dt.date(2024, 7, 1), dt.date(2024, 12, 31)


def split_by_fetch_month(src: str, first: dt.date) -> list[str]:
    """Copies of the quote feed as one file per fetch month, in fetch order,
    from ``first`` on; late re-fetches land in the month they were fetched."""
    table = pq.read_table(src)
    table = table.filter(pc.greater_equal(table["as_of"], first))
    months = sorted({(t.year, t.month) for t in table["fetched_at"].to_pylist()})
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    for y, m in months:
        lo = dt.datetime(y, m, 1)
        hi = dt.datetime(y + (m == 12), m % 12 + 1, 1)
        part = table.filter(pc.and_(pc.greater_equal(table["fetched_at"], lo), pc.less(table["fetched_at"], hi)))
        path = os.path.join(folder, f"{y}{m:02d}.parquet.tmp")
        pq.write_table(part, path)
        files.append(path)
    return files


def land(files, folder):
    """Move finished files into the landing folder atomically."""
    for f in files:
        os.rename(f, os.path.join(folder, os.path.basename(f)[: -len(".tmp")]))


@pytest.mark.parametrize("parts", [0, 1, 3])
def test_stream_of_a_table_in_one_file_or_many(spark, tmp_path, parts):
    """A folder of part files can be named like a single Parquet file."""
    table, seen = tmp_path / "feed.parquet", []
    if parts:
        spark.range(6).repartition(parts).write.parquet(str(table))
    else:
        pq.write_table(pa.table({"id": list(range(6))}), table)
        pq.write_table(pa.table({"id": [7]}), tmp_path / "other.parquet")
    stream = file_stream(spark, str(table))
    run_available(stream, lambda batch, _: seen.extend(r["id"] for r in batch.collect()), str(tmp_path / "log"))
    assert sorted(seen) == list(range(6))


def test_quote_stream_equals_batch_and_survives_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    files = split_by_fetch_month(os.path.join(data_dir, "quote_snapshots.parquet"), START)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    land(files[:2], landing)
    quote_stream_ingest(spark, data_dir, store=store, source_path=landing, max_files_per_trigger=1)
    land(files[2:], landing)
    streamed = quote_stream_ingest(spark, data_dir, store=store, source_path=landing, max_files_per_trigger=1)
    batch = ingest.quote_daily(spark, data_dir, START, dt.date(2025, 12, 31), store=store)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A rerun over the same landing folder finds nothing new and changes nothing.
    again = quote_stream_ingest(spark, data_dir, store=store, source_path=landing)
    assert again.exceptAll(batch).count() == 0 and again.count() == batch.count()


def test_portfolio_stream_equals_position_history(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    files = split_by_fetch_month(os.path.join(data_dir, "quote_snapshots.parquet"), START)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    land(files[:3], landing)
    portfolio_stream(spark, data_dir, START, END, store=store, source_path=landing, max_files_per_trigger=1)
    land(files[3:], landing)
    streamed = portfolio_stream(spark, data_dir, START, END, store=store, source_path=landing, max_files_per_trigger=2)
    batch = portfolio.position_history(spark, data_dir, START, END)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_late_quotes_correct_open_positions(spark, data_root, store):
    """A late quote changes the entry price of a position that is still open."""
    data_dir = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quotes = pq.read_table(os.path.join(data_dir, "quote_snapshots.parquet"))
    quotes = quotes.filter(pc.greater_equal(quotes["as_of"], START))
    pq.write_table(quotes, os.path.join(landing, "1.parquet"))
    first = portfolio_stream(spark, data_dir, START, END, store=store, source_path=landing)
    held = first.where("exit_date is null").orderBy("code").first()
    assert held is not None
    late = quotes.filter(pc.and_(pc.equal(quotes["as_of"], held["entry_date"]), pc.equal(quotes["code"], held["code"]))).slice(0, 1)
    fetched = pa.array([dt.datetime(2025, 6, 1)], late.schema.field("fetched_at").type)
    late = late.set_column(late.schema.get_field_index("fetched_at"), "fetched_at", fetched)
    late = late.set_column(late.schema.get_field_index("price"), "price", pa.array(["7777"], late.schema.field("price").type))
    pq.write_table(late, os.path.join(landing, "2.parquet"))
    streamed = portfolio_stream(spark, data_dir, START, END, store=store, source_path=landing)
    m = market(spark, data_dir, START, END, DAILY_RUN)
    m.raw = lambda name, raw=m.raw: spark.read.parquet(landing) if name == "quote_snapshots" else raw(name)
    batch = holding_spells(portfolio.history_picks(m, DAILY_RUN), m.dates(), m.quotes)
    assert streamed.where(F.col("entry_price") == 77.77).count() == 1
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_new_quotes_do_not_read_applied_days_again(spark, data_root, store, monkeypatch):
    """Also not to apply the last day, which is complete when the input has ended."""
    data_dir, end, read = os.path.join(data_root, "odd"), dt.date(2024, 7, 31), []

    def screened(master, quotes, income, balance, dividends, days, config):
        read.append((*days.agg(F.min("as_of"), F.max("as_of")).first(), *quotes.agg(F.min("as_of"), F.max("as_of")).first()))
        return factor_table(master, quotes, income, balance, dividends, days, config)

    monkeypatch.setattr(streamed_portfolio, "factor_table", screened)
    streamed = portfolio_stream(spark, data_dir, START, end, store=store)
    (first, before, *_), (last, until, oldest, newest) = read
    assert (first, last, until) == (START, end, end) and before <= oldest <= newest <= until
    batch = portfolio.position_history(spark, data_dir, START, end)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_holding_stream_checks_each_list_once(spark, data_root, store):
    data_dir = os.path.join(data_root, "sf0.001")
    got = holding_check_stream(spark, data_dir, store=store)
    keys = got.groupBy("account_id", "seq", "code").count()
    assert keys.where(F.col("count") > 1).count() == 0
    again = holding_check_stream(spark, data_dir, store=store)
    assert again.count() == got.count()
