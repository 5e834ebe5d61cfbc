"""Streaming landing of quote fetches into the daily quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.sources.calendar import trading_calendar
from factorscreen.sources.quotes import QUOTE_COLUMNS, latest_fetch, normalize_quotes, quote_rejections
from factorscreen.sources.store import TableStore
from factorscreen.sources.tables import table_path
from factorscreen.streaming.common import batch_scope, file_stream, run_available, stream_checkpoint


def upsert_daily_quotes(
    store: TableStore, table: str, batch: DataFrame, calendar: DataFrame, batch_id: int, quarantine: str
) -> DataFrame:
    """Merge one batch of raw fetches into the daily quote table by
    ``(as_of, code)``: the latest fetch wins, so late re-fetches of earlier
    days replace what they must and replays change nothing.  Returns the
    dates the batch touched."""
    spark = batch.sparkSession
    checked = quote_rejections(normalize_quotes(batch), calendar)
    fresh = latest_fetch(checked.where(F.col("reason").isNull()))
    store.save(
        checked.where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        quarantine,
        scope_values=batch_scope(spark, batch_id),
    )
    dates = fresh.select("as_of").distinct().persist()
    merged = fresh
    if store.exists(table):
        current = store.read(table, "as_of date").join(dates, "as_of", "left_semi").select(*QUOTE_COLUMNS)
        merged = latest_fetch(current.unionByName(fresh.select(*QUOTE_COLUMNS)))
    store.save(merged.select(*QUOTE_COLUMNS), table, scope_values=dates)
    return dates


def quote_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land the quote feed as a stream into a clean daily quote table (one
    row per trading day and stock, latest fetch winning), setting rejected
    rows aside.  Returns the table after everything available is landed."""
    store = store or TableStore.for_source(spark, data_dir)
    source = source_path or table_path(data_dir, "quote_snapshots")
    calendar = trading_calendar(spark, data_dir).persist()
    table = "stream_quote_daily"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_daily_quotes(store, table, batch, calendar, batch_id, "stream_quote_quarantine").unpersist()

    run_available(file_stream(spark, source, max_files_per_trigger), apply, stream_checkpoint(store, table))
    return store.read(table, "as_of date").select(*QUOTE_COLUMNS)
