"""Holding checks as holding lists are submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.config import DEFAULT_CONFIG, ScreenConfig
from factorscreen.operators import holdings as hold
from factorscreen.operators.sizing import bounded_broadcast
from factorscreen.plans.inputs import market
from factorscreen.sources.calendar import trading_calendar
from factorscreen.sources.store import TableStore
from factorscreen.sources.tables import table_path
from factorscreen.streaming.common import batch_scope, file_stream, run_available, stream_checkpoint


def latest_trading_day(days: DataFrame, calendar: DataFrame, day_col: str = "day") -> DataFrame:
    """``days`` with ``as_of``: the latest trading day on or before each day.

    Calendar days are tagged with their own year and the next one, and each
    day is joined on its year, so the lookup is an equi-join against the
    (bounded) calendar rather than a range join."""
    cal = calendar.select(
        "trade_date", F.explode(F.array(F.year("trade_date"), F.year("trade_date") + 1)).alias("bucket")
    )
    return (
        days.withColumn("bucket", F.year(day_col))
        .join(bounded_broadcast(cal), "bucket")
        .where(F.col("trade_date") <= F.col(day_col))
        .groupBy(day_col)
        .agg(F.max("trade_date").alias("as_of"))
    )


def check_lists(lists: DataFrame, spark: SparkSession, data_dir: str, config: ScreenConfig) -> DataFrame:
    """Verdicts of each list as of its submission day."""
    calendar = trading_calendar(spark, data_dir)
    lists = lists.select("account_id", "seq", "submitted_at", "raw").withColumn("day", F.to_date("submitted_at"))
    days = latest_trading_day(lists.select("day").distinct(), calendar)
    dated = lists.join(days, "day").drop("day")
    bounds = dated.agg(F.min("as_of"), F.max("as_of")).first()
    if bounds is None or bounds[0] is None:
        return None
    start, end = bounds[0], bounds[1]
    m = market(spark, data_dir, start, end, config)
    keys = ("account_id", "seq", "as_of")
    tokens = hold.holding_tokens(dated.select(*keys, "raw"), keys)
    resolved = hold.resolve_holdings(tokens, m.master, group=keys, order=("position",))
    resolved = resolved.where(F.col("status") == "resolved").select(*keys, "code", "input")
    dates = resolved.select("as_of").distinct()
    factors = m.factors(config, dates)
    return hold.holding_verdicts(resolved, factors, config).select(
        "account_id", "seq", "code", "as_of", "passed", "advice"
    )


def holding_check_stream(
    spark: SparkSession,
    data_dir: str,
    config: ScreenConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Check each holding list as it arrives, as of the latest trading day
    on or before its submission.  Each batch commits under its batch id; a
    list submitted twice gives one verdict per code."""
    store = store or TableStore.for_source(spark, data_dir)
    source = source_path or table_path(data_dir, "holding_lists")
    table = "stream_holding_verdicts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        verdicts = check_lists(batch, spark, data_dir, config)
        if verdicts is not None:
            tagged = verdicts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            store.save(tagged, table, scope_values=batch_scope(spark, batch_id))

    run_available(file_stream(spark, source, max_files_per_trigger), apply, stream_checkpoint(store, table))
    if not store.exists(table):
        return spark.createDataFrame(
            [], "account_id bigint, seq int, code string, as_of date, passed boolean, advice string"
        )
    all_batches = store.read(table, "batch_id bigint")
    one = F.max(F.struct("as_of", "passed", "advice")).alias("v")
    return all_batches.groupBy("account_id", "seq", "code").agg(one).select(
        "account_id", "seq", "code", "v.as_of", "v.passed", "v.advice"
    )

