"""Exchange calendar and run dates.

The calendar has one row per trading day, so its size is bounded by the span
of dates it covers (about 250 rows a year) and never by the market data.
That bound is what allows broadcasting run-date tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.config import HISTORY_END, HISTORY_START
from factorscreen.sources.tables import read_raw


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "trading_days").select(F.col("trade_date").cast("date"))


def run_dates(
    calendar: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Trading days between ``start`` and ``end`` inclusive, as ``as_of``."""
    return (
        calendar.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
        .select(F.col("trade_date").alias("as_of"))
        .distinct()
    )


def single_run_date(spark: SparkSession, as_of: dt.date) -> DataFrame:
    return spark.range(1).select(F.lit(as_of).cast("date").alias("as_of"))


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every calendar day between ``start`` and ``end`` as ``run_date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date")
    )


def trading_day_filter(candidates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct candidate ``run_date`` values that are trading days.

    Only when the calendar is empty are Monday to Friday kept instead.  The
    fallback is decided inside the plan from a one-row count, not on the
    driver.
    """
    cal = calendar.select(F.col("trade_date").alias("run_date")).distinct()
    cal_size = calendar.agg(F.count(F.lit(1)).alias("calendar_rows"))
    cands = candidates.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    listed = cands.join(cal.withColumn("listed", F.lit(True)), "run_date", "left")
    return (
        listed.crossJoin(F.broadcast(cal_size))
        .where(
            F.col("listed")
            | ((F.col("calendar_rows") == 0) & (F.weekday("run_date") < 5))
        )
        .select("run_date")
    )
