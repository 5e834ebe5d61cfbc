"""Dividend event ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorscreen.functions import clean_code, nan_to_null, parse_iso_date


def dividend_effective(raw: DataFrame) -> DataFrame:
    """Usable cash dividends with their effective date.

    The effective date is the pay date, else the ex-date.  Rows keep only when
    they have one and ``cash_per_10 > 0`` (CNY per 10 shares).  Events listed
    twice stay twice, as the feed lists them.
    """
    cash = nan_to_null(F.col("cash_per_10").cast("double"))
    effective = F.coalesce(parse_iso_date("pay_date"), parse_iso_date("ex_date"))
    return (
        raw.select(
            clean_code("code").alias("code"),
            effective.alias("effective_date"),
            cash.alias("cash_per_10"),
        )
        .where(F.col("effective_date").isNotNull() & (F.col("cash_per_10") > 0))
    )
