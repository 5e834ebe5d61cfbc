"""Income and balance report ingestion.

Every published version of a report is kept: restatements share
``(code, period_end)`` and differ in their announcement date.  Keeping the
versions is what lets a later run date see the restated figures while an
earlier one still sees the original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorscreen.functions import clean_code, is_six_digits, nan_to_null, parse_iso_date, trim_unicode

INCOME_FIGURES = ("revenue", "revenue_yoy", "net_profit", "profit_yoy", "roe", "ocf_per_share")


def income_typed(raw: DataFrame) -> DataFrame:
    """Typed income rows; exact repeated input rows collapse to one.

    NaN becomes NULL; the announcement text becomes a date when it is
    ``YYYY-MM-DD`` (optionally with a time), else NULL.  The industry is
    kept exactly as given.
    """
    return raw.distinct().select(
        clean_code("code").alias("code"),
        trim_unicode("name").alias("name"),
        F.col("period_end").cast("date").alias("period_end"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in INCOME_FIGURES],
        F.col("industry"),
        parse_iso_date("announced").alias("income_announced"),
    )


def balance_typed(raw: DataFrame) -> DataFrame:
    """Typed balance rows: debt ratio (percent) and announcement date."""
    return raw.distinct().select(
        clean_code("code").alias("code"),
        F.col("period_end").cast("date").alias("period_end"),
        nan_to_null(F.col("debt_ratio").cast("double")).alias("debt_ratio"),
        parse_iso_date("announced").alias("balance_announced"),
    )


def report_panel(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Income and balance rows as one long table tagged by ``kind``."""
    inc = income.select(
        F.lit("income").alias("kind"),
        "code",
        "period_end",
        F.col("income_announced").alias("announced"),
        "revenue",
        "net_profit",
        F.lit(None).cast("double").alias("debt_ratio"),
    )
    bal = balance.select(
        F.lit("balance").alias("kind"),
        "code",
        "period_end",
        F.col("balance_announced").alias("announced"),
        F.lit(None).cast("double").alias("revenue"),
        F.lit(None).cast("double").alias("net_profit"),
        "debt_ratio",
    )
    return inc.unionByName(bal)


def _version_key(*cols):
    return F.max(F.struct(*cols))


def income_versions(income: DataFrame) -> DataFrame:
    """One income row per ``(code, period_end, income_announced)``; rows
    announced the same day keep the larger revenue, then net profit."""
    return (
        income.groupBy("code", "period_end", "income_announced")
        .agg(_version_key("revenue", "net_profit").alias("v"))
        .select("code", "period_end", "income_announced", "v.revenue", "v.net_profit")
    )


def balance_versions(balance: DataFrame) -> DataFrame:
    """One balance row per ``(code, period_end, balance_announced)``."""
    return balance.groupBy("code", "period_end", "balance_announced").agg(
        F.max("debt_ratio").alias("debt_ratio")
    )


def report_store_rows(income: DataFrame, balance: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(store, rejected)`` for the point-in-time report store.

    The store pairs every version of the income statement with every version
    of the balance sheet of the same ``(code, period_end)``; a side is NULL
    when that statement is absent.  Rows whose code is not six digits are set
    aside.
    """
    inc = income_versions(income)
    bal = balance_versions(balance)
    merged = inc.join(bal, ["code", "period_end"], "full_outer").select(
        "code",
        "period_end",
        "income_announced",
        "balance_announced",
        "revenue",
        "net_profit",
        "debt_ratio",
    )
    valid = F.coalesce(is_six_digits("code"), F.lit(False))
    return merged.where(valid), merged.where(~valid).withColumn(
        "reason", F.lit("code is not six digits")
    )
