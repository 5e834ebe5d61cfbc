"""Security master cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorscreen.functions import clean_code, exchange_id, trim_unicode


def security_master(securities: DataFrame) -> DataFrame:
    """One row per distinct cleaned ``(code, name)`` with its exchange id.

    Codes are trimmed and zero-filled to six characters; names are trimmed.
    Rows with a blank code or name are dropped before the filling, so a blank
    code never becomes ``000000``.
    Cleaning happens before de-duplication, so padded variants collapse.  A
    code may keep several names (renames, landing variants).
    """
    return (
        securities.where((trim_unicode("code") != "") & (trim_unicode("name") != ""))
        .select(clean_code("code").alias("code"), trim_unicode("name").alias("name"))
        .distinct()
        .withColumn("exchange_id", exchange_id("code"))
    )


def exchange_ids(master: DataFrame) -> DataFrame:
    """One row per distinct master code with its exchange-qualified id."""
    return master.select("code", exchange_id("code").alias("exchange_id")).distinct()


def master_codes(master: DataFrame) -> DataFrame:
    """One row per master code; a code with several names shows the smallest
    name in code-point order."""
    return master.groupBy("code").agg(F.min("name").alias("name"))
