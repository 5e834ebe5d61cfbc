"""Access to the landed raw tables.

Each table is one Parquet dataset under a data folder, named after the table.
Only the columns a job selects are read (Parquet column pruning), and filters
on ``as_of`` or ``period_end`` reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "trading_days",
    "securities",
    "quote_snapshots",
    "quote_payloads",
    "income_reports",
    "balance_reports",
    "dividend_events",
    "holding_lists",
    "run_documents",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` as landed in ``data_dir``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(table_path(data_dir, name))
