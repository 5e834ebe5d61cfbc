"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

RAW = (
    "trading_days",
    "securities",
    "quote_snapshots",
    "income_reports",
    "balance_reports",
    "dividend_events",
    "holding_lists",
    "run_documents",
    "quote_payloads",
)


def run_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _as_list(v):
    """Arrays arrive as numpy arrays or lists depending on the engine."""
    return str([str(x) for x in v]) if isinstance(v, (list, tuple, np.ndarray)) else v


def canonical(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if col.dtype == object:
            col = col.map(_as_list)
        if col.dtype.kind == "f":
            col = col.round(digits)
        if col.dtype.kind == "M":
            midnight = (col.dropna() == col.dropna().dt.normalize()).all()
            col = col.dt.strftime("%Y-%m-%d" if midnight else "%Y-%m-%d %H:%M:%S.%f").where(col.notna(), None)
        out[c] = col.astype(object).where(col.notna(), None).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> tuple[bool, str]:
    missing = [c for c in spark_df.columns if c not in duck_df.columns]
    if missing:
        return False, f"columns missing from SQL: {missing}"
    a = canonical(spark_df)
    b = canonical(duck_df[list(spark_df.columns)])
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)}, sql {len(b)}"
    if (a.values == b.values).all():
        return True, ""
    merged = a.merge(b, how="outer", indicator=True)
    diff = merged[merged["_merge"] != "both"].head(10)
    return False, diff.to_string()
