"""Run a job on Spark and its reference SQL on DuckDB over the same Parquet tables, and compare."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flight_records", "weather_payloads", "risk_predictions", "ops_chat", "weather_codes")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _key(v):
    return (v is None, str(v))


def frames_match(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns and the same multiset of rows, floats within tolerance. Returns (ok, message)."""
    if list(spark_df.columns) != list(sql_df.columns):
        return False, f"columns differ: {list(spark_df.columns)} vs {list(sql_df.columns)}"
    if len(spark_df) != len(sql_df):
        return False, f"row counts differ: {len(spark_df)} vs {len(sql_df)}"
    a = sorted([tuple(_norm(x) for x in r) for r in spark_df.itertuples(index=False)], key=lambda r: [_key(x) for x in r])
    b = sorted([tuple(_norm(x) for x in r) for r in sql_df.itertuples(index=False)], key=lambda r: [_key(x) for x in r])
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, spark_df.columns):
            if x is None or y is None:
                if not (x is None and y is None):
                    return False, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
            elif x != y and str(x) != str(y):
                return False, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
    return True, "ok"
