"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("payment_tx", "payment_tx_csv", "risk_runs")


def duck_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v) if not isinstance(v, (str, bool, int)) else False:
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel=1e-9, abs_=1e-9) -> str | None:
    """None when equal as multisets of rows (floats within tolerance), else a message."""
    cols = list(spark_pdf.columns)
    if list(duck_pdf.columns) != cols:
        return f"columns differ: spark {cols} vs sql {list(duck_pdf.columns)}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: spark {len(spark_pdf)} vs sql {len(duck_pdf)}"
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(duck_pdf, cols), key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(close(p, q, rel, abs_) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs sql {bad[0][1]}"
    return None
