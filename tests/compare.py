"""Helpers to compare a Spark result with rows from DuckDB."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["incident_reports", "trade_bars", "beat_adjacency"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_value(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v) for v in row)


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-9) -> str | None:
    if len(a) != len(b):
        return f"row counts {len(a)} vs {len(b)}"
    a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, float) or isinstance(q, float):
                if p is None or q is None:
                    if p is not q:
                        return f"{x} vs {y}"
                elif not math.isclose(p, q, rel_tol=tol, abs_tol=tol):
                    return f"{x} vs {y}"
            elif p != q:
                return f"{x} vs {y}"
    return None
