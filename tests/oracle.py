"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["shop_orders", "product_catalog", "consumers", "meter_readings", "grid_links",
          "magnetometer_samples", "room_layout", "customer_reviews", "lexicon", "risk_factors"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_cell(v.item())
        except Exception:
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_cell(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((1, f"{float(v):+.6e}"))
        elif isinstance(v, (datetime.date, datetime.datetime)):
            s = str(v)
            out.append((1, s[:10] if s[10:] in ("", " 00:00:00") else s))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (datetime.date, datetime.datetime)) or isinstance(b, (datetime.date, datetime.datetime)):
        sa, sb = str(a), str(b)
        if len(sa) == 10 or len(sb) == 10:
            return sa[:10] == sb[:10] and (sa[10:] in ("", " 00:00:00") and sb[10:] in ("", " 00:00:00"))
        return sa[:26] == sb[:26]
    return str(a) == str(b)


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-6,
            abs_: float = 1e-6) -> list[str]:
    """Multiset comparison with numeric tolerance; returns a list of problems."""
    problems = []
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return [f"columns missing in SQL result: {missing}"]
    if len(spark_df) != len(duck_df):
        problems.append(f"row count {len(spark_df)} != {len(duck_df)}")
    a = sorted(_rows(spark_df, cols), key=_key)
    b = sorted(_rows(duck_df, cols), key=_key)
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {ra} vs {rb}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
