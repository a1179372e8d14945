"""Compare a job's DataFrame with a DuckDB reference query over the same stored tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "competitions",
    "team_aliases",
    "fixtures",
    "team_match_stats",
    "team_season_stats",
    "match_documents",
    "stat_pages",
    "api_responses",
    "matchday_fixes",
    "chain_events",
    "tx_receipts",
)


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data: str, sql: str) -> pd.DataFrame:
    con = duck(data)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:020.6f}") for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "quantize") or hasattr(b, "quantize"):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def compare(spark_df, expected: pd.DataFrame, key=None, tol: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when equal). Rows are matched after sorting by ``key``
    (all columns when None); numbers compare with tolerance ``tol``."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    problems = []
    if list(expected.columns) != cols:
        missing = [c for c in cols if c not in expected.columns]
        if missing:
            return [f"reference lacks columns {missing}; has {list(expected.columns)}"]
        expected = expected[cols]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    key_cols = key or cols
    idx = [cols.index(k) for k in key_cols]
    g = sorted(_rows(got, cols), key=lambda r: _key([r[i] for i in idx]) + _key(r))
    e = sorted(_rows(expected, cols), key=lambda r: _key([r[i] for i in idx]) + _key(r))
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            if not _close(a, b, tol):
                problems.append(f"{c}: {a!r} != {b!r} in {rg}")
                break
        if len(problems) > 5:
            break
    return problems
