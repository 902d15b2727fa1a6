"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("ledger_raw", "accounts", "month_factors", "spend_targets", "signal_exports")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, str) and isinstance(b, str) and len(a) != len(b):
        short, long_ = sorted((a, b), key=len)
        return len(short) == 10 and long_.startswith(short) and long_[10:].strip(" 0:.") == ""
    return a == b


def rows_of(df) -> list[dict]:
    """Spark DataFrame or pandas frame to a list of normalised dicts."""
    if isinstance(df, pd.DataFrame):
        return [{k: _norm(v) for k, v in r.items()} for r in df.to_dict("records")]
    return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-6) -> None:
    got = rows_of(spark_df)
    exp = rows_of(expected)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    cols = list(expected.columns)
    assert set(cols) <= set(got[0].keys() if got else cols), f"columns {cols} vs {list(got[0].keys())}"

    def sort_key(r):
        return tuple((r[k] is None, str(r[k])) for k in key)

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    bad = []
    for g, e in zip(got, exp):
        for c in cols:
            if not _close(g[c], e[c], rel, abs_):
                bad.append((c, {k: g[k] for k in key}, g[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
