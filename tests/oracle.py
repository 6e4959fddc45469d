"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        if not (isinstance(a, list) and isinstance(b, list)) or len(a) != len(b):
            return False
        return all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def mismatches(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame, joined on ``key``."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        return problems
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    got_k = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    exp_k = {tuple(_norm(r[k]) for k in key): r for _, r in expected.iterrows()}
    missing = [k for k in exp_k if k not in got_k]
    extra = [k for k in got_k if k not in exp_k]
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:limit]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {extra[:limit]}")
    bad = 0
    for k, row in exp_k.items():
        if k not in got_k:
            continue
        g = got_k[k]
        for c in expected.columns:
            if not _close(g[c], row[c], tol):
                bad += 1
                if bad <= limit:
                    problems.append(f"{k} {c}: {_norm(g[c])!r} != {_norm(row[c])!r}")
    if bad > limit:
        problems.append(f"... {bad} differing values in total")
    return problems
