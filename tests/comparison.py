"""Comparison of job results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "card_txns", "txn_scores", "txn_requests", "scoring_log", "analyst_notes",
    "model_versions", "tuning_trials", "category_names", "busy_card_txns",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).sql(sql).df()


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if hasattr(a, "asDict"):
        a = a.asDict(recursive=True)
    if hasattr(b, "asDict"):
        b = b.asDict(recursive=True)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k], rel, abs_) for k in a)
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    try:
        a_null = a_null or bool(pd.isna(a))
        b_null = b_null or bool(pd.isna(b))
    except (TypeError, ValueError):
        pass
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (list, tuple)) or hasattr(a, "__len__") and not isinstance(a, str):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * abs(b)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(left: pd.DataFrame, right: pd.DataFrame, key: list[str], rel=1e-9):
    """Same columns, same rows by key, values equal within a relative tolerance."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    if key:
        left = left.sort_values(key).reset_index(drop=True)
        right = right.sort_values(key).reset_index(drop=True)
    bad = []
    for c in left.columns:
        for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist())):
            if not _same(a, b, rel):
                bad.append((c, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]
