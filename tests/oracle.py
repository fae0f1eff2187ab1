"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, v)
                 for v in row)


def same_value(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, key: list[str] | None,
                     tol: float = 1e-6, allow_empty: bool = False) -> int:
    """Spark rows equal DuckDB rows, matched on ``key``; returns the row count.

    With ``key=None`` the two results are compared as multisets of rows.
    """
    cols, rows = duckdb_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    assert allow_empty or rows, "oracle returned no rows"
    if key is None:
        want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
        have = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
        assert len(want) == len(have), f"spark {len(have)} rows, duckdb {len(want)}"
        for h, w in zip(have, want):
            assert all(same_value(a, b, tol) for a, b in zip(h, w)), f"spark {h} duckdb {w}"
        return len(rows)
    kidx = [cols.index(k) for k in key]
    want = {tuple(_norm(r[i]) for i in kidx): r for r in rows}
    have = {tuple(_norm(r[i]) for i in kidx): tuple(r) for r in got}
    assert len(want) == len(rows), "oracle key not unique"
    assert len(have) == len(got), "result key not unique"
    missing = set(want) - set(have)
    extra = set(have) - set(want)
    assert not missing and not extra, (
        f"missing {sorted(missing, key=_key)[:5]} extra {sorted(extra, key=_key)[:5]}")
    for k, w in want.items():
        h = have[k]
        for c, a, b in zip(cols, h, w):
            assert same_value(a, b, tol), f"row {k} column {c}: spark {a!r} duckdb {b!r}"
    return len(rows)
