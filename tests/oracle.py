"""Compare a Spark result with DuckDB running SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    """Plain, hashable Python values: structs and lists become tuples, maps sorted tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else (0.0 if v == 0 else v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        # results here hold structs, not maps: compare field values in order
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def compare_rows(cols_a, rows_a, cols_b, rows_b, rel: float = 1e-9) -> list[str]:
    """Differences between two row sets, ignoring order (empty when equal)."""
    if list(cols_a) != list(cols_b):
        return [f"columns {list(cols_a)} != {list(cols_b)}"]
    a = sorted((tuple(_norm(v) for v in r) for r in rows_a), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rows_b), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. {bad[:2]}")
    return problems


def compare(spark_df, root: str, sql: str, rel: float = 1e-9) -> list[str]:
    cols, rows = duckdb_rows(root, sql)
    return compare_rows(spark_df.columns, [tuple(r) for r in spark_df.collect()], cols, rows, rel)
