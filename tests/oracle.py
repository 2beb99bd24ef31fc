"""Compare a Spark result with a DuckDB restatement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "reelrank" / "plans" / "sql"


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (bool, int)):
        return float(value)
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 6) if math.isfinite(v) else str(v))
        if isinstance(v, tuple):
            return (2, tuple(key(x) for x in v))
        return (3, str(v)) if not isinstance(v, (int,)) else (1, v)
    return tuple(key(v) for v in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_rows, spark_columns: list[str], oracle_columns: list[str], oracle_rows,
            tol: float = 1e-7) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    problems = []
    if [c.lower() for c in spark_columns] != [c.lower() for c in oracle_columns]:
        problems.append(f"columns differ: {spark_columns} vs {oracle_columns}")
        return problems
    got = sorted((_norm(tuple(r)) for r in spark_rows), key=_sort_key)
    want = sorted((_norm(tuple(r)) for r in oracle_rows), key=_sort_key)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    for g, w in zip(got, want):
        if not _close(g, w, tol):
            problems.append(f"row differs: {g} vs {w}")
            if len(problems) > 5:
                break
    return problems
