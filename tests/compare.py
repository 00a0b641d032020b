"""Run reference SQL in DuckDB over a table folder and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["event_summary", "waveform_records", "weather_readings", "high_rate_lines", "stream_lines",
          "label_documents", "regime_labels"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def differences(spark_df, tables_dir: str, sql: str, key: list[str], rel: float = 1e-9,
                abs_tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark rows and the SQL rows (empty if equal)."""
    names, rows = sql_rows(tables_dir, sql)
    s_names = spark_df.columns
    problems = []
    if names != s_names:
        problems.append(f"columns differ: spark {s_names} sql {names}")
        return problems
    s_rows = [tuple(r) for r in spark_df.collect()]
    idx = [names.index(k) for k in key]

    def k(r):
        return tuple((v is None, v) for v in (r[i] for i in idx))

    s_map = {k(r): r for r in s_rows}
    d_map = {k(r): r for r in rows}
    if len(s_map) != len(s_rows):
        problems.append(f"spark key not unique: {len(s_rows) - len(s_map)} repeats")
    if len(s_rows) != len(rows):
        problems.append(f"row count: spark {len(s_rows)} sql {len(rows)}")
    for key_v in list(set(d_map) - set(s_map))[:limit]:
        problems.append(f"missing in spark: {d_map[key_v]}")
    for key_v in list(set(s_map) - set(d_map))[:limit]:
        problems.append(f"extra in spark: {s_map[key_v]}")
    bad = 0
    for key_v in set(s_map) & set(d_map):
        a, b = s_map[key_v], d_map[key_v]
        if not all(_same(x, y, rel, abs_tol) for x, y in zip(a, b)):
            bad += 1
            if bad <= limit:
                problems.append(f"differs: spark {a} sql {b}")
    if bad > limit:
        problems.append(f"... {bad} differing rows")
    return problems
