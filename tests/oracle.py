"""Compare a Spark result with reference SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = ("students", "enrollments", "grades", "attendance")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _key(v):
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 3))
    if v is None:
        return (0, "")
    return (2, str(v))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _sorted(rows):
    rows = [tuple(v.item() if hasattr(v, "item") and not isinstance(v, (str, bytes)) else v for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def assert_same_rows(got_rows, want_rows, tol: float = 1e-9):
    got, want = _sorted(got_rows), _sorted(want_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs: {g} vs {w}"


def assert_same(df, con, sql: str, tol: float = 1e-9):
    cols_sql = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert list(df.columns) == cols_sql, (df.columns, cols_sql)
    assert_same_rows([tuple(r) for r in df.collect()], con.execute(sql).fetchall(), tol)
