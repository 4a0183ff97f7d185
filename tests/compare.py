"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import duckdb

TABLES = ("canned_responses", "review_events", "raw_prs", "repositories", "saved_views", "api_pages")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, tol: float = 1e-9, round_tol: float = 0.0):
    """Spark rows equal DuckDB rows as multisets; doubles within ``tol``
    (or ``round_tol`` absolute, for values rounded to hundredths)."""
    cols, expected = duck(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            ok = _close(a, b, tol) or (round_tol and a is not None and b is not None
                                       and abs(float(a) - float(b)) <= round_tol + 1e-9)
            assert ok, (g, e)
