"""Compare Spark results with reference SQL run in DuckDB over the same Parquet tables."""

import math
import os

import duckdb


def duck(tables_dir: str, sql: str, tables=None):
    """Run reference SQL in DuckDB over the folder's Parquet tables, as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet") and (tables is None or f[:-8] in tables):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((k, "" if v is None else repr(v[1]) if k != "f" else f"{v[1]:.6g}")
                 for k, v in (( _norm(x)[0], _norm(x)) for x in row))


def rows_equal(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
            if list(x) != list(y):
                return False
        else:
            xn, yn = _norm(x)[1], _norm(y)[1]
            if xn != yn:
                return False
    return True


def assert_same_rows(spark_df, tables_dir: str, sql: str, tables=None):
    """Compare a DataFrame with reference SQL as multisets (column order by name)."""
    cols, expected = duck(tables_dir, sql, tables)
    got_cols = spark_df.columns
    assert got_cols == cols, (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got_s, exp_s) if not rows_equal(g, e)]
    assert not bad, bad[:5]
