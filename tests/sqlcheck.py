"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["links", "link_lines", "pair_lines", "conflicts", "ring_members", "cluster_nodes", "accepts"]


def run_sql(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df[columns].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 9)) for x in row)


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-9, abs_: float = 1e-12) -> None:
    """The Spark DataFrame and the SQL result hold the same rows (as a multiset, floats within tolerance)."""
    got_pdf = pd.DataFrame([r.asDict(recursive=True) for r in spark_df.collect()], columns=spark_df.columns)
    want_pdf = run_sql(sql, tables_dir)
    assert list(want_pdf.columns) == list(spark_df.columns), (list(want_pdf.columns), spark_df.columns)
    cols = list(spark_df.columns)
    got = sorted(_rows(got_pdf, cols), key=_sort_key)
    want = sorted(_rows(want_pdf, cols), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_), f"Spark {g} != SQL {w}"
