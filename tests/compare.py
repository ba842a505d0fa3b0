"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9, ordered: bool = False):
    """The Spark result and the SQL result hold the same rows, with the same column names."""
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = [tuple(_norm(v) for v in r) for r in ref.fetchall()]
    assert result.columns == ref_cols, (result.columns, ref_cols)
    got_rows = [tuple(_norm(v) for v in r) for r in result.collect()]
    assert len(got_rows) == len(ref_rows), (len(got_rows), len(ref_rows))
    if not ordered:
        got_rows.sort(key=_sort_key)
        ref_rows.sort(key=_sort_key)
    for i, (g, r) in enumerate(zip(got_rows, ref_rows)):
        assert all(_same(a, b, rel) for a, b in zip(g, r)), f"row {i}: spark {g} != reference {r}"


def assert_same_rows_exact_in_duckdb(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, folder: str):
    """Exact multiset equality for large results without floats: the Spark rows are written
    to Parquet and compared with the SQL result by EXCEPT ALL in both directions."""
    result.write.mode("overwrite").parquet(folder)
    got = f"SELECT * FROM read_parquet('{folder}/*.parquet')"
    ref_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert result.columns == ref_cols, (result.columns, ref_cols)
    missing = con.execute(f"SELECT count(*) FROM (({sql}) EXCEPT ALL ({got}))").fetchall()[0][0]
    extra = con.execute(f"SELECT count(*) FROM (({got}) EXCEPT ALL ({sql}))").fetchall()[0][0]
    assert (missing, extra) == (0, 0), (missing, extra)
