"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            path = os.path.join(folder, f).replace("'", "''")
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_vs_sql(df, con, sql: str):
    """(spark rows, duckdb rows), both normalised and sorted, over the Spark columns."""
    cols = df.columns
    rel = con.sql(sql)
    missing = [c for c in cols if c not in rel.columns]
    assert not missing, f"columns missing from the SQL result: {missing}"
    quoted = ", ".join(f'"{c}"' for c in cols)
    want = con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()
    return rows_key(df.collect()), rows_key(want)
