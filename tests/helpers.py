"""Comparison helpers: run SQL in DuckDB over the Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``data_dir`` as a view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_result(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], rows_of(cur.fetchall())


#: Spark's names of DuckDB types; other types have the same name.
SPARK_TYPES = {"varchar": "string", "integer": "int", "blob": "binary", "timestamp with time zone": "timestamp"}


def assert_same(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset, with the same column names and types."""
    cols, want = duck_result(con, sql)
    assert df.columns == cols
    stated = [str(row[1]).lower() for row in con.execute(f"DESCRIBE {sql}").fetchall()]
    simple = [(c, SPARK_TYPES.get(t, t)) for c, t in zip(cols, stated) if "(" not in t]
    assert [(c, t) for c, t in df.dtypes if c in dict(simple)] == simple
    got = spark_rows(df)
    assert len(got) == len(want)
    assert got == want
