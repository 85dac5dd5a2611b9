"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables.

Rows are compared as multisets.  Timestamps become epoch microseconds and
dates days since the epoch on both sides, so far-future times (which Python's
datetime cannot hold) compare exactly; doubles are rounded.
"""

from __future__ import annotations

import collections
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("log_messages", "log_archive", "log_data")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_exprs(df: DataFrame, digits: int):
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = F.round(c.cast("double"), digits)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        out.append(c.alias(f.name))
    return out


def _duck_exprs(df: DataFrame, digits: int):
    out = []
    for f in df.schema.fields:
        c = f'q."{f.name}"'
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = f"epoch_us({c})"
        elif isinstance(f.dataType, T.DateType):
            c = f"({c} - DATE '1970-01-01')"
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = f"round(CAST({c} AS DOUBLE), {digits})"
        elif isinstance(f.dataType, T.BinaryType):
            c = f"hex({c})"
        out.append(f'{c} AS "{f.name}"')
    return ", ".join(out)


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return [tuple(r) for r in df.select(*_spark_exprs(df, digits)).collect()]


def duck_rows(con, sql: str, like: DataFrame, digits: int = 6) -> list[tuple]:
    return [tuple(r) for r in con.execute(
        f"SELECT {_duck_exprs(like, digits)} FROM ({sql}) q").fetchall()]


def _norm(v):
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def assert_same_rows(got: list[tuple], want: list[tuple], limit: int = 10) -> None:
    g = collections.Counter(tuple(_norm(v) for v in r) for r in got)
    w = collections.Counter(tuple(_norm(v) for v in r) for r in want)
    extra, missing = g - w, w - g
    assert not extra and not missing, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"unexpected {list(extra.items())[:limit]}; missing {list(missing.items())[:limit]}")


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str, digits: int = 6) -> None:
    con = duck(tables_dir)
    assert_same_rows(spark_rows(df, digits), duck_rows(con, sql, df, digits))
