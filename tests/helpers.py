"""Comparison of Spark results with expected-result SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "courses", "course_files", "topic_messages", "consumer_offsets", "categories", "dim_date", "date_text",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


# DuckDB result types and the Spark types they stand for.
SPARK_TYPE_OF = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DATE": "date", "DOUBLE": "double",
    "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp", "BIGINT[]": "array<bigint>", "VARCHAR[]": "array<string>",
    "MAP(VARCHAR, VARCHAR)": "map<string,string>",
}


def duck_rows(con, sql):
    cur = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()], [d[0] for d in cur.description]


def assert_same(df, con, sql, ordered: bool = False):
    want_types = [SPARK_TYPE_OF.get(str(t), str(t)) for t in con.sql(sql).types]
    got_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert got_types == want_types, (got_types, want_types)
    got = spark_rows(df)
    want, names = duck_rows(con, sql)
    assert list(df.columns) == names, (df.columns, names)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
