"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

import datetime
import math
import os

import duckdb

TABLES = ["invoice_lines", "retail_exports", "segment_actions", "invoice_returns"]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir, sql, digits=6, check_columns=True):
    cols, expected = duck(data_dir, sql)
    got = rows_of(spark_df)
    if check_columns:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    g = sorted([tuple(_norm(v, digits) for v in r) for r in got], key=key)
    e = sorted([tuple(_norm(v, digits) for v in r) for r in expected], key=key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
