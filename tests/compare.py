"""Row-for-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

# Columns holding the run time; they differ between any two runs.
RUN_STAMPS = {"ingestion_timestamp", "_silver_processed_timestamp", "_rejected_timestamp",
              "_gold_processed_timestamp"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, ignore=()):
    rel = con.sql(sql)
    assert list(rel.columns) == list(df.columns), f"columns differ: {rel.columns} vs {df.columns}"
    columns = [c for c in df.columns if c not in RUN_STAMPS and c not in set(ignore)]
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark {dict(zip(columns, g))}\n sql   {dict(zip(columns, w))}"
