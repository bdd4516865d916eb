"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import numpy as np
import pandas as pd


def _norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns, json_columns=()):
    out = []
    for rec in records:
        row = []
        for c in columns:
            v = rec[c]
            if c in json_columns and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def spark_rows(df, json_columns=()):
    return rows_of([r.asDict(recursive=True) for r in df.collect()], df.columns, json_columns)


def duck_rows(con, sql, columns, json_columns=()):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(recs, columns, json_columns)


def assert_same(df, con, sql, json_columns=()):
    got = spark_rows(df, json_columns)
    want = duck_rows(con, sql, df.columns, json_columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
