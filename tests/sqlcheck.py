"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

import decimal
from collections import Counter
import math
import os

import duckdb

TABLES = ["customers", "subscriptions", "installations", "support_tickets", "upsells",
          "payments", "fee_quotes", "install_forecasts"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def same_rows(df, con, sql, ordered=False):
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    if ordered:
        return got == exp, got[:5], exp[:5]
    g, e = Counter(got), Counter(exp)
    if g == e:
        return True, [], []
    return False, sorted((g - e).elements(), key=_key)[:5], sorted((e - g).elements(), key=_key)[:5]
