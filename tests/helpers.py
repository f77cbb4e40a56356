"""Shared test helpers: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["gl_postings", "acct_versions", "acct_balance", "fx_rates", "currency_versions",
          "ledger_chart", "loan_deals", "loan_holidays", "loan_products", "extract_lines", "load_log"]


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) under the
    folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.isdir(p):
            p += "/*.parquet"
        if os.path.exists(os.path.dirname(p) if "*" in p else p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("float", round(v, 6)) if not math.isnan(v) else ("float", "nan")
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], context: str = "") -> None:
    g, w = Counter(got), Counter(want)
    if g == w:
        return
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    raise AssertionError(f"{context}: {len(got)} rows vs {len(want)} expected; "
                         f"missing {missing}; unexpected {extra}")


def compare_with_sql(spark_df, root: str, sql: str, context: str = "") -> None:
    cols, want = duck(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    assert_same_rows(rows_of(spark_df), [tuple(norm(x) for x in r) for r in want], context)
