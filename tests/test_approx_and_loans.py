"""Approximate statistics within their stated error, heavy hitters by their
thresholds, and loan extract diffs and appends against a Python model."""

import bisect
import collections
import os

import duckdb
import pytest

from ledgerline.operators import cleanse, reconcile
from ledgerline.plans import queries
from ledgerline.schemas import ALL_TARGETS
from ledgerline.sources import extracts
from tests import extract_model as M
from tests.helpers import assert_same_rows, data_dir, norm, rows_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_active_accounts_within_five_percent(spark, dataset):
    root = data_dir(dataset)
    exact = dict(duckdb.sql(f"""
        SELECT oper_date, count(DISTINCT a) FROM (
          SELECT oper_date, credit_account_rk AS a FROM read_parquet('{root}/gl_postings.parquet')
          UNION ALL SELECT oper_date, debet_account_rk FROM read_parquet('{root}/gl_postings.parquet'))
        GROUP BY 1""").fetchall())
    posts = dict(duckdb.sql(f"SELECT oper_date, count(*) FROM read_parquet('{root}/gl_postings.parquet') GROUP BY 1").fetchall())
    got = queries.approx_active_accounts_daily(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.active_accounts - exact[r.oper_date]) <= 0.05 * exact[r.oper_date]
        assert r.postings == posts[r.oper_date]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, dataset):
    root = data_dir(dataset)
    vals = collections.defaultdict(list)
    for m, v in duckdb.sql(f"""SELECT date_trunc('month', oper_date)::DATE, credit_amount::DOUBLE
                               FROM read_parquet('{root}/gl_postings.parquet') WHERE credit_amount IS NOT NULL""").fetchall():
        vals[m].append(v)
    for r in queries.approx_posting_amount_quantiles(spark, root).collect():
        xs = sorted(vals[r.month])
        n = len(xs)
        assert r.amounts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (q, v)


def test_heavy_hitters_thresholds(spark):
    root = data_dir("sf0.01")
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{root}/gl_postings.parquet')").fetchall()[0][0]
    counts = dict(duckdb.sql(f"""
        SELECT a, count(*) FROM (
          SELECT credit_account_rk AS a FROM read_parquet('{root}/gl_postings.parquet')
          UNION ALL SELECT debet_account_rk FROM read_parquet('{root}/gl_postings.parquet')
          WHERE debet_account_rk IS DISTINCT FROM credit_account_rk) GROUP BY 1""").fetchall())
    got = {r.account_rk: r for r in queries.heavy_hitter_accounts(spark, root).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    for a, r in got.items():
        assert counts[a] >= 0.005 * n and abs(r.postings - counts[a]) <= 0.001 * n
        assert abs(r.share - r.postings / n) < 1e-12


def loan_rows(recs, target):
    cols = ALL_TARGETS[target].columns
    return [tuple(M.cast(target, c, flds.get(c)) for c in cols)
            for f, (t, _, data) in recs.items() if t == target for _, _, flds in data]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("target,table", [("product_info", "loan_products"), ("deal_info", "loan_deals")])
def test_loan_diff_and_append(spark, dataset, target, table):
    root = data_dir(dataset)
    recs = M.records(M.load_lines(os.path.join(root, "extract_lines.parquet")))
    cols = ALL_TARGETS[target].columns
    ext = [tuple(norm(x) for x in r) for r in loan_rows(recs, target)]
    tab_df = spark.read.parquet(os.path.join(root, f"{table}.parquet")).select(*cols)
    tab = rows_of(tab_df)
    e, t = set(ext), set(tab)
    want_diff = [("extract_only", *r) for r in e - t] + [("table_only", *r) for r in t - e]
    ext_df = cleanse.typed(extracts.records(spark.read.parquet(os.path.join(root, "extract_lines.parquet"))),
                           target).select(*cols)
    assert_same_rows(rows_of(reconcile.table_diff(ext_df, tab_df, cols)), want_diff, "diff")
    appended = tab_df.unionByName(reconcile.backfill_missing(tab_df, ext_df, cols))
    assert_same_rows(rows_of(appended), tab + list(e - t), "append")
