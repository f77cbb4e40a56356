"""Accounts are joined as ranges of days, never as a row for each day, which the
planner takes for a small table and broadcasts."""

import datetime as dt

from ledgerline.operators import postings

VERSIONS = "account_rk long, data_actual_date date, data_actual_end_date date, account_number string, currency_code string"
DAY = dt.date(2018, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_flows_use_the_version_valid_on_the_day(spark):
    # The second version ends on its first day; then the first counts again.
    accounts = spark.createDataFrame([(1, day(0), day(3), "11111x", "810"), (1, day(2), day(2), "22222x", "810"),
                                      (2, day(0), day(9), "33333x", "810")], VERSIONS)
    moves = spark.createDataFrame([(day(n), 1, 2, 1, 1) for n in (1, 2, 3, 4)] + [(day(1), 2, 1, None, 5)],
                                  "oper_date date, credit_account_rk long, debet_account_rk long, c int, d int").selectExpr(
        "oper_date", "credit_account_rk", "debet_account_rk", "cast(c AS decimal(23,8)) credit_amount",
        "cast(d AS decimal(23,8)) debet_amount")
    got = postings.interledger_flows(moves, accounts)
    assert "Generate" not in plan(got)
    assert {(r.credit_prefix, r.debet_prefix, r.postings, int(r.credit_amount), int(r.debet_amount)) for r in got.collect()} == {
        ("11111", "33333", 2, 2, 2), ("22222", "33333", 1, 1, 1), (None, "33333", 1, 1, 1), ("33333", "11111", 1, 0, 5)}
