"""Plans whose tasks hold a bounded share of rows that compress very well."""

import datetime as dt

from ledgerline.operators import spread
from ledgerline.operators.balance import balance_range
from ledgerline.operators.form101 import form_101
from ledgerline.operators.reconcile import backfill_missing
from ledgerline.operators.turnover import side_totals

DAY = dt.date(2018, 1, 1)


def test_balances_keep_all_partitions_and_sort_once(spark):
    accounts = spark.createDataFrame([(1, DAY, DAY, "\u0410", 1)], "account_rk long, data_actual_date date, "
                                     "data_actual_end_date date, char_type string, currency_rk long")
    snapshots = spark.createDataFrame([], "on_date date, account_rk long, currency_rk long, balance_out decimal(23,8)")
    totals = spark.createDataFrame([], "on_date date, account_rk long, debet_amount decimal(23,8), credit_amount decimal(23,8)")
    rates = spark.createDataFrame([], "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource decimal(23,8)")
    plan = balance_range(accounts, snapshots, totals, rates, DAY, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    assert not [line for line in plan.splitlines() if "Sort [" in line and "seg#" in line]


def test_postings_are_dealt_out_before_they_are_summed(spark):
    postings = spark.createDataFrame([], "oper_date date, credit_account_rk long, debet_account_rk long, "
                                     "credit_amount decimal(23,8), debet_amount decimal(23,8)")
    plan = side_totals(postings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan
    assert "HashAggregate" not in plan[plan.index("Exchange"):]


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 10)
    postings = spark.range(200).selectExpr("date'2018-01-01' oper_date", "id credit_account_rk", "id + 1 debet_account_rk",
                                           "cast(1 as decimal(23,8)) credit_amount", "cast(1 as decimal(23,8)) debet_amount")
    accounts = spark.range(200).selectExpr("id account_rk", "date'2018-01-01' data_actual_date", "date'2018-01-31' data_actual_end_date",
                                           "'\u0410' char_type", "1L currency_rk", "'40702' account_number", "'810' currency_code")
    balances = spark.createDataFrame([], "on_date date, account_rk long, currency_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    turnover = spark.createDataFrame([], "on_date date, account_rk long, debet_amount_rub decimal(23,8), credit_amount_rub decimal(23,8)")
    ledger = spark.createDataFrame([], "ledger_account int, start_date date, chapter string, ledger_account_name string")
    rates = spark.createDataFrame([], "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource decimal(23,8)")
    totals = side_totals(postings)
    for rows, tasks in ((totals, 20), (balance_range(accounts, balances, totals, rates, DAY, DAY), 20),
                        (form_101(accounts, ledger, balances, turnover, "2018-02-01"), 620)):
        assert f", {tasks}), REPARTITION_BY_NUM" in rows._jdf.queryExecution().executedPlan().toString()


def test_missing_rows_are_found_without_sending_the_table_around(spark):
    table = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "k long, v string")
    extract = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (3, "c"), (3, "c"), (None, None)], "k long, v string")
    got = backfill_missing(table, extract, ["k", "v"])
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, got.collect())) == ["Row(k=3, v='c')", "Row(k=None, v=None)"]
