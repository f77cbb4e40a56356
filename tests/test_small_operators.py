"""Small operators on hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date
from ledgerline.functions.numbers import currency_code_integer, parse_decimal
from ledgerline.operators import cleanse, runlog
from ledgerline.operators.form101 import reporting_period
from ledgerline.operators.temporal import period_slice, version_as_of
from ledgerline.schemas import LOAD_LOG


def test_validate_names_false_checks(spark):
    df = spark.createDataFrame([(1, "a"), (None, "bb"), (3, None)], "k int, s string")
    checks = {"k_set": F.count_if(F.col("k").isNull()) == 0, "sum": F.sum("k") == 4, "few": F.count("*") < 4,
              "short": F.bool_and(F.length("s") <= 1)}
    assert cleanse.validate(df, checks) == ["k_set", "short"]
    assert cleanse.validate(df.limit(0), checks) == []
    assert cleanse.validate(df, {}) == []
    assert cleanse.lowercase_columns(df.toDF("K", "S")).columns == ["k", "s"]


def test_date_and_number_parsing(spark):
    rows = [("1.2.2018", "dmy."), ("31.02.2018", "dmy."), ("01.02.2999", "dmy."), ("1.2.18", "dmy."),
            ("5-3-2018", "dmy-"), ("29-02-2018", "dmy-"), ("2018-1-5", "ymd"), (" 2018-01-05", "ymd"), (None, "ymd")]
    df = spark.createDataFrame(rows, "t string, f string")
    got = [df.where(F.col("f") == f).select(parse_date(F.col("t"), f).alias("d")).collect() for f in ("dmy.", "dmy-", "ymd")]
    assert [r.d for r in got[0]] == [dt.date(2018, 2, 1), None, dt.date(2999, 2, 1), None]
    assert [r.d for r in got[1]] == [dt.date(2018, 3, 5), None]
    assert [r.d for r in got[2]] == [dt.date(2018, 1, 5), None, None]
    nums = spark.createDataFrame([("643.0",), ("036",), ("840",), ("-5.7",), ("USD",), (None,), ("1.5e3",)], "t string")
    out = nums.select(currency_code_integer(F.col("t")).alias("c"), parse_decimal(F.col("t")).alias("v")).collect()
    assert [r.c for r in out] == ["643", "36", "840", "-5", None, None, None]
    assert out[3].v == Decimal("-5.7")


def test_reporting_period():
    assert reporting_period(dt.date(2018, 2, 1)) == (dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    assert reporting_period(dt.date(2018, 3, 31)) == (dt.date(2018, 2, 1), dt.date(2018, 3, 30))
    assert reporting_period(dt.date(2018, 1, 1)) == (dt.date(2017, 12, 1), dt.date(2017, 12, 31))


def test_version_as_of_and_period_slice(spark):
    v = spark.createDataFrame([(1, dt.date(2018, 1, 1), "x"), (1, dt.date(2018, 2, 1), "y"),
                               (2, dt.date(2018, 3, 1), "z")], "account_rk int, data_actual_date date, n string")
    got = {r.account_rk: r.n for r in version_as_of(v, "account_rk", dt.date(2018, 1, 15)).collect()}
    assert got == {1: "x", 2: "z"}
    t = spark.createDataFrame([(dt.date(2018, 1, d), a) for d in (1, 2, 3) for a in (2, 1)], "on_date date, account_rk int")
    s = period_slice(t, dt.date(2018, 1, 2), dt.date(2018, 1, 3), [1])
    assert [(r.on_date.day, r.account_rk) for r in s.collect()] == [(2, 1), (3, 1)]


def test_run_history_picks_last_event(spark):
    t = lambda h: dt.datetime(2018, 1, 1, h)
    events = spark.createDataFrame([
        (1, 10, "t", "In Progress", "start", t(1), None),
        (2, 10, "t", "Success", "done", t(1), t(3)),
        (3, 10, "t", "Success", "done", t(1), t(3)),      # the same event written twice
        (4, 11, "t", "STARTED", None, t(5), None),
        (5, 12, "t", "FAILED", "boom", None, t(2)),
        (6, 12, "t", "STARTED", "go", t(4), None),        # ends before it starts
    ], LOAD_LOG.schema)
    h = {r.log_id: r for r in runlog.run_history(events).collect()}
    assert (h[10].status, h[10].duration) == ("Success", dt.timedelta(hours=2))
    assert h[11].end_time is None and h[11].duration is None and h[11].status == "STARTED"
    assert h[12].status == "STARTED" and h[12].duration == dt.timedelta(hours=-2)
    s = {r.table_name: r for r in runlog.run_summary_by_table(runlog.run_history(events)).collect()}["t"]
    assert (s.runs, s.succeeded, s.unfinished, s.total_duration) == (3, 1, 2, dt.timedelta(0))


def test_skew_safe_left_join_equals_plain_join(spark):
    from ledgerline.operators.skew import skew_safe_left_join
    from tests.helpers import assert_same_rows, rows_of
    left = spark.createDataFrame([(k, d, f"l{k}{d}") for k in (1, 2, 3, None) for d in (0, 1)] + [(1, 0, "l10")],
                                 "k int, d int, lv string")
    right = spark.createDataFrame([(1, 0, f"hot{i}") for i in range(500)] + [(2, 1, "a"), (2, 1, "a"), (None, 0, "n"),
                                   (9, 9, "x")], "rk int, rd int, rv string")
    got = skew_safe_left_join(left, right, ["k", "d"], ["rk", "rd"])
    want = left.join(right, (left.k == right.rk) & (left.d == right.rd), "left")
    assert_same_rows(rows_of(got.select(*want.columns)), rows_of(want), "skew-safe join")


def test_cast_columns(spark):
    df = spark.createDataFrame([("2018-01-05 10:11:12", "12.50", "x", "5.1.2018"), ("bad", "1e5", None, "31.2.2018")],
                               "ts string, n string, s string, d string")
    out = cleanse.cast_columns(df, {"ts": ("datetime", "yyyy-MM-dd HH:mm:ss"), "n": ("numeric", None),
                                    "s": ("string", None), "d": ("date", "dmy."), "absent": ("numeric", None)})
    rows = out.collect()
    assert rows[0].ts == dt.datetime(2018, 1, 5, 10, 11, 12) and rows[1].ts is None
    assert rows[0].n == Decimal("12.5") and rows[1].n is None
    assert rows[0].d == dt.date(2018, 1, 5) and rows[1].d is None and rows[1].s is None
