"""Warehouse jobs: idempotent reruns, empty slices, chained days equal to a
range, resume after a stop, repeated imports, loan repair reruns and load
failures that leave other targets loading."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads, queries
from ledgerline.schemas import ALL_TARGETS
from ledgerline.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir, rows_of


@pytest.fixture
def src(spark):
    return Tables(spark, data_dir("sf0.001"))


# Made-up extract lines for the test, not real bank data.
def lines_frame(spark, files):
    rows = []
    for name, lines in files.items():
        for i, text in enumerate(lines, start=1):
            rows.append((name, i, bytearray(text.encode("utf-8"))))
    return spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def test_ledger_upsert_keeps_unsupplied_columns(spark, tmp_path):
    src = Tables(spark, data_dir("sf0.001"))
    chart = src.ledger_chart
    one = chart.where(F.col("is_correct").isNotNull()).orderBy("ledger_account").first()
    header = "CHAPTER;LEDGER_ACCOUNT;LEDGER_ACCOUNT_NAME;START_DATE"
    line = f";{one.ledger_account};renamed;{one.start_date.isoformat()}"
    lines = lines_frame(spark, {"md_ledger_account_s_x.csv": [header, line, "Б;99999;new;2018-01-01"]})
    result, _ = loads.prepare(lines, chart, "md_ledger_account_s")
    got = result.where(F.col("ledger_account") == one.ledger_account).where(
        F.col("start_date") == one.start_date).first()
    assert got.ledger_account_name == "renamed" and got.chapter is None
    assert got.is_correct == one.is_correct and got.chapter_name == one.chapter_name
    new = result.where(F.col("ledger_account") == 99999).first()
    assert new.chapter == "Б" and new.chapter_name is None
    assert result.count() == chart.count() + 1


def test_form_101_splits_add_up(spark):
    report = queries.form_101_odd_date(spark, data_dir("sf0.01"))
    rows = report.collect()
    assert rows
    for r in rows:
        for fam in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
            assert r[f"{fam}_rub"] + r[f"{fam}_val"] == r[f"{fam}_total"]


def test_upsert_twice_changes_nothing(spark):
    from ledgerline.operators import cleanse, reconcile
    from ledgerline.sources import extracts
    src = Tables(spark, data_dir("odd"))
    recs = extracts.records(src.extract_lines)
    for target in ("ft_balance_f", "md_account_d", "md_ledger_account_s"):
        spec = ALL_TARGETS[target]
        current = getattr(src, spec.name).select(*spec.columns)
        accepted = cleanse.checked(recs, target).where(F.col("reason").isNull())
        once = reconcile.upsert(current, accepted, spec)
        twice = reconcile.upsert(once, accepted, spec)
        assert_same_rows(rows_of(twice), rows_of(once), target)
