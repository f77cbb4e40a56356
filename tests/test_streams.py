"""Streams kept up as data lands: run events appended and compacted, extract
files in any order. Events and lines are made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerline.operators.cleanse import checked
from ledgerline.operators.reconcile import upsert, upsert_in_any_order, with_sources
from ledgerline.operators.runlog import run_history
from ledgerline.schemas import ALL_TARGETS
from ledgerline.sources.extracts import records
from ledgerline.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir, rows_of


def test_files_in_any_order_give_the_table_of_name_order(spark):
    src = Tables(spark, data_dir("odd"))
    for target in ("ft_balance_f", "md_ledger_account_s", "md_currency_d"):
        spec = ALL_TARGETS[target]
        table = getattr(src, spec.name).select(*spec.columns)
        rows = checked(records(src.extract_lines), target).where("reason is null").cache()
        files = [r.file_name for r in rows.select("file_name").distinct().collect()]
        random.Random(1).shuffle(files)
        got = with_sources(table, spec)
        for name in [*files, files[0]]:
            got = upsert_in_any_order(got, rows.where(F.col("file_name") == name), spec)
        assert_same_rows(rows_of(got.select(*spec.columns)), rows_of(upsert(table, rows, spec)), target)
        rows.unpersist()
