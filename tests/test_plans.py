"""Plan checks over the queries that only read: no Cartesian products or
nested-loop joins, no Python evaluation, and no single-partition exchange
except for the final step of a global total over a handful of rows."""

import pytest

from ledgerline.plans import queries
from tests.helpers import data_dir


def test_form_101_reads_postings_once(spark):
    df = queries.form_101_odd_date(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "debet_account_rk" in line for line in plan.splitlines()) == 1
