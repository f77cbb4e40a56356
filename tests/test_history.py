"""Version histories and overlapping ranges against day-by-day and pairwise models,
on rows made up here."""

import datetime as dt
import random

import pytest

from ledgerline.operators.history import one_history, overlap_counts
from ledgerline.operators.temporal import valid_version_on
from ledgerline.plans import queries
from ledgerline.schemas import ACCOUNT
from tests.helpers import rows_of

DAY = dt.date(2018, 1, 1)


@pytest.fixture(scope="module")
def versions(spark):
    r = random.Random(4)
    rows = {}
    for _ in range(400):
        key, start = r.randrange(60), DAY + dt.timedelta(days=r.randrange(30))
        end = r.choice([dt.date(2999, 12, 31), start + dt.timedelta(days=r.randint(-2, 12)), None])
        rows[key, start] = (start, end, key, "4" * r.randint(5, 6), r.choice("AB"), 1, None)
    return spark.createDataFrame(list(rows.values()), ACCOUNT.schema)


def test_a_history_shows_what_counts_each_day_once(versions):
    told = one_history(versions, "account_rk")
    assert told.columns == versions.columns
    spans = sorted((r.account_rk, r.data_actual_date, r.data_actual_end_date or dt.date.max) for r in told.collect())
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(spans, spans[1:]))
    for day in [*range(0, 45, 4), 200_000]:
        day = DAY + dt.timedelta(days=day)
        on = lambda df: {tuple(r)[2:] for r in valid_version_on(df, "account_rk", day).select(*versions.columns).collect()}
        assert on(told) == on(versions)
    assert sorted(map(str, rows_of(one_history(told, "account_rk")))) == sorted(map(str, rows_of(told)))
    assert one_history(versions.limit(0), "account_rk").count() == 0


def test_overlaps_equal_comparing_all_pairs(spark):
    r = random.Random(7)
    rows = []
    for i in range(900):  # most ranges belong to one key
        start = r.randrange(300)
        rows.append((i, 1 if i < 700 else r.randint(2, 40), DAY + dt.timedelta(days=start), DAY + dt.timedelta(days=start + r.choice([0, 1, 9, 80]))))
    df = spark.createDataFrame(rows, "id int, deal int, first date, last date")
    got = {x.id: x.overlaps for x in overlap_counts(df, ["deal"], "first", "last").collect()}
    assert got == {a[0]: sum(a[1] == b[1] and a[0] != b[0] and a[2] <= b[3] and b[2] <= a[3] for b in rows) for a in rows}
