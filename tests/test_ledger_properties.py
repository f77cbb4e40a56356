"""Turnover and balances against brute-force day-by-day loops on random
small ledgers, plus rerun, partition-count and plan properties."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline.operators.balance import balance_range
from ledgerline.operators.turnover import side_totals, turnover_range
from ledgerline.schemas import ACCOUNT, BALANCE, POSTING, RATE_TABLE
from tests.helpers import assert_same_rows, norm, rows_of

D0 = dt.date(2018, 1, 1)
Q = Decimal("0.00000001")


def day(i):
    return D0 + dt.timedelta(days=i)


def random_ledger(seed, n_accounts=25, n_days=12, n_postings=300):
    rnd = random.Random(seed)
    types = ["А", "П", "А", "П", "A", "X"]
    versions, snaps = [], []
    for a in range(1, n_accounts + 1):
        start = rnd.randint(-3, 4)
        end = start + rnd.randint(0, n_days)
        cur = rnd.choice([1, 2, 3, None])
        versions.append((day(start), day(end), a, f"{30100 + a % 3}810000000{a:08d}", rnd.choice(types),
                         cur or 1, "810"))
        if rnd.random() < 0.3:
            s2 = end + rnd.randint(-2, 4)
            versions.append((day(s2), day(s2 + rnd.randint(0, 5)), a, f"{30100 + a % 3}978000000{a:08d}",
                             rnd.choice(types), rnd.choice([1, 2, 3]), "978"))
        if rnd.random() < 0.85:
            bal = None if rnd.random() < 0.1 else Decimal(rnd.randint(-10**6, 10**6)) / 100
            snaps.append((day(-1), a, cur, bal))
        if rnd.random() < 0.2:
            snaps.append((day(rnd.randint(0, n_days)), a, rnd.choice([1, 2, 3]), Decimal(5)))
    postings = []
    for _ in range(n_postings):
        amt = lambda: None if rnd.random() < 0.05 else Decimal(rnd.randint(-10**5, 10**7)) / 100
        c, d = rnd.randint(1, n_accounts + 3), rnd.randint(1, n_accounts + 3)
        if rnd.random() < 0.05:
            d = c
        postings.append((day(rnd.randint(-1, n_days)), c, d, amt(), amt()))
    postings += postings[:5]
    rates = []
    for cur in (2, 3):
        s = -5
        while s < n_days:
            length = rnd.randint(1, 4)
            end = None if s + length >= n_days else day(s + length + (1 if rnd.random() < 0.1 else 0))
            rates.append((day(s), end, cur, Decimal(rnd.randint(100, 9000)) / 100, "840"))
            s += length
    return versions, snaps, postings, rates


def rate_exact(rates, cur, d):
    hits = [r[3] for r in rates if r[2] == cur and r[0] == d]
    return max(hits) if hits else Decimal(1)


def rate_in_force(rates, cur, d):
    hits = [r for r in rates if r[2] == cur and r[0] <= d and (r[1] is None or d < r[1])]
    return max(hits)[3] if hits else Decimal(1)


def brute_turnover(snaps, postings, rates, lo, hi):
    latest = {}
    for on, a, cur, _ in sorted(snaps, key=lambda s: s[0]):
        latest[a] = cur
    out = {}
    for od, c, d, ca, da in postings:
        if not (lo <= od <= hi):
            continue
        for acct, cr, db in ((c, ca, None), (d, None, da)):
            if acct not in latest:
                continue
            row = out.setdefault((od, acct), [Decimal(0), Decimal(0)])
            if cr is not None:
                row[0] += cr
            if db is not None:
                row[1] += db
    rows = []
    for (od, a), (cr, db) in out.items():
        r = rate_exact(rates, latest[a], od) if latest[a] is not None else Decimal(1)
        rows.append((od, a, cr, (cr * r).quantize(Q), db, (db * r).quantize(Q)))
    return rows, out


def brute_balances(versions, snaps, postings, rates, lo, hi):
    _, turn = brute_turnover(snaps, postings, rates, lo, hi)
    seed = {a: (b or Decimal(0)) for on, a, _, b in snaps if on == lo - dt.timedelta(days=1)}
    prev, rows = {}, []
    d = lo
    while d <= hi:
        cur_rows = {}
        for a in sorted({v[2] for v in versions}):
            valid = [v for v in versions if v[2] == a and v[0] <= d <= v[1]]
            if not valid:
                continue
            v = max(valid, key=lambda x: x[0])
            p = seed.get(a, Decimal(0)) if d == lo else prev.get(a, Decimal(0))
            cr, db = turn.get((d, a), [Decimal(0), Decimal(0)])
            if v[4] == "А":
                b = p + db - cr
            elif v[4] == "П":
                b = p - db + cr
            else:
                b = Decimal(0)
            cur_rows[a] = b
            rows.append((d, a, b, (b * rate_in_force(rates, v[5], d)).quantize(Q)))
        prev = cur_rows
        d += dt.timedelta(days=1)
    return rows


def frames(spark, versions, snaps, postings, rates):
    return (spark.createDataFrame(versions, ACCOUNT.schema), spark.createDataFrame(snaps, BALANCE.schema),
            spark.createDataFrame(postings, POSTING.schema), spark.createDataFrame(rates, RATE_TABLE.schema))


def n(rows):
    return [tuple(norm(x) for x in r) for r in rows]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_turnover_matches_brute_force(spark, seed):
    versions, snaps, postings, rates = random_ledger(seed)
    _, s, p, r = frames(spark, versions, snaps, postings, rates)
    got = turnover_range(p, s, r, day(0), day(10))
    want, _ = brute_turnover(snaps, postings, rates, day(0), day(10))
    assert_same_rows(rows_of(got), n(want), "turnover")


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_balance_matches_day_by_day_loop(spark, seed):
    versions, snaps, postings, rates = random_ledger(seed)
    v, s, p, r = frames(spark, versions, snaps, postings, rates)
    got = balance_range(v, s, side_totals(p), r, day(0), day(10))
    want = brute_balances(versions, snaps, postings, rates, day(0), day(10))
    assert_same_rows(rows_of(got), n(want), "balances")


def test_results_do_not_depend_on_partition_count(spark):
    versions, snaps, postings, rates = random_ledger(7)
    v, s, p, r = frames(spark, versions, snaps, postings, rates)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(balance_range(v, s, side_totals(p.repartition(1)), r, day(0), day(10)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(balance_range(v, s, side_totals(p.repartition(7)), r, day(0), day(10)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many, "partition counts")


def test_mart_plans_stay_in_the_jvm(spark):
    versions, snaps, postings, rates = random_ledger(3)
    v, s, p, r = frames(spark, versions, snaps, postings, rates)
    for df in (turnover_range(p, s, r, day(0), day(10)), balance_range(v, s, side_totals(p), r, day(0), day(10))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_posting_scan(spark, tmp_path):
    versions, snaps, postings, rates = random_ledger(3)
    path = str(tmp_path / "p")
    spark.createDataFrame(postings, POSTING.schema).write.parquet(path)
    p = spark.read.parquet(path)
    v, s, _, r = frames(spark, versions, snaps, postings, rates)
    plan = turnover_range(p, s, r, day(0), day(10))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date" in plan
