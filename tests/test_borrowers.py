"""Borrower groups against a model that merges sets of clients, on deals made up here."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from ledgerline.operators.borrowers import connected_borrowers
from ledgerline.plans import queries
from ledgerline.schemas import DEAL
from tests.helpers import data_dir, rows_of

DAY = dt.date(2023, 6, 30)


def model(deals):
    """{client: (group, size, own sum, group sum)}"""
    deals = [d for d in deals if d.client_rk is not None]
    group = {d.client_rk: {d.client_rk} for d in deals}
    first = {}
    for d in deals:
        for kind in ("deal_rk", "account_rk", "agreement_rk"):
            if d[kind] is None:
                continue
            a, b = group[first.setdefault((kind, d[kind]), d.client_rk)], group[d.client_rk]
            if a is not b:
                a |= b
                for client in b:
                    group[client] = a
    versions = defaultdict(list)
    for d in deals:
        if d.effective_from_date and d.effective_from_date <= DAY and (d.effective_to_date is None or d.effective_to_date >= DAY):
            versions[d.deal_rk].append((d.effective_from_date, d.deal_sum is not None, d.deal_sum or 0, -d.client_rk))
    owed = defaultdict(Decimal)
    for rows in versions.values():
        _, _, amount, client = max(rows)
        owed[-client] += amount
    return {c: (min(g), len(g), owed[c], sum(owed[x] for x in g)) for c, g in group.items()}


def test_groups_equal_merging_sets(spark):
    r = random.Random(11)
    some = lambda n: r.choice([None, r.randrange(n)])
    rows = []
    for _ in range(500):
        start = DAY + dt.timedelta(days=r.randint(-9, 3))
        rows.append((r.randrange(400), None, None, r.choice([None, Decimal(r.randrange(90))]), some(400), some(900), some(900),
                     None, None, None, None, start, r.choice([None, start + dt.timedelta(days=5)])))
    # A chain, each client sharing an account with the next, and an agreement that 300 clients share.
    rows += [(1000 + i, None, None, Decimal(1), 1000 + (i + 1) // 2, 5000 + i // 2, None, None, None, None, None, DAY, None) for i in range(80)]
    rows += [(2000 + i, None, None, Decimal(2), 2000 + i, None, 7, None, None, None, None, DAY, None) for i in range(300)]
    deals = spark.createDataFrame(rows + rows[:50], DEAL.schema)
    got = {x.client_rk: tuple(x)[1:] for x in connected_borrowers(deals, DAY).collect()}
    assert got == model(deals.collect())
    assert connected_borrowers(deals.limit(0), DAY).count() == 0


def test_groups_of_the_given_deals(spark):
    for name in ("sf0.001", "odd"):
        df = queries.connected_borrowers(spark, data_dir(name))
        deals = spark.read.parquet(f"{data_dir(name)}/loan_deals.parquet").collect()
        assert {x.client_rk: tuple(x)[1:] for x in df.collect()} == model(deals)
        assert len(rows_of(df)) == df.select("client_rk").distinct().count()
