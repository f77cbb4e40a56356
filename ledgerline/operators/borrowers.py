"""Borrowers that stand or fall together, and what they owe as a group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.money import money, sum_money, zero_money
from ledgerline.operators.graph import connected_components, saved
from ledgerline.operators.temporal import lit_date

SHARED = ("deal_rk", "account_rk", "agreement_rk")


def client_links(deals: DataFrame) -> DataFrame:
    """Links (a, b) between clients that were ever given the same deal, account or
    agreement: each client of such a thing is linked to the smallest one, so the number
    of links grows with the rows, however many clients share it."""
    held = deals.select("client_rk", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("rk")) for c in SHARED])).alias("thing")).select(
        "client_rk", "thing.kind", "thing.rk").where("client_rk is not null and rk is not null").distinct()
    # Most things have one client; only the others take part in the join.
    shared = held.groupBy("kind", "rk").agg(F.min("client_rk").alias("b"), F.max("client_rk").alias("last")).where("b < last")
    return held.join(shared, ["kind", "rk"]).where("client_rk > b").select(F.col("client_rk").alias("a"), "b").distinct()


def debt_on(deals: DataFrame, day: dt.date) -> DataFrame:
    """(client_rk, client_sum) of the clients with deals in force on ``day``. A deal counts once,
    by its version that started last; of several, the one of the larger sum, then
    the smaller client."""
    in_force = deals.where((F.col("effective_from_date") <= lit_date(day)) & F.col("client_rk").isNotNull()
                           & (F.col("effective_to_date").isNull() | (F.col("effective_to_date") >= lit_date(day))))
    latest = in_force.groupBy("deal_rk").agg(
        F.max(F.struct("effective_from_date", "deal_sum", (-F.col("client_rk")).alias("order"), "client_rk")).alias("v"))
    return latest.groupBy(F.col("v.client_rk").alias("client_rk")).agg(sum_money("v.deal_sum").alias("client_sum"))


def connected_borrowers(deals: DataFrame, day: dt.date) -> DataFrame:
    """One row per client: its group, named by the smallest client in it, the group's
    size, and what the client and the group owe on ``day``.

    Clients belong together if a chain of shared deals, accounts or agreements of any
    date connects them. Rows without a client count for nothing; a client without a deal in
    force owes 0.
    """
    groups = connected_components(client_links(deals))
    clients = deals.select("client_rk").where("client_rk is not null").distinct()
    rows = saved(clients.join(groups, F.col("client_rk") == F.col("node"), "left").join(debt_on(deals, day), "client_rk", "left").select(
        "client_rk", F.coalesce("component", "client_rk").alias("group_rk"),
        F.coalesce(F.col("client_sum"), zero_money()).alias("client_sum")))
    totals = rows.groupBy("group_rk").agg(F.count("*").alias("group_clients"), sum_money("client_sum").alias("group_sum"))
    return rows.join(totals, "group_rk").select("client_rk", "group_rk", "group_clients", money("client_sum").alias("client_sum"), "group_sum")
