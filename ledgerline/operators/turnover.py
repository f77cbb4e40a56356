"""Daily account turnover from double-entry postings.

A posting credits one account and debits another, each with its own amount.
Each posting is split into its two legs in a single scan. Legs are dealt out by
day and account before they are summed: a task then holds only its share of the
sums, not one for nearly every leg of the file it reads, and a settlement account
on a tenth of all postings is spread over as many tasks as there are days. Only
then are totals joined to the accounts the snapshot table knows and converted
to roubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.money import money, sum_money, times_rate, zero_money
from ledgerline.operators.fx import rates_in_force, rates_starting_on
from ledgerline.operators.spread import dealt
from ledgerline.operators.temporal import latest_per_key, lit_date
from ledgerline.schemas import MONEY


def posting_legs(postings: DataFrame) -> DataFrame:
    """One row per side of each posting: (oper_date, account_rk,
    credit_amount, debet_amount, credit_n, debet_n), the other side's amount
    NULL. A posting with one account on both sides gives two legs."""
    none = F.lit(None).cast(MONEY)
    credit = F.struct(F.col("credit_account_rk").alias("account_rk"),
                      money("credit_amount").alias("credit_amount"), none.alias("debet_amount"),
                      F.lit(1).alias("credit_n"), F.lit(0).alias("debet_n"))
    debit = F.struct(F.col("debet_account_rk").alias("account_rk"), none.alias("credit_amount"),
                     money("debet_amount").alias("debet_amount"),
                     F.lit(0).alias("credit_n"), F.lit(1).alias("debet_n"))
    return postings.select("oper_date", F.inline(F.array(credit, debit)))


def in_span(postings: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    if lo is not None:
        postings = postings.where(F.col("oper_date") >= lit_date(lo))
    if hi is not None:
        postings = postings.where(F.col("oper_date") <= lit_date(hi))
    return postings


def side_totals(postings: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Per day and account: summed credit and debit amounts (NULL amounts
    skipped, an empty side 0) and the number of legs on each side."""
    postings = in_span(postings, lo, hi)
    legs = posting_legs(postings)
    if not postings.isStreaming:  # a stream deals its rows out itself
        legs = dealt(legs, postings.count(), "oper_date", "account_rk")
    return (legs.groupBy(F.col("oper_date").alias("on_date"), "account_rk")
            .agg(F.coalesce(sum_money("credit_amount"), zero_money()).alias("credit_amount"),
                 F.coalesce(sum_money("debet_amount"), zero_money()).alias("debet_amount"),
                 F.sum("credit_n").cast("bigint").alias("credit_postings"),
                 F.sum("debet_n").cast("bigint").alias("debet_postings")))


def snapshot_currency(snapshots: DataFrame) -> DataFrame:
    """(account_rk, currency_rk) of each account's latest snapshot by date;
    every account the snapshot table knows gets a row."""
    return latest_per_key(snapshots.select("account_rk", "on_date", "currency_rk"),
                          ["account_rk"], ["on_date"]).select("account_rk", "currency_rk")


def turnover_amounts(postings: DataFrame, snapshots: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Turnover in account currency for accounts known to the snapshot
    table: (on_date, account_rk, currency_rk, credit_amount, debet_amount)."""
    totals = side_totals(postings, lo, hi).drop("credit_postings", "debet_postings")
    return totals.join(snapshot_currency(snapshots), "account_rk", "inner")


def convert_turnover(amounts: DataFrame, rates: DataFrame, lo: dt.date, hi: dt.date,
                     rate_policy: str = "exact") -> DataFrame:
    """Adds the rouble columns. ``exact`` uses only a rate whose range starts
    on the row's day; ``as_of`` uses the rate in force that day. No rate, or
    no currency, converts at 1."""
    if rate_policy == "exact":
        lookup = rates_starting_on(rates, lo, hi)
    elif rate_policy == "as_of":
        lookup = rates_in_force(rates, lo, hi)
    else:
        raise ValueError(f"unknown rate policy {rate_policy!r}")
    j = amounts.join(lookup, ["currency_rk", "on_date"], "left")
    return j.select("on_date", "account_rk",
                    "credit_amount", times_rate(F.col("credit_amount"), F.col("rate")).alias("credit_amount_rub"),
                    "debet_amount", times_rate(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"))


def turnover_range(postings: DataFrame, snapshots: DataFrame, rates: DataFrame,
                   lo: dt.date, hi: dt.date, rate_policy: str = "exact") -> DataFrame:
    """Turnover mart for every day of ``[lo, hi]`` in one plan: a row per day
    and account with a posting that day that the snapshot table knows."""
    return convert_turnover(turnover_amounts(postings, snapshots, lo, hi), rates, lo, hi, rate_policy)


def daily_turnover(postings: DataFrame, snapshots: DataFrame, rates: DataFrame, day: dt.date,
                   rate_policy: str = "exact") -> DataFrame:
    """Turnover mart rows of a single day."""
    return turnover_range(postings, snapshots, rates, day, day, rate_policy)
