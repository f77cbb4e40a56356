"""Daily account balances rolled forward from opening snapshots and turnover.

For an account valid on day d (its latest-starting valid version gives the
type and currency):

* asset ('А'):     balance(d) = prev + debit - credit
* liability ('П'): balance(d) = prev - debit + credit
* any other type:  balance(d) = 0

where prev is the balance of d - 1 if the account was valid then, else 0,
and on the first day of the range the opening (seed) balance. The range
version does not loop over days: a balance is a running sum of signed
turnover within a segment of consecutive valid days with a known type, so
all days are computed by one window per account. Everything the window needs
(validity, turnover, seed, whether the snapshot table knows the account) is
brought together by a single shuffle on ``account_rk``; turnover is
pre-aggregated per day and account before it, so hot accounts cost one row
per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.functions.money import money, times_rate, zero_money
from ledgerline.operators.fx import rate_in_force_on, rates_in_force
from ledgerline.operators.spread import dealt
from ledgerline.operators.temporal import as_date, expand_to_days, latest_per_key, lit_date, valid_on
from ledgerline.schemas import ASSET, LIABILITY, MONEY


def opening_balances(snapshots: DataFrame, rates: DataFrame, day: dt.date) -> DataFrame:
    """Seed rows of the balance mart for ``day`` from the snapshots dated
    that day, valued at the rate in force that day (none: 1)."""
    day = as_date(day)
    s = snapshots.where(F.col("on_date") == lit_date(day)).select("on_date", "account_rk", "currency_rk", "balance_out")
    j = s.join(rate_in_force_on(rates, day), "currency_rk", "left")
    return j.select("on_date", "account_rk", money("balance_out").alias("balance_out"),
                    times_rate(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"))


def _signed(type_col, debit, credit):
    return (F.when(type_col == ASSET, debit - credit)
            .when(type_col == LIABILITY, credit - debit)
            .otherwise(zero_money()))


def account_days(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """(account_rk, on_date, v) for each day of ``[lo, hi]`` an account is
    valid, v = struct(data_actual_date, char_type, currency_rk) of one valid
    version; the caller keeps the greatest v per day."""
    a = accounts.where(F.col("data_actual_date") <= lit_date(hi)).where(
        F.col("data_actual_end_date") >= lit_date(lo))
    days = expand_to_days(a, "data_actual_date", "data_actual_end_date", lo, hi)
    return days.select("account_rk", "on_date",
                       F.struct("data_actual_date", "char_type", "currency_rk").alias("v"))


def balance_range(accounts: DataFrame, snapshots: DataFrame, totals: DataFrame, rates: DataFrame,
                  lo: dt.date, hi: dt.date, rate_date: dt.date | None = None,
                  seed: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Balance mart for every day of ``[lo, hi]``.

    ``totals`` has one row per day and account with its ``debet_amount`` and
    ``credit_amount``: turnover mart rows, or ``side_totals`` of postings.
    ``snapshots`` decides which accounts have turnover (totals count only
    for accounts the snapshot table knows, as in the turnover mart) and,
    unless ``seed`` is given, supplies the opening balances: its rows dated
    ``lo - 1``. ``seed`` (account_rk, balance_out) replaces them, e.g. with
    the mart's own rows of ``lo - 1`` when a range is resumed or restated.
    Rouble values use the rate in force on each day, or on ``rate_date`` for
    every day when given. ``extra`` names more columns to return: the ``rate``
    (NULL if none is in force), the ``char_type`` and ``currency_rk`` of the
    version that counts on the day, what was ``moved``: the signed turnover, or
    ``seg``, a number of the account's days in a row that balances are carried over.
    """
    lo, hi = as_date(lo), as_date(hi)
    seed_day = lo - dt.timedelta(days=1)
    none_m = F.lit(None).cast(MONEY)
    none_v = F.lit(None).cast("struct<data_actual_date:date,char_type:string,currency_rk:bigint>")

    days = account_days(accounts, lo, hi).select(
        "account_rk", "on_date", "v", none_m.alias("debit"), none_m.alias("credit"),
        none_m.alias("seed"), F.lit(0).alias("known"))
    moves = totals.where(F.col("on_date").between(lit_date(lo), lit_date(hi))).select(
        "account_rk", "on_date", none_v.alias("v"), F.col("debet_amount").alias("debit"),
        F.col("credit_amount").alias("credit"), none_m.alias("seed"), F.lit(0).alias("known"))
    # Snapshot rows: a flag per account that the snapshot table knows it, and
    # the seed balance placed on the first day of the range.
    if seed is None:
        is_seed = F.col("on_date") == lit_date(seed_day)
        snaps = snapshots.select(
            "account_rk", F.when(is_seed, lit_date(lo)).alias("on_date"),
            none_v.alias("v"), none_m.alias("debit"), none_m.alias("credit"),
            F.when(is_seed, money("balance_out")).alias("seed"), F.lit(1).alias("known"))
    else:
        snaps = snapshots.select(
            "account_rk", F.lit(None).cast("date").alias("on_date"), none_v.alias("v"),
            none_m.alias("debit"), none_m.alias("credit"), none_m.alias("seed"), F.lit(1).alias("known"))
        snaps = snaps.unionByName(seed.select(
            "account_rk", lit_date(lo).alias("on_date"), none_v.alias("v"), none_m.alias("debit"),
            none_m.alias("credit"), money("balance_out").alias("seed"), F.lit(0).alias("known")))

    per_day = (dealt(days.unionByName(moves).unionByName(snaps), accounts.count() * ((hi - lo).days + 1), "account_rk")
               .groupBy("account_rk", "on_date")
               .agg(F.max("v").alias("v"), F.sum("debit").alias("debit"), F.sum("credit").alias("credit"),
                    F.sum("seed").alias("seed"), F.max("known").alias("known")))

    acct = Window.partitionBy("account_rk")
    by_day = acct.orderBy("on_date")
    typ = F.col("v.char_type")
    known_type = typ.isin(ASSET, LIABILITY)
    in_snapshots = F.max("known").over(acct) == 1
    debit = F.when(in_snapshots, F.coalesce(money("debit"), zero_money())).otherwise(zero_money())
    credit = F.when(in_snapshots, F.coalesce(money("credit"), zero_money())).otherwise(zero_money())
    moved = _signed(typ, debit, credit)
    step = moved + F.when(
        (F.col("on_date") == lit_date(lo)) & known_type, F.coalesce(money("seed"), zero_money())
    ).otherwise(zero_money())

    kept = [money(moved).alias("moved")] if "moved" in extra else []
    rows = per_day.select("account_rk", "on_date", "v", step.alias("step"), known_type.alias("kt"), *kept)
    rows = rows.where(F.col("v").isNotNull())
    prev_day = F.lag("on_date").over(by_day)
    prev_kt = F.lag("kt").over(by_day)
    brk = prev_day.isNull() | (F.datediff("on_date", prev_day) != 1) | ~prev_kt | ~F.col("kt")
    rows = rows.withColumn("brk", brk.cast("int"))
    # A segment's sum is the account's less what came before the segment, so that
    # one order of the rows, by day, serves all windows.
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"seg": F.sum("brk").over(so_far), "total": F.sum("step").over(so_far)})
    before = F.last(F.when(F.col("brk") == 1, F.col("total") - F.col("step")), ignorenulls=True).over(so_far)
    rows = rows.withColumn("balance_out", F.when(F.col("kt"), money(F.col("total") - before)).otherwise(zero_money()))

    if rate_date is None:
        lookup = rates_in_force(rates, lo, hi)
        out = rows.select("on_date", "account_rk", "balance_out", "v.currency_rk", "v.char_type", *[c for c in ("moved", "seg") if c in extra])
        out = out.join(lookup, ["currency_rk", "on_date"], "left")
    else:
        lookup = rate_in_force_on(rates, as_date(rate_date))
        out = rows.select("on_date", "account_rk", "balance_out", "v.currency_rk", "v.char_type", *[c for c in ("moved", "seg") if c in extra])
        out = out.join(lookup, ["currency_rk"], "left")
    return out.select("on_date", "account_rk", "balance_out",
                      times_rate(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"), *extra)


def balance_day(accounts: DataFrame, previous: DataFrame, turnover: DataFrame, rates: DataFrame,
                day: dt.date) -> DataFrame:
    """One roll-forward step: balances of ``day`` from the previous day's
    mart rows (``previous``: account_rk, balance_out) and the day's turnover
    mart rows. Accounts valid on ``day`` get a row; a missing previous row
    counts as 0."""
    day = as_date(day)
    valid = latest_per_key(
        valid_on(accounts, day).select("account_rk", "data_actual_date", "char_type", "currency_rk"),
        ["account_rk"], ["data_actual_date"])
    prev = previous.select("account_rk", F.col("balance_out").alias("prev"))
    t = turnover.where(F.col("on_date") == lit_date(day)).select("account_rk", "debet_amount", "credit_amount")
    j = valid.join(prev, "account_rk", "left").join(t, "account_rk", "left")
    p = F.coalesce(money("prev"), zero_money())
    d = F.coalesce(money("debet_amount"), zero_money())
    c = F.coalesce(money("credit_amount"), zero_money())
    bal = money(F.when(F.col("char_type") == ASSET, p + d - c)
                .when(F.col("char_type") == LIABILITY, p - d + c).otherwise(zero_money()))
    j = j.select(lit_date(day).alias("on_date"), "account_rk", bal.alias("balance_out"), "currency_rk")
    j = j.join(rate_in_force_on(rates, day), "currency_rk", "left")
    return j.select("on_date", "account_rk", "balance_out",
                    times_rate(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"))
