"""Form 101: the monthly trial balance per ledger chapter, five-character
ledger account and account type, with opening balance, debit and credit
turnover and closing balance in roubles, each split into rouble accounts,
foreign-currency accounts and all, plus a thousands twin of every measure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.money import money, thousands, zero_money
from ledgerline.operators.spread import dealt
from ledgerline.operators.temporal import as_date, latest_per_key, lit_date
from ledgerline.schemas import (ASSET, FORM_101_FAMILIES, FORM_101_SPLITS, LEDGER_PREFIX_LEN,
                                LIABILITY, MONEY, ROUBLE_CODES)


def reporting_period(report_date: dt.date | str) -> tuple[dt.date, dt.date]:
    """(from_date, to_date): the first day of the month before the report
    date through the day before it. A report date other than the 1st gives
    a period longer than a month."""
    r = as_date(report_date)
    first_this = r.replace(day=1)
    prev_month_last = first_this - dt.timedelta(days=1)
    return prev_month_last.replace(day=1), r - dt.timedelta(days=1)


def ledger_prefix(account_number) -> F.Column:
    return F.substring(account_number, 1, LEDGER_PREFIX_LEN)


def currency_split(code) -> F.Column:
    """'rub' for rouble codes, 'val' for other non-NULL codes, NULL else."""
    return F.when(code.isin(*ROUBLE_CODES), F.lit("rub")).when(code.isNotNull(), F.lit("val"))


def currency_split_totals(df: DataFrame, keys: list[str], measures: list[str],
                          split_col: str = "split") -> DataFrame:
    """Per key: each measure summed three ways in one aggregate - over rows
    whose split is 'rub', over 'val' rows, and over all rows - as
    ``<measure>_rub``, ``<measure>_val`` and ``<measure>_total``; an empty
    sum is 0."""
    aggs = []
    for m in measures:
        for split in FORM_101_SPLITS:
            val = F.col(m) if split == "total" else F.when(F.col(split_col) == split, F.col(m))
            aggs.append(F.coalesce(money(F.sum(val)), zero_money()).alias(f"{m}_{split}"))
    return df.groupBy(*keys).agg(*aggs)


def ledger_as_of(ledger: DataFrame, day: dt.date) -> DataFrame:
    """(ledger_account as text, chapter, ledger_account_name) of the chart
    version starting latest on or before ``day``, else the latest. The chart
    of accounts is bounded by the count of five-digit ledger numbers, so it
    is broadcast."""
    led = ledger.select(F.col("ledger_account").cast("string").alias("ledger_key"), "start_date",
                        "chapter", "ledger_account_name")
    best = latest_per_key(led, ["ledger_key"], [F.col("start_date") <= lit_date(day), F.col("start_date")])
    return F.broadcast(best.select("ledger_key", "chapter", "ledger_account_name"))


def form_101(accounts: DataFrame, ledger: DataFrame, balances: DataFrame, turnover: DataFrame,
             report_date: dt.date | str) -> DataFrame:
    """The report for ``report_date``.

    ``balances`` are balance mart rows (on_date, account_rk, balance_out_rub)
    that include the day before the period, seed rows included; ``turnover``
    are turnover mart rows. Every account of ``accounts`` counts once, by its
    version starting latest on or before the period end (else its latest),
    dormant accounts included.
    """
    lo, hi = reporting_period(report_date)
    before = lo - dt.timedelta(days=1)
    none_m = F.lit(None).cast(MONEY)
    vstruct = "struct<o0:boolean,o1:date,account_number:string,char_type:string,currency_code:string>"

    versions = accounts.select(
        "account_rk",
        F.struct((F.col("data_actual_date") <= lit_date(hi)).alias("o0"), F.col("data_actual_date").alias("o1"),
                 "account_number", "char_type", "currency_code").alias("v"),
        none_m.alias("balance_in"), none_m.alias("turn_deb"), none_m.alias("turn_cre"), none_m.alias("balance_out"))
    bal = balances.where(F.col("on_date").isin(lit_date(before), lit_date(hi))).select(
        "account_rk", F.lit(None).cast(vstruct).alias("v"),
        F.when(F.col("on_date") == lit_date(before), money("balance_out_rub")).alias("balance_in"),
        none_m.alias("turn_deb"), none_m.alias("turn_cre"),
        F.when(F.col("on_date") == lit_date(hi), money("balance_out_rub")).alias("balance_out"))
    # Other days count as NULL instead of being filtered out: so the plan below
    # stays the one that balances are rolled forward from, and runs once for both.
    in_period = F.col("on_date").between(lit_date(lo), lit_date(hi))
    turn = turnover.select(
        "account_rk", F.lit(None).cast(vstruct).alias("v"), none_m.alias("balance_in"),
        F.when(in_period, money("debet_amount_rub")).alias("turn_deb"),
        F.when(in_period, money("credit_amount_rub")).alias("turn_cre"),
        none_m.alias("balance_out"))

    per_account = (dealt(versions.unionByName(bal).unionByName(turn), accounts.count() * ((hi - lo).days + 1), "account_rk")
                   .groupBy("account_rk")
                   .agg(F.max("v").alias("v"), *[F.sum(f).alias(f) for f in FORM_101_FAMILIES])
                   .where(F.col("v").isNotNull()))
    per_account = per_account.select(
        ledger_prefix(F.col("v.account_number")).alias("ledger_account"),
        F.col("v.char_type").alias("characteristic"),
        currency_split(F.col("v.currency_code")).alias("split"),
        *FORM_101_FAMILIES)
    with_ledger = per_account.join(ledger_as_of(ledger, hi),
                                   per_account["ledger_account"] == F.col("ledger_key"), "left")

    grouped = currency_split_totals(with_ledger, ["chapter", "ledger_account", "characteristic"],
                                    list(FORM_101_FAMILIES))

    cols = [lit_date(lo).alias("from_date"), lit_date(hi).alias("to_date"),
            "chapter", "ledger_account", "characteristic"]
    for fam in FORM_101_FAMILIES:
        for split in FORM_101_SPLITS:
            name = f"{fam}_{split}"
            cols += [F.col(name), thousands(F.col(name)).alias(f"r_{name}")]
    return grouped.select(*cols)


def rouble_identity(report: DataFrame) -> DataFrame:
    """Per report row: the closing rouble balance expected from the opening
    balance and the period's rouble turnover, and the difference from the
    reported closing balance. Asset rows add debit minus credit, liability
    rows subtract it; other types give NULL."""
    sign = F.when(F.col("characteristic") == ASSET, F.lit(1)).when(F.col("characteristic") == LIABILITY, F.lit(-1))
    expected = money(F.col("balance_in_rub") + sign * (F.col("turn_deb_rub") - F.col("turn_cre_rub")))
    return report.select("from_date", "to_date", "chapter", "ledger_account", "characteristic",
                         expected.alias("expected_rub"),
                         money(F.col("balance_out_rub") - expected).alias("diff_rub"))
