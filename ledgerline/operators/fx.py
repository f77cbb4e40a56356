"""Currency conversion lookups over the exchange-rate dimension.

Rates carry a validity range ``[data_actual_date, data_actual_end_date)``:
the end is the next range's start, and a NULL end is open. Lookups are
expanded to one row per currency and day of the requested window, which
bounds their size by the number of currencies times the window's days, so
they are broadcast to the join instead of shuffling the large side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.temporal import expand_to_days, latest_per_key, lit_date, valid_on

# Upper bound on distinct currencies (ISO 4217 lists fewer than 300), used to
# bound the size of per-day rate lookups before broadcasting them.
MAX_CURRENCIES = 300
MAX_BROADCAST_ROWS = 2_000_000


def _maybe_broadcast(df: DataFrame, days: int) -> DataFrame:
    return F.broadcast(df) if days * MAX_CURRENCIES <= MAX_BROADCAST_ROWS else df


def rates_starting_on(rates: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """(currency_rk, on_date, rate) for rates whose range starts on a day of
    ``[lo, hi]``; the exact-date policy of the turnover mart."""
    r = (rates.where(F.col("data_actual_date").between(lit_date(lo), lit_date(hi)))
         .select("currency_rk", F.col("data_actual_date").alias("on_date"),
                 F.col("reduced_cource").alias("rate")))
    r = latest_per_key(r, ["currency_rk", "on_date"], ["rate"])
    return _maybe_broadcast(r, (hi - lo).days + 1)


def rates_in_force(rates: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """(currency_rk, on_date, rate) for every day of ``[lo, hi]`` that some
    rate covers; where ranges overlap the latest start wins."""
    r = rates.where(F.col("data_actual_date") <= lit_date(hi)).where(
        F.col("data_actual_end_date").isNull() | (F.col("data_actual_end_date") > lit_date(lo)))
    days = expand_to_days(r, "data_actual_date", "data_actual_end_date", lo, hi, end_inclusive=False)
    days = days.select("currency_rk", "on_date", "data_actual_date", F.col("reduced_cource").alias("rate"))
    best = latest_per_key(days, ["currency_rk", "on_date"], ["data_actual_date", "rate"])
    return _maybe_broadcast(best.select("currency_rk", "on_date", "rate"), (hi - lo).days + 1)


def rate_in_force_on(rates: DataFrame, day: dt.date) -> DataFrame:
    """(currency_rk, rate) in force on one day; latest start wins."""
    r = valid_on(rates, day, end_inclusive=False).select(
        "currency_rk", "data_actual_date", F.col("reduced_cource").alias("rate"))
    best = latest_per_key(r, ["currency_rk"], ["data_actual_date", "rate"])
    return F.broadcast(best.select("currency_rk", "rate"))
