"""Exact decimal arithmetic for money columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from ledgerline.schemas import MONEY, RATE


def money(c: Column | str) -> Column:
    """Cast to ``decimal(23,8)``; overflow raises under ANSI mode."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def round_money(c: Column) -> Column:
    """Round half up to 8 decimals and store as ``decimal(23,8)``."""
    return F.round(c, 8).cast(MONEY)


def times_rate(amount: Column, rate: Column) -> Column:
    """``amount * rate`` rounded half up to 8 decimals; a missing rate
    counts as 1. Both factors are brought to their declared precision first
    so that the product is exact ((23,8) x (14,8) fits in (38,16))."""
    return round_money(money(amount) * F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE)))


def sum_money(c: Column | str) -> Column:
    """Sum of a money column, back in ``decimal(23,8)``."""
    c = F.col(c) if isinstance(c, str) else c
    return money(F.sum(c))


def zero_money() -> Column:
    return F.lit(Decimal(0)).cast(MONEY)


def thousands(c: Column) -> Column:
    """``c / 1000`` rounded half up to 8 decimals."""
    return round_money(money(c) * F.lit(Decimal("0.001")))
