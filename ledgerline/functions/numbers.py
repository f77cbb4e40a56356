"""Parsing numeric text of extract files."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerline.schemas import EXACT

NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """Exact ``decimal(38,8)`` of text made of an optional sign, digits and
    optional decimals; anything else gives NULL."""
    return F.when(text.rlike(NUMBER_RE), text.try_cast(EXACT))


def parse_long(text: Column) -> Column:
    """Integral key text as bigint; anything else gives NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def currency_code_integer(text: Column) -> Column:
    """Text of the integer part of a numeric currency code: '643.0' gives
    '643', '036' gives '36'. NULL for NULL or non-numeric text."""
    num = parse_decimal(text)
    whole = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num))
    return whole.cast("string")
