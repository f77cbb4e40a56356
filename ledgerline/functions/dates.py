"""Parsing date text of extract files.

Three formats occur: day.month.year, day-month-year and year-month-day. Day
and month may lack zero padding; the year has exactly four digits. Text that
does not match, or names an impossible day, gives NULL and never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_PATTERNS = {
    "dmy.": (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", 3, 2, 1),
    "dmy-": (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", 3, 2, 1),
    "ymd": (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 1, 2, 3),
}


def parse_date(text: Column, fmt: str) -> Column:
    """Date of ``text`` in format ``fmt`` ('dmy.', 'dmy-' or 'ymd')."""
    regex, yi, mi, di = _PATTERNS[fmt]
    y = F.regexp_extract(text, regex, yi)
    m = F.regexp_extract(text, regex, mi)
    d = F.regexp_extract(text, regex, di)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(text.rlike(regex), F.try_to_date(iso, "yyyy-MM-dd"))


def month_start(c: Column) -> Column:
    return F.trunc(c, "MM")


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date, whatever the session
    time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
