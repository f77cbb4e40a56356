"""Point-in-time views of dated (type-2) dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def lit_date(day: dt.date | str) -> Column:
    return F.lit(as_date(day))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (compared
    left to right). A single grouped aggregate, so map-side partial
    aggregation absorbs keys with many rows; remaining ties are broken by
    the row's own values, which keeps the result deterministic."""
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                          *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def valid_on(dim: DataFrame, day: dt.date | str, start: str = "data_actual_date",
             end: str = "data_actual_end_date", end_inclusive: bool = True) -> DataFrame:
    """Rows valid on ``day``: start <= day and day <= end (or day < end when
    the end is exclusive); a NULL end is open."""
    d = lit_date(day)
    ends_after = (F.col(end) >= d) if end_inclusive else (F.col(end) > d)
    return dim.where((F.col(start) <= d) & (F.col(end).isNull() | ends_after))


def valid_version_on(dim: DataFrame, key: str, day: dt.date | str,
                     start: str = "data_actual_date", end: str = "data_actual_end_date") -> DataFrame:
    """The one version per key valid on ``day`` (ends inclusive); among
    several valid versions the latest start wins."""
    return latest_per_key(valid_on(dim, day, start, end), [key], [start])


def version_as_of(dim: DataFrame, key: str, day: dt.date | str,
                  start: str = "data_actual_date") -> DataFrame:
    """One version per key: the latest starting on or before ``day``, else
    the latest overall."""
    d = lit_date(day)
    return latest_per_key(dim, [key], [F.col(start) <= d, F.col(start)])


def expand_to_days(df: DataFrame, start: str, end: str, lo: dt.date, hi: dt.date,
                   end_inclusive: bool = True, out: str = "on_date") -> DataFrame:
    """One row per day of ``[lo, hi]`` that the row's range covers. A NULL
    end is open. Rows outside the window produce nothing."""
    last = F.col(end) if end_inclusive else F.date_sub(F.col(end), 1)
    first_day = F.greatest(F.col(start), lit_date(lo))
    last_day = F.least(F.coalesce(last, lit_date(hi)), lit_date(hi))
    days = F.when(first_day <= last_day, F.sequence(first_day, last_day))
    return df.select("*", F.explode(days).alias(out))


def period_slice(df: DataFrame, start: dt.date, end: dt.date, accounts: list[int] | None = None,
                 day_col: str = "on_date") -> DataFrame:
    """Rows of ``[start, end]`` (inclusive), optionally only of the listed
    accounts, in day then account order."""
    out = df.where(F.col(day_col).between(lit_date(start), lit_date(end)))
    if accounts is not None:
        out = out.where(F.col("account_rk").isin(*accounts))
    return out.orderBy(day_col, "account_rk")
