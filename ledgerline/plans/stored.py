"""Loaded tables in the warehouse, written in proportion to what changes.

Rows are stored by the month of the table's date and, within it, by a hash of their
key, in so many buckets that a slice stays of moderate size. A key has one slice, so
an extract is merged with the slices that its own keys fall into; the others keep
their files. The number of buckets is chosen when a table is first stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.reconcile import backfill_missing, upsert
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import TableSpec

SLICE = "_slice"
ROWS_PER_SLICE = 4_000_000


def placed(rows: DataFrame, spec: TableSpec, buckets: int) -> DataFrame:
    """``rows`` with the slice that each is stored in."""
    month = F.coalesce(F.date_format(spec.dated_by, "yyyy-MM"), F.lit("undated"))
    bucket = F.pmod(F.xxhash64(*(spec.keys or spec.columns)), F.lit(buckets))
    return rows.withColumn(SLICE, F.concat_ws(".", month, bucket))


def buckets_of(wh: Warehouse, spec: TableSpec) -> int | None:
    """In how many buckets a month is stored; None if the table isn't stored so."""
    v = wh.version(spec.name)
    return v.layout.get("buckets") if v else None


def store(wh: Warehouse, spec: TableSpec, rows: DataFrame, count: int) -> None:
    """Writes a whole table of about ``count`` rows."""
    n = 1 + count // ROWS_PER_SLICE
    wh.overwrite(placed(rows, spec, n).hint("rebalance", SLICE), spec.name, [SLICE], {"buckets": n})


def touched(rows: DataFrame, spec: TableSpec, buckets: int) -> list[tuple]:
    """The slices that ``rows`` fall into: as many as the table's months and buckets
    at most."""
    return [tuple(r) for r in placed(rows, spec, buckets).select(SLICE).distinct().collect()]


def merge(wh: Warehouse, spec: TableSpec, incoming: DataFrame, current: DataFrame, count: int,
          combine: Callable[[DataFrame, DataFrame, TableSpec], DataFrame] = upsert) -> None:
    """Upserts ``incoming`` (rows as for ``upsert``, read more than once) into the
    table. ``current`` and ``count`` are its rows and their number if it isn't stored
    by slices yet."""
    n = buckets_of(wh, spec)
    if n is None:
        store(wh, spec, combine(current, incoming, spec), count)
        return
    since = wh.version(spec.name).number
    slices = touched(incoming, spec, n)
    before = wh.read(spec.name, slices=slices)
    wh.replace_slices(placed(combine(before, incoming, spec), spec, n), spec.name, [SLICE], slices, since)


def add_missing(wh: Warehouse, spec: TableSpec, extract: DataFrame, current: DataFrame, count: int) -> None:
    """Appends the distinct rows of ``extract`` (read more than once) that the table
    lacks; its own rows stay where they are. ``current`` and ``count`` as in ``merge``."""
    if buckets_of(wh, spec) is None:
        store(wh, spec, current.select(*spec.columns), count)
    n = buckets_of(wh, spec)
    there = wh.read(spec.name, slices=touched(extract, spec, n))
    missing = placed(backfill_missing(there, extract, spec.columns), spec, n)
    wh.append(missing.hint("rebalance", SLICE), spec.name, [SLICE])
