"""Dated rows as one history: versions that overlap, and ranges that share days."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

OPEN = (1 << 31) - 1  # a day number after every date: the version has no end
BATCH_ROWS = 50_000


def visible_parts(versions: Iterator[tuple]) -> Iterator[tuple]:
    """(first day, last day, values) of the parts in which a version counts, for the
    (start, end, values) of one key by start. Of the versions that cover a day the last
    counts, so one that a later version outlives never shows again."""
    covering, day = [], 0  # the latest version last, which ends first

    def until(stop: int) -> Iterator[tuple]:
        nonlocal day
        while covering and day < stop:
            end, values = covering[-1]
            last = min(end, stop - 1)
            if last >= day:
                yield day, last, values
                day = last + 1
            if end < stop:
                covering.pop()

    for start, end, values in versions:
        yield from until(start)
        day = start
        while covering and covering[-1][0] <= end:
            covering.pop()
        covering.append((end, values))
    yield from until(OPEN + 1)


def joined(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Parts that follow each other with equal values, as one."""
    held = None
    for first, last, values in parts:
        if held and held[1] + 1 == first and held[2] == values:
            held = (held[0], last, values)
            continue
        if held:
            yield held
        held = (first, last, values)
    if held:
        yield held


def _histories(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list) -> pa.RecordBatch:
            columns = [pa.array(c, pa.int32() if f.type == pa.date32() else f.type) for c, f in zip(zip(*rows), schema)]
            return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

        rows = (row for b in batches for row in zip(*[
            (c.cast(pa.int32()) if c.type == pa.date32() and i < 3 else c).to_pylist() for i, c in enumerate(b.columns)]))
        out = []
        for key, versions in groupby(rows, key=lambda row: row[0]):
            dated = ((r[1], OPEN if r[2] is None else r[2], r[3:]) for r in versions)
            for first, last, values in joined(visible_parts(dated)):
                out.append((key, first, None if last == OPEN else last, *values))
                if len(out) == BATCH_ROWS:
                    yield batch(out)
                    out = []
        if out:
            yield batch(out)
    return run


def one_history(dim: DataFrame, key: str, start: str = "data_actual_date", end: str = "data_actual_end_date") -> DataFrame:
    """The dated rows of ``dim`` rebuilt so that no key has two on one day: per key one
    row for each longest run of covered days with equal values. On a day that several
    rows cover, the one with the latest start counts (of equal starts the greatest
    row), so an older one counts again once a newer one has ended. Ends are
    inclusive, NULL is open; rows that end before they start, or have no start, cover no
    day. Applied to its own result it changes nothing.

    A key's rows are swept by start date, whatever the length of their ranges; only those
    that may still count are held.
    """
    values = [c for c in dim.columns if c not in (key, start, end)]
    columns = [key, start, end, *values]
    rows = dim.select(*columns).where(F.col(end).isNull() | (F.col(start) <= F.col(end))).where(F.col(start).isNotNull())
    rows = rows.repartition(key).sortWithinPartitions(key, start, F.col(end).asc_nulls_last(), *values)
    schema = rows.schema
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "date": pa.date32(), "string": pa.string(), "boolean": pa.bool_()}
    arrow = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields])
    return rows.mapInArrow(_histories(arrow), schema).select(*dim.columns)


def overlap_counts(ranges: DataFrame, keys: list[str], start: str, finish: str) -> DataFrame:
    """``ranges`` with ``overlaps``: how many others of the same key share a day with the
    range, both ends included. All keys, starts and finishes must be set.

    Those that start up to its finish, less those that finish before its start and
    less itself. Both are running counts over a key's days, so no range is compared
    with another, and a key's window holds a row per day, however many ranges it has.
    """
    events = ranges.select(*keys, F.inline(F.array(
        F.struct(F.col(start).alias("_day"), F.lit(1).alias("_starts"), F.lit(0).alias("_ends")),
        F.struct(F.col(finish).alias("_day"), F.lit(0).alias("_starts"), F.lit(1).alias("_ends")))))
    days = events.groupBy(*keys, "_day").agg(F.sum("_starts").alias("_starts"), F.sum("_ends").alias("_ends"))
    so_far = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(*keys, "_day", F.sum("_starts").over(so_far).alias("_begun"),
                       (F.sum("_ends").over(so_far) - F.col("_ends")).alias("_over"))
    begun = days.select(*keys, F.col("_day").alias(finish), "_begun")
    over = days.select(*keys, F.col("_day").alias(start), "_over")
    return ranges.join(begun, [*keys, finish]).join(over, [*keys, start]).select(
        *ranges.columns, (F.col("_begun") - F.col("_over") - 1).alias("overlaps"))
