"""Merging incoming rows into tables and comparing tables with extracts.

``upsert`` applies several files to a keyed table as if one after another in
file-name order, without a loop: for each key and column the value comes
from the last source (the table first, then files by name) that supplies
that column. One grouped aggregate per key does it; NULLs supplied by a
file overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.schemas import TableSpec


def upsert(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """The table after applying ``incoming`` rows (typed columns,
    ``file_name`` and ``_s_<column>`` supplied flags, at most one row per key
    and file) in file-name order. New keys are added; rows of other keys stay;
    a new key gets NULL in columns no file supplies."""
    keys = list(spec.keys)
    cols = [c for c in spec.columns if c not in keys]
    base = current.select(*keys, *cols, F.lit("").alias("_src"),
                          *[F.lit(True).alias(f"_s_{c}") for c in cols])
    inc = incoming.select(*keys, *cols, F.col("file_name").alias("_src"), *[f"_s_{c}" for c in cols])
    u = base.unionByName(inc)
    aggs = [F.max(F.when(F.col(f"_s_{c}"), F.struct(F.col("_src").alias("o"), F.col(c).alias("v")))).alias(c)
            for c in cols]
    g = u.groupBy(*keys).agg(*aggs)
    return g.select(*[F.col(c) if c in keys else F.col(f"{c}.v").alias(c) for c in spec.columns])


SUPPLIED_BY = "supplied_by"


def with_sources(table: DataFrame, spec: TableSpec) -> DataFrame:
    """A table as ``upsert_in_any_order`` keeps it, before any file: every value is
    older than all files."""
    cols = [c for c in spec.columns if c not in spec.keys]
    return table.select(*spec.columns, F.struct(*[F.lit("").alias(c) for c in cols]).alias(SUPPLIED_BY))


def upsert_in_any_order(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """As ``upsert``, for files that may come late: ``current`` remembers in
    ``supplied_by`` which file gave each value, and a file replaces only those of files
    that come before it by name. Files may be applied in any order, and again."""
    keys = list(spec.keys)
    cols = [c for c in spec.columns if c not in keys]
    told = lambda source, c: F.struct(source.alias("o"), F.col(c).alias("v"))
    old = current.select(*keys, *[F.when(F.col(SUPPLIED_BY)[c].isNotNull(), told(F.col(SUPPLIED_BY)[c], c)).alias(c) for c in cols])
    new = incoming.select(*keys, *[F.when(F.col(f"_s_{c}"), told(F.col("file_name"), c)).alias(c) for c in cols])
    best = old.unionByName(new).groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])
    return best.select(*[F.col(c) if c in keys else F.col(f"{c}.v").alias(c) for c in spec.columns],
                       F.struct(*[F.col(f"{c}.o").alias(c) for c in cols]).alias(SUPPLIED_BY))


def change_counts(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Per incoming file, applied in file-name order each against the table
    as left by the files before it: keys inserted, updated (a supplied column
    differs, NULL-safe) and unchanged."""
    keys = list(spec.keys)
    cols = [c for c in spec.columns if c not in keys]
    base = current.select(*keys, F.lit("").alias("_src"),
                          *[F.struct(F.lit(True).alias("s"), F.col(c).alias("v")).alias(c) for c in cols])
    inc = incoming.select(*keys, F.col("file_name").alias("_src"),
                          *[F.struct(F.col(f"_s_{c}").alias("s"), F.col(c).alias("v")).alias(c) for c in cols])
    u = base.unionByName(inc)
    w = Window.partitionBy(*keys).orderBy("_src").rowsBetween(Window.unboundedPreceding, -1)
    existed = F.count(F.lit(1)).over(w) > 0
    differs = F.lit(False)
    for c in cols:
        before = F.last(F.when(F.col(f"{c}.s"), F.struct(F.col(f"{c}.v").alias("v"))), ignorenulls=True).over(w)
        differs = differs | (F.col(f"{c}.s") & ~before.v.eqNullSafe(F.col(f"{c}.v")))
    x = u.select("_src", existed.alias("existed"), differs.alias("differs")).where(F.col("_src") != "")
    return x.groupBy(F.col("_src").alias("file_name")).agg(
        F.count_if(~F.col("existed")).alias("inserted"),
        F.count_if(F.col("existed") & F.col("differs")).alias("updated"),
        F.count_if(F.col("existed") & ~F.col("differs")).alias("unchanged"))


def table_diff(extract: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Whole-row differences both ways, distinct, NULL equal to NULL:
    ``side`` is 'extract_only' or 'table_only'. A changed row shows on both
    sides. Each input is read once: one aggregate tells on which sides a row
    occurs."""
    both = (extract.select(*columns, F.lit("extract_only").alias("side"))
            .unionByName(table.select(*columns, F.lit("table_only").alias("side"))))
    return (both.groupBy(*columns).agg(F.min("side").alias("side"), F.max("side").alias("_other"))
            .where(F.col("side") == F.col("_other")).select("side", *columns))


def backfill_missing(table: DataFrame, extract: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct extract rows the table lacks (NULL equal to NULL); a
    rerun after appending them finds none. One aggregate tells what the table
    holds: it may be small enough in its files to be broadcast by a join, yet
    take a hundred times that in memory."""
    both = (extract.select(*columns, F.lit(False).alias("_stored"))
            .unionByName(table.select(*columns, F.lit(True).alias("_stored"))))
    return both.groupBy(*columns).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).select(*columns)
