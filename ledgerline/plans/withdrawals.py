"""Taking faulty extract files back out of loaded tables.

Only keys that a withdrawn file supplied can change. Their rows are worked out again from
the former table and the files that stay, and only the slices holding keys with other
values are written. All tables change at one moment (``Warehouse.together``).
"""

from __future__ import annotations

import traceback
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.reconcile import upsert
from ledgerline.plans import stored
from ledgerline.plans.loads import checked_rows, of_target, table_for
from ledgerline.plans.warehouse import RunLog, Warehouse, new_id, now
from ledgerline.schemas import ALL_TARGETS

REMOVED, RESTORED = "removed", "restored"


def corrections(wh: Warehouse, lines: DataFrame, former: DataFrame, target: str, marked: str) -> DataFrame:
    """The keys of the loaded table that change once the target's files with ``marked`` in their
    names are withdrawn: ``action`` and the row that each will have, NULL beyond the key
    if it is removed. ``former`` is the table before any of the files."""
    spec = ALL_TARGETS[target]
    keys, values = list(spec.keys), [c for c in spec.columns if c not in spec.keys]
    withdrawn = F.col("file_name").contains(marked)
    rows = wh.stage(checked_rows(of_target(lines, target), target).where("reason is null"), f"accepted-{target}")
    touched = rows.where(withdrawn).select(*keys).distinct()
    right = upsert(former.join(touched, keys, "left_semi"), rows.where(~withdrawn).join(touched, keys, "left_semi"), spec)
    loaded = wh.read(spec.name, slices=stored.touched(touched, spec, stored.buckets_of(wh, spec)))
    row = lambda df, name: df.select(*keys, F.struct(*values).alias(name))
    both = row(loaded.join(touched, keys, "left_semi"), "loaded").join(row(right, "right"), keys, "left")
    return wh.stage(both.where(~F.col("loaded").eqNullSafe(F.col("right"))).select(
        F.when(F.col("right").isNull(), REMOVED).otherwise(RESTORED).alias("action"), *keys, "right.*"), f"corrections-{target}")


def apply(wh: Warehouse, changes: DataFrame, target: str, since: int) -> None:
    """Writes the slices of the table's state ``since`` that ``changes`` fall into."""
    spec = ALL_TARGETS[target]
    n = stored.buckets_of(wh, spec)
    slices = stored.touched(changes, spec, n)
    if slices:
        kept = wh.read(spec.name, slices=slices).join(changes, list(spec.keys), "left_anti")
        rows = kept.select(*spec.columns).unionByName(changes.where(F.col("action") == RESTORED).select(*spec.columns))
        wh.replace_slices(stored.placed(rows, spec, n), spec.name, [stored.SLICE], slices, since)


def withdraw_files(wh: Warehouse, lines: DataFrame, former: dict[str, DataFrame], marked: str) -> DataFrame:
    """Withdraws the files whose names hold ``marked`` from the loaded tables of the keyed
    targets in ``former``, which gives each table as it was before its files. Returns the keys that
    changed: (target, key_date, account_rk, action). A second run changes nothing."""
    log, run, start = RunLog(wh), new_id(), now()
    tables = ", ".join(table_for(t) for t in former)
    log.event(run, tables, "In Progress", f"withdraw files named *{marked}*", start, None)
    log.flush()
    report = f"withdrawn-{run}"
    try:
        since = {t: wh.version(table_for(t)).number for t in former}
        changes = {t: corrections(wh, lines, table, t, marked) for t, table in former.items()}
        listed = reduce(DataFrame.unionByName, [
            c.select(F.lit(t).alias("target"), F.col(ALL_TARGETS[t].dated_by).alias("key_date"), "account_rk", "action")
            for t, c in changes.items()])
        with wh.together():
            wh.overwrite(listed, report)
            for target, rows in changes.items():
                apply(wh, rows, target, since[target])
    except Exception as exc:
        log.event(run, tables, "Failed", "".join(traceback.format_exception_only(type(exc), exc)).strip(), start, now())
        raise
    else:
        log.event(run, tables, "Success", f"withdrew files named *{marked}*", start, now())
    finally:
        log.flush()
        wh.drop_staged()
    return wh.read(report)
