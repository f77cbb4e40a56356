"""Extract load jobs: decode, parse, deduplicate, cast, check, then write.

* Keyed core targets are upserted by their key, files applied in file-name
  order; rejected lines go to the ``quarantine`` table with their reason.
* Posting files replace the posting table (no key, no deduplication).
* Loan files append the distinct parsed rows the table lacks.

Each load logs 'In Progress', then 'Success' or 'Failed' with the message.
A caller may change a target's rows and check them as a whole (``Hooks``). All checks
come before the first write, rejected lines are written next and the table last, so
a failing target leaves its table as it was.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.operators.cleanse import RULES, checked, typed, validate
from ledgerline.operators.reconcile import backfill_missing, upsert
from ledgerline.plans import stored
from ledgerline.plans.warehouse import RunLog, Warehouse, new_id, now
from ledgerline.schemas import ALL_TARGETS, CORE_TARGETS, LOAN_TARGETS
from ledgerline.sources.extracts import records

QUARANTINE = "quarantine"
CURRENCY_CHECK = "currency_code"


def no_violations() -> dict[str, Column]:
    """Checks that no row of a core target breaks a constraint of its table."""
    return {rule: F.count_if(rule) == 0 for rule in RULES}


class LoadFailed(RuntimeError):
    def __init__(self, message: str, check: str | None = None):
        super().__init__(message)
        self.check = check


@dataclass
class LoadResult:
    target: str
    table: str
    status: str
    rows_before: int
    rows_after: int
    rejected: int
    message: str | None = None
    failed_check: str | None = None


@dataclass(frozen=True)
class Hooks:
    """What a load does to a target's rows. ``transforms`` change the typed rows, in
    order, before any check. ``checks`` are aggregates over all of them; one that is
    false fails the load. They see the table's columns, ``file_name``, ``line_no``,
    ``line_text``, the constraints (``null_required``, ``too_long``,
    ``duplicate_key``: true where a row breaks one) and ``reason``, NULL for rows that
    will be loaded; loan targets have no constraints."""

    transforms: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    checks: dict[str, Column] = field(default_factory=dict)


def table_for(target: str) -> str:
    """Warehouse table a target loads into (the posting load writes the
    five extract columns of the posting table)."""
    return ALL_TARGETS[target].name


def of_target(lines: DataFrame, target: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(target))


def checked_rows(lines: DataFrame, target: str, transforms=()) -> DataFrame:
    """The target's rows as they will be loaded or rejected, see ``Hooks``."""
    spec, recs = ALL_TARGETS[target], records(of_target(lines, target))
    if target in LOAN_TARGETS:
        rows = typed(recs, target)
        for change in transforms:
            rows = change(rows)
        return rows.select("file_name", "line_no", "line_text", *spec.columns, F.lit(None).cast("string").alias("reason"))
    return checked(recs, target, transforms=transforms).select(
        "file_name", "line_no", "line_text", "reason", *RULES, *spec.columns, *[f"_s_{c}" for c in spec.columns])


def rejected_lines(rows: DataFrame, target: str) -> DataFrame:
    return rows.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.lit(target).alias("target"), "reason", "line_text")


def prepare(lines: DataFrame, current: DataFrame | None, target: str) -> tuple[DataFrame, DataFrame]:
    """(resulting table, rejected lines) of loading ``target``'s files; lazy."""
    spec, rows = ALL_TARGETS[target], checked_rows(lines, target)
    accepted = rows.where(F.col("reason").isNull())
    if target in LOAN_TARGETS:
        result = current.select(*spec.columns).unionByName(backfill_missing(current, accepted, spec.columns))
    elif spec.keys is None:
        result = accepted.select(*spec.columns)
    else:
        result = upsert(current, accepted, spec)
    return result, rejected_lines(rows, target)


def bad_currency_codes(checked_rows: DataFrame) -> DataFrame:
    """Currency rows, rejected ones included, whose code is not a number; any
    fails the load."""
    return checked_rows.where(F.col("currency_code").isNotNull()
                              & ~F.col("currency_code").rlike(r"^[+-]?[0-9]+$"))


def _check(rows: DataFrame, target: str, hooks: Hooks) -> None:
    if target == "md_currency_d":
        bad = bad_currency_codes(rows).count()
        if bad:
            raise LoadFailed(f"{bad} currency code(s) are not numeric", CURRENCY_CHECK)
    failed = validate(rows, hooks.checks)
    if failed:
        raise LoadFailed(f"Validation failed for table {table_for(target)}: {', '.join(failed)}", failed[0])


def load_target(wh: Warehouse, lines: DataFrame, current: DataFrame | None, target: str,
                log: RunLog | None = None, hooks: Hooks = Hooks()) -> LoadResult:
    """Loads one target into the warehouse and logs the run. ``current`` is the table
    as it was, used if the warehouse doesn't hold it yet."""
    spec, table = ALL_TARGETS[target], table_for(target)
    log = log or RunLog(wh)
    run, start = new_id(), now()
    log.event(run, table, "In Progress", f"load {target}", start, None)
    log.flush()
    if wh.exists(table):
        current = wh.read(table)
    before = current.count() if current is not None else 0
    try:
        rows = wh.stage(checked_rows(lines, target, hooks.transforms), f"checked-{target}")
        _check(rows, target, hooks)
        accepted = rows.where(F.col("reason").isNull())
        rejected = rejected_lines(rows, target)
        n_rejected = rejected.count()
        if n_rejected or wh.exists(QUARANTINE):
            # By file, so that loading it again leaves its lines there once.
            files = [tuple(r) for r in of_target(lines, target).select("file_name").distinct().collect()]
            wh.replace_slices(rejected, QUARANTINE, ["file_name"], files)
        if target in LOAN_TARGETS:
            stored.add_missing(wh, spec, accepted, current, before)
        elif spec.keys is None:
            wh.overwrite(accepted.select(*spec.columns), table)
        else:
            stored.merge(wh, spec, accepted, current, before)
        after = wh.read(table).count()
    except Exception as exc:
        msg = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        log.event(run, table, "Failed", msg, start, now())
        log.flush()
        return LoadResult(target, table, "Failed", before, before, 0, msg, getattr(exc, "check", None))
    finally:
        wh.drop_staged()
    log.event(run, table, "Success", f"loaded {target}", start, now())
    log.flush()
    return LoadResult(target, table, "Success", before, after, n_rejected)


def present_targets(lines: DataFrame, targets: Iterable[str] = CORE_TARGETS) -> tuple[str, ...]:
    """The targets that have a file among the lines."""
    found = lines.agg(*[F.bool_or(F.col("file_name").startswith(t)).alias(t) for t in targets]).first()
    return tuple(t for t in targets if found[t])


def load_all(wh: Warehouse, lines: DataFrame, current: dict[str, DataFrame],
             hooks: dict[str, Hooks] | None = None, targets: tuple[str, ...] = (*CORE_TARGETS, *LOAN_TARGETS)) -> list[LoadResult]:
    """Loads every target independently, with the hooks given for it; one
    failure does not stop others."""
    out = []
    for target in targets:
        out.append(load_target(wh, lines, current.get(target), target, hooks=(hooks or {}).get(target, Hooks())))
    return out
