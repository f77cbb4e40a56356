"""Jobs that build the ledger marts and write them to a warehouse.

* ``dm_account_turnover_f`` and ``dm_account_balance_f`` are partitioned by
  ``on_date``; a job replaces exactly the days it was asked for, clearing
  days that produce no rows, so reruns are idempotent.
* ``dm_f101_round_f`` is partitioned by report period.
* Every job logs its runs to the warehouse's ``load_log`` table:
  STARTED, then COMPLETED or FAILED with the error message.

Jobs compute a whole range in one Spark plan; there is no loop over days.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.balance import balance_day, balance_range, opening_balances
from ledgerline.operators.form101 import form_101, reporting_period
from ledgerline.operators.temporal import as_date, lit_date
from ledgerline.operators.turnover import side_totals, turnover_range
from ledgerline.plans.warehouse import RunLog, Warehouse, new_id, now
from ledgerline.schemas import BALANCE_MART, FORM_101, TURNOVER_MART
from ledgerline.sources.tables import Tables

TURNOVER = "dm_account_turnover_f"
BALANCE = "dm_account_balance_f"
REPORT = "dm_f101_round_f"
REPORT_COPY = "dm_f101_round_f_v2"

SPAN_START = dt.date(2018, 1, 1)
SPAN_END = dt.date(2018, 3, 31)


def days(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def logged(log: RunLog, table: str, label: str, body: Callable[[], object],
           units: list[str] | None = None) -> object:
    """Runs ``body`` between STARTED and COMPLETED events (one pair per unit,
    e.g. per day of a range); on error logs FAILED with the message and
    re-raises. Failure events are written before the error propagates."""
    units = units or [label]
    ids = {u: new_id() for u in units}
    start = now()
    for u in units:
        log.event(ids[u], table, "STARTED", f"{label}: {u}", start, None)
    log.flush()
    try:
        out = body()
    except Exception as exc:
        end = now()
        msg = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        for u in units:
            log.event(ids[u], table, "FAILED", f"{label}: {u}: {msg}", start, end)
        log.flush()
        raise
    end = now()
    for u in units:
        log.event(ids[u], table, "COMPLETED", f"{label}: {u}", start, end)
    log.flush()
    return out


def read_mart(wh: Warehouse, table: str, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    schema = {TURNOVER: TURNOVER_MART, BALANCE: BALANCE_MART}[table]
    df = wh.read(table, schema).select(*schema.fieldNames())
    if lo is not None:
        df = df.where(F.col("on_date") >= lit_date(lo))
    if hi is not None:
        df = df.where(F.col("on_date") <= lit_date(hi))
    return df


def read_day(wh: Warehouse, table: str, day: dt.date) -> DataFrame:
    """One day's slice of a mart."""
    schema = {TURNOVER: TURNOVER_MART, BALANCE: BALANCE_MART}[table]
    return wh.read(table, schema, slices=[(day,)]).select(*schema.fieldNames()).drop("on_date")


def fill_turnover(src: Tables, wh: Warehouse, lo: dt.date, hi: dt.date,
                  rate_policy: str = "exact", postings: DataFrame | None = None,
                  only_days: list[dt.date] | None = None) -> None:
    """Replace the turnover mart's slices for the days of ``[lo, hi]`` (or
    only ``only_days`` of it) with freshly computed rows."""
    lo, hi = as_date(lo), as_date(hi)
    wanted = only_days if only_days is not None else days(lo, hi)
    log = RunLog(wh)

    def body():
        p = src.gl_postings if postings is None else postings
        if only_days is not None:
            p = p.where(F.col("oper_date").isin(*[lit_date(d) for d in wanted]))
        mart = turnover_range(p, src.acct_balance, src.fx_rates, lo, hi, rate_policy)
        wh.replace_slices(mart, TURNOVER, ["on_date"], [(d,) for d in wanted])

    logged(log, TURNOVER, "fill_account_turnover_f", body, [d.isoformat() for d in wanted])


def seed_balances(src: Tables, wh: Warehouse, day: dt.date = SPAN_START - dt.timedelta(days=1)) -> None:
    """Write the opening day of the balance mart from the snapshots."""
    day = as_date(day)
    log = RunLog(wh)
    logged(log, BALANCE, "seed_opening_balances",
           lambda: wh.replace_slices(opening_balances(src.acct_balance, src.fx_rates, day),
                                     BALANCE, ["on_date"], [(day,)]),
           [day.isoformat()])


def fill_balances(src: Tables, wh: Warehouse, lo: dt.date, hi: dt.date,
                  rate_date: dt.date | None = None, postings: DataFrame | None = None,
                  from_mart: bool = False, from_turnover: bool = False) -> None:
    """Replace the balance mart's slices for ``[lo, hi]``. With ``from_mart``
    the opening balances are the mart's own rows of ``lo - 1`` (resuming or
    restating a range); otherwise the snapshots dated ``lo - 1``. With
    ``from_turnover`` the warehouse's turnover mart, which must hold these
    days, is read instead of the postings."""
    lo, hi = as_date(lo), as_date(hi)
    log = RunLog(wh)

    def body():
        totals = (read_mart(wh, TURNOVER, lo, hi) if from_turnover else
                  side_totals(src.gl_postings if postings is None else postings, lo, hi))
        seed = None
        if from_mart:
            before = lo - dt.timedelta(days=1)
            seed = read_day(wh, BALANCE, before).select("account_rk", "balance_out")
        mart = balance_range(src.acct_versions, src.acct_balance, totals, src.fx_rates, lo, hi,
                             rate_date=rate_date, seed=seed)
        wh.replace_slices(mart, BALANCE, ["on_date"], [(d,) for d in days(lo, hi)])

    logged(log, BALANCE, "fill_account_balance_f", body, [d.isoformat() for d in days(lo, hi)])


def fill_balance_day(src: Tables, wh: Warehouse, day: dt.date) -> None:
    """One roll-forward step: the day's balances from the mart's previous
    day and the day's turnover mart rows. Later days are not restated."""
    day = as_date(day)
    log = RunLog(wh)

    def body():
        previous = read_day(wh, BALANCE, day - dt.timedelta(days=1))
        turn = read_day(wh, TURNOVER, day).withColumn("on_date", lit_date(day))
        rows = balance_day(src.acct_versions, previous, turn, src.fx_rates, day)
        wh.replace_slices(rows, BALANCE, ["on_date"], [(day,)])

    logged(log, BALANCE, "fill_account_balance_f", body, [day.isoformat()])


def fill_form_101(src: Tables, wh: Warehouse, report_date: dt.date) -> tuple[dt.date, dt.date]:
    """Replace the report's period slice, reading the marts of the warehouse."""
    lo, hi = reporting_period(report_date)
    log = RunLog(wh)

    def body():
        report = form_101(src.acct_versions, src.ledger_chart,
                          read_mart(wh, BALANCE, lo - dt.timedelta(days=1), hi),
                          read_mart(wh, TURNOVER, lo, hi), report_date)
        wh.replace_slices(report, REPORT, ["from_date", "to_date"], [(lo, hi)])

    logged(log, REPORT, "fill_f101_round_f", body, [f"{lo.isoformat()}..{hi.isoformat()}"])
    return lo, hi


def fill_form_101_from_sources(src: Tables, wh: Warehouse, report_dates: list[dt.date]) -> list[tuple]:
    """Replace the report slices of several report dates, computing the
    turnover and balance marts they need in the same plan instead of reading
    written marts. Turnover, and balances of the days that reports show, are
    persisted once and shared by the reports."""
    from pyspark import StorageLevel

    periods = [reporting_period(r) for r in report_dates]
    hi = max(p[1] for p in periods)
    shown = {d for lo, last in periods for d in (lo - dt.timedelta(days=1), last)}
    log = RunLog(wh)

    def body():
        seed = opening_balances(src.acct_balance, src.fx_rates, SPAN_START - dt.timedelta(days=1))
        turn = turnover_range(src.gl_postings, src.acct_balance, src.fx_rates, SPAN_START, hi).persist(
            StorageLevel.MEMORY_AND_DISK)
        bal = balance_range(src.acct_versions, src.acct_balance, turn, src.fx_rates, SPAN_START, hi)
        balances = seed.select("on_date", "account_rk", "balance_out_rub").unionByName(
            bal.select("on_date", "account_rk", "balance_out_rub")).where(
            F.col("on_date").isin(*[lit_date(d) for d in sorted(shown)])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            reports = None
            for r in report_dates:
                one = form_101(src.acct_versions, src.ledger_chart, balances, turn, r)
                reports = one if reports is None else reports.unionByName(one)
            wh.replace_slices(reports, REPORT, ["from_date", "to_date"], periods)
        finally:
            balances.unpersist()
            turn.unpersist()

    logged(log, REPORT, "fill_f101_round_f", body, [f"{lo.isoformat()}..{hi_.isoformat()}" for lo, hi_ in periods])
    return periods


def read_report(wh: Warehouse, table: str = REPORT, period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    df = wh.read(table, FORM_101).select(*FORM_101.fieldNames())
    if period is not None:
        df = df.where((F.col("from_date") == lit_date(period[0])) & (F.col("to_date") == lit_date(period[1])))
    return df


def completed_days(wh: Warehouse, table: str, since: dt.datetime | None = None) -> set[dt.date]:
    """Days whose latest logged run for ``table`` completed, after ``since`` if given. The set is
    bounded by the number of days the warehouse covers."""
    log = RunLog(wh).read().where(F.col("table_name") == table)
    if since is not None:
        log = log.where(F.coalesce("end_time", "start_time") > F.lit(since))
    day = F.to_date(F.regexp_extract("message", r"^[a-z0-9_]+: ([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
    last = (log.where(F.col("status").isin("COMPLETED", "FAILED", "STARTED"))
            .select(day.alias("d"), F.struct(F.coalesce("end_time", "start_time"), "event_id", "status").alias("e"))
            .where(F.col("d").isNotNull())
            .groupBy("d").agg(F.max("e").alias("e")))
    return {r.d for r in last.where(F.col("e.status") == "COMPLETED").select("d").collect()}
