"""Form 101 file export and re-import, and the month-end chain.

The export writes one period of the report table as a ';'-separated UTF-8
file with a header, decimals in plain notation with 8 decimals, NULL as an
empty field and no quoting. The report is bounded by the chart of accounts
times the account types, so it is written as a single file. The import
reads such a file with the report's declared types and appends it to the
copy table; there is no key, so importing twice doubles the rows.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.money import money, times_rate, zero_money
from ledgerline.operators.balance import balance_range
from ledgerline.operators.form101 import form_101, reporting_period
from ledgerline.operators.temporal import lit_date
from ledgerline.operators.turnover import convert_turnover, side_totals, snapshot_currency
from ledgerline.plans import loads, marts
from ledgerline.plans.marts import REPORT, REPORT_COPY, SPAN_START
from ledgerline.plans.warehouse import RunLog, Warehouse, new_id, now
from ledgerline.schemas import BALANCE_MART, CORE_TARGETS, FORM_101, FORM_101_FAMILIES, FORM_101_KEYS
from ledgerline.sources.csv_files import export_csv
from ledgerline.sources.tables import Tables


def export_form_101_csv(wh: Warehouse, period: tuple[dt.date, dt.date], path: str) -> str:
    """Writes the period's rows to ``path`` (a folder holding one part file),
    replacing an older export. Returns 'Success', or 'No Data' when the
    period has no rows and nothing is written."""
    log = RunLog(wh)
    run, start = new_id(), now()
    log.event(run, "dm_f101_round_f", "In Progress", f"export {period[0]}..{period[1]}", start, None)
    log.flush()
    try:
        report = marts.read_report(wh, REPORT, period)
        if report.isEmpty():
            log.event(run, "dm_f101_round_f", "No Data", "the report period has no rows", start, now())
            log.flush()
            return "No Data"
        export_csv(report.select(*FORM_101.fieldNames()), path)
    except Exception as exc:
        log.event(run, "dm_f101_round_f", "Failed", str(exc), start, now())
        log.flush()
        raise
    log.event(run, "dm_f101_round_f", "Success", f"exported to {path}", start, now())
    log.flush()
    return "Success"


def read_export(spark, path: str) -> DataFrame:
    """An exported file read with the report's declared types: no type
    guessing, no quoting, empty fields as NULL."""
    return (spark.read.schema(FORM_101).option("sep", ";").option("header", True)
            .option("quote", "\u0000").option("mode", "FAILFAST").csv(path))


def import_form_101_csv(wh: Warehouse, path: str) -> None:
    """Appends an exported file's rows to the report copy table."""
    def body():
        wh.append(read_export(wh.spark, path), REPORT_COPY)

    marts.logged(RunLog(wh), REPORT_COPY, "import_f101", body, [f"import: {path}"])


def closed_at(wh: Warehouse, unit: str) -> dt.datetime | None:
    """When the last close of this period completed."""
    log = RunLog(wh).read().where((F.col("table_name") == REPORT_COPY) & (F.col("status") == "COMPLETED"))
    return log.where(F.col("message").endswith(f"close: {unit}")).agg(F.max("end_time")).first()[0]


def month_end_close(src: Tables, wh: Warehouse, report_date: dt.date, export_path: str) -> tuple[dt.date, dt.date]:
    """Turnover and balances from the start of the span to the end of the
    report period, Form 101, export and import. Each stage is logged. A close
    that was stopped goes on: it skips turnover days already completed and
    restarts balances from the first day not completed (seeded from the mart's
    previous day). After a completed close the next one computes every day
    anew, so late postings count. The export is imported unless the copy table
    already holds the same rows."""
    lo = SPAN_START
    period = reporting_period(report_date)
    hi = period[1]
    unit = f"{period[0]}..{period[1]}"
    since = closed_at(wh, unit)

    def close():
        all_days = marts.days(lo, hi)
        done_t = marts.completed_days(wh, marts.TURNOVER, since)
        todo_t = [d for d in all_days if d not in done_t]
        if todo_t:
            marts.fill_turnover(src, wh, min(todo_t), max(todo_t), only_days=todo_t)
        seed_day = lo - dt.timedelta(days=1)
        done_b = marts.completed_days(wh, marts.BALANCE, since)
        if seed_day not in done_b:
            marts.seed_balances(src, wh, seed_day)
        todo_b = [d for d in all_days if d not in done_b]
        if todo_b:
            first = min(todo_b)
            marts.fill_balances(src, wh, first, hi, from_mart=first > lo, from_turnover=True)
        marts.fill_form_101(src, wh, report_date)
        if export_form_101_csv(wh, period, export_path) == "Success":
            exported = read_export(wh.spark, export_path)
            copied = marts.read_report(wh, REPORT_COPY, period).select(*exported.columns)
            if not exported.exceptAll(copied).isEmpty():
                wh.append(exported, REPORT_COPY)

    marts.logged(RunLog(wh), REPORT_COPY, "month_end_close", close, [f"close: {unit}"])
    return period


def form_101_corrections(src: Tables, wh: Warehouse, report_date: dt.date, filed_at: dt.datetime) -> DataFrame:
    """The lines of the filed report that postings loaded since ``filed_at`` change, with
    their filed and current figures. The warehouse holds the marts and the report as
    they were filed; they stay as they are.

    Amounts in account currency add up, so only the late postings are summed and
    rolled forward, for their accounts alone. Their new rouble values less the
    filed ones make up a report of changes, which is added to the filed one.
    """
    lo, hi = reporting_period(report_date)
    before = lo - dt.timedelta(days=1)
    late = side_totals(src.gl_postings.where(F.col("loaded_at") >= F.lit(filed_at)), SPAN_START, hi).select(
        "on_date", "account_rk", "credit_amount", "debet_amount")
    late = wh.stage(late, "late-postings")
    touched = late.select("account_rk").distinct()

    amounts = ["credit_amount", "debet_amount"]
    filed = marts.read_mart(wh, marts.TURNOVER, lo, hi)
    new = late.where(F.col("on_date") >= lit_date(lo)).join(snapshot_currency(src.acct_balance), "account_rk").join(
        filed.select("on_date", "account_rk", *[F.col(c).alias(f"_{c}") for c in filed.columns[2:]]), ["on_date", "account_rk"], "left")
    old = {c: F.coalesce(f"_{c}", zero_money()) for c in filed.columns[2:]}
    keep = [F.col("on_date"), F.col("account_rk"), F.col("currency_rk")]
    rub = convert_turnover(new.select(*keep, *[money(F.col(c) + old[c]).alias(c) for c in amounts]), src.fx_rates, lo, hi)
    less = new.select("on_date", "account_rk", *[(-old[f"{c}_rub"]).alias(f"{c}_rub") for c in amounts])
    turnover = rub.select(*less.columns).unionByName(less)

    change = balance_range(src.acct_versions.join(touched, "account_rk", "left_semi"), src.acct_balance.join(
        touched, "account_rk", "left_semi"), late, src.fx_rates, SPAN_START, hi,
        seed=wh.spark.createDataFrame([], BALANCE_MART), extra=("rate",))
    days = [d for d in (before, hi) if d >= SPAN_START]
    was = marts.read_mart(wh, marts.BALANCE).where(F.col("on_date").isin(*map(lit_date, days))).withColumnsRenamed(
        {"balance_out": "_out", "balance_out_rub": "_rub"})
    balances = change.join(was, ["on_date", "account_rk"]).select(
        "on_date", "account_rk",
        money(times_rate(F.col("balance_out") + F.col("_out"), F.col("rate")) - F.col("_rub")).alias("balance_out_rub"))

    shown = [f"{family}_total" for family in FORM_101_FAMILIES]
    changes = form_101(src.acct_versions, src.ledger_chart, balances, turnover, report_date)
    report = marts.read_report(wh, REPORT, (lo, hi))
    both = report.select(*FORM_101_KEYS, *[F.col(c).alias(f"filed_{c}") for c in shown], *[F.col(c).alias(f"current_{c}") for c in shown]).unionByName(
        changes.select(*FORM_101_KEYS, *[zero_money().alias(f"filed_{c}") for c in shown], *[F.col(c).alias(f"current_{c}") for c in shown]))
    pairs = [f"{state}_{c}" for c in shown for state in ("filed", "current")]
    sums = both.groupBy(*FORM_101_KEYS).agg(*[money(F.sum(c)).alias(c) for c in pairs])
    return sums.where(" or ".join(f"filed_{c} <> current_{c}" for c in shown))


class LoadedTables:
    """The warehouse's tables by name; those that it doesn't hold come from ``others``."""

    def __init__(self, wh: Warehouse, others: Tables):
        self.wh, self.others = wh, others

    def __getattr__(self, name: str) -> DataFrame:
        return self.wh.read(name) if self.wh.exists(name) else getattr(self.others, name)


def rebuild_from_extracts(src: Tables, wh: Warehouse, lines: DataFrame,
                          report_date: dt.date) -> tuple[dt.date, dt.date]:
    """Loads the core extracts, then turnover, balances and Form 101 from the tables
    as they are afterwards. A target that fails to load keeps its table and doesn't
    stop the rest. A rerun with the same files gives the same report."""
    current = {t: getattr(src, spec.name).select(*spec.columns) for t, spec in CORE_TARGETS.items()}
    loads.load_all(wh, lines, current, targets=tuple(CORE_TARGETS))
    loaded = LoadedTables(wh, src)
    _, hi = reporting_period(report_date)
    marts.fill_turnover(loaded, wh, SPAN_START, hi)
    marts.seed_balances(loaded, wh)
    marts.fill_balances(loaded, wh, SPAN_START, hi, from_turnover=True)
    return marts.fill_form_101(loaded, wh, report_date)


def report_rows(wh: Warehouse, period: tuple[dt.date, dt.date]) -> DataFrame:
    return marts.read_report(wh, REPORT, period)


def restate_late(src: Tables, wh: Warehouse, built_at: dt.datetime, lo: dt.date, hi: dt.date,
                 turnover: bool = True) -> list[dt.date]:
    """After postings arrive late, restate the turnover of the days they
    belong to (unless ``turnover`` is False) and the balances from the first
    such day to ``hi``; earlier days stay untouched. Returns the affected
    days (a bounded list: at most the days of the span)."""
    p = src.gl_postings
    affected = [r.oper_date for r in (p.where((F.col("loaded_at") >= F.lit(built_at))
                                              & F.col("oper_date").between(lit_date(lo), lit_date(hi)))
                                      .select("oper_date").distinct().collect())]
    affected.sort()
    if not affected:
        return []
    if turnover:
        marts.fill_turnover(src, wh, affected[0], affected[-1], only_days=affected)
    marts.fill_balances(src, wh, affected[0], hi, from_mart=affected[0] > lo, from_turnover=turnover)
    return affected
