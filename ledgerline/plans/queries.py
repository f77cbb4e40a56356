"""Named queries: each is a function of (spark, root) where ``root`` is the
folder holding the source tables as Parquet. Queries that the bank runs as
jobs (fill a mart, load an extract, export a report) write into a fresh
warehouse folder under the session's shared folder and return what they
wrote; the others return a lazy DataFrame.

Parameters default to the first quarter of 2018, the span the ledger
tables cover; the operator functions take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import balance as bal
from ledgerline.operators import borrowers, cleanse, form101, history, loans, reconcile, runlog, turnover
from ledgerline.operators import postings as post
from ledgerline.operators.temporal import lit_date
from ledgerline.plans import loads, loan_repair, marts, reports, stored, withdrawals
from ledgerline.plans.marts import BALANCE, REPORT, SPAN_END, SPAN_START, TURNOVER
from ledgerline.session import fresh_warehouse
from ledgerline.schemas import ALL_TARGETS
from ledgerline.sources import encoding, extracts
from ledgerline.sources.tables import Tables

SEED_DAY = SPAN_START - dt.timedelta(days=1)
REPORT_DATE = dt.date(2018, 2, 1)


def _src(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- turnover ---------------------------------------------------------------

def turnover_mart(src: Tables, lo=SPAN_START, hi=SPAN_END, rate_policy="exact") -> DataFrame:
    return turnover.turnover_range(src.gl_postings, src.acct_balance, src.fx_rates, lo, hi, rate_policy)


def turnover_as_of_rates(spark: SparkSession, root: str) -> DataFrame:
    """Turnover converted at the rate in force each day."""
    return turnover_mart(_src(spark, root), rate_policy="as_of")


# --- balances ---------------------------------------------------------------

def seed_mart(src: Tables, day=SEED_DAY) -> DataFrame:
    return bal.opening_balances(src.acct_balance, src.fx_rates, day)


def balance_mart(src: Tables, lo=SPAN_START, hi=SPAN_END, rate_date=None) -> DataFrame:
    return bal.balance_range(src.acct_versions, src.acct_balance, turnover.side_totals(src.gl_postings, lo, hi),
                             src.fx_rates, lo, hi, rate_date=rate_date)


def balance_range_fixed_rate(spark: SparkSession, root: str) -> DataFrame:
    """Balance mart valued at the rates in force on 2018-01-02 every day."""
    return balance_mart(_src(spark, root), rate_date=dt.date(2018, 1, 2))


# --- Form 101 ----------------------------------------------------------------

def _report_inputs(src: Tables, hi: dt.date) -> tuple[DataFrame, DataFrame]:
    turn = turnover_mart(src, SPAN_START, hi)
    rolled = bal.balance_range(src.acct_versions, src.acct_balance, turn, src.fx_rates, SPAN_START, hi)
    balances = seed_mart(src).select("on_date", "account_rk", "balance_out_rub").unionByName(
        rolled.select("on_date", "account_rk", "balance_out_rub"))
    return balances, turn


def form_101_for(src: Tables, report_date: dt.date) -> DataFrame:
    """Form 101 computed in one plan from the source tables."""
    _, hi = form101.reporting_period(report_date)
    balances, turn = _report_inputs(src, hi)
    return form101.form_101(src.acct_versions, src.ledger_chart, balances, turn, report_date)


def form_101_odd_date(spark: SparkSession, root: str) -> DataFrame:
    """Form 101 for report date 2018-03-31: a period of two months less a day."""
    return form_101_for(_src(spark, root), dt.date(2018, 3, 31))


def form_101_rouble_identity(spark: SparkSession, root: str) -> DataFrame:
    """Closing rouble balance against opening plus or minus turnover."""
    return form101.rouble_identity(form_101_for(_src(spark, root), REPORT_DATE))


# --- postings -----------------------------------------------------------------


SETTLEMENT_ACCOUNT = 7001


def posting_side_totals(spark: SparkSession, root: str) -> DataFrame:
    """Raw per-day, per-account side totals over all postings."""
    return post.posting_side_totals(_src(spark, root).gl_postings)


def unmatched_posting_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Posting accounts unknown to the snapshots or the account dimension."""
    src = _src(spark, root)
    return post.unmatched_posting_accounts(src.gl_postings, src.acct_balance, src.acct_versions)


def postings_for_accounts(spark: SparkSession, root: str, accounts: tuple[int, ...] = (7002, 7003)) -> DataFrame:
    """Every posting that touches a listed account."""
    return post.postings_for_accounts(_src(spark, root).gl_postings, list(accounts))


def settlement_prefix(src: Tables, account_rk: int = SETTLEMENT_ACCOUNT) -> str | None:
    """Ledger prefix of an account's latest version (a single value)."""
    row = (src.acct_versions.where(F.col("account_rk") == account_rk)
           .orderBy(F.col("data_actual_date").desc()).select("account_number").first())
    return None if row is None or row.account_number is None else row.account_number[:5]


def accounts_by_prefix(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Account versions under a ledger prefix, by version date then account."""
    src = _src(spark, root)
    prefix = prefix if prefix is not None else settlement_prefix(src)
    v = src.acct_versions
    if prefix is None:
        return v.limit(0)
    return v.where(F.col("account_number").startswith(prefix)).orderBy("data_actual_date", "account_rk")


def interledger_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly money flows between ledger prefixes."""
    src = _src(spark, root)
    return post.interledger_flows(src.gl_postings, src.acct_versions)


def top_accounts_by_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the ten accounts with the largest rouble turnover."""
    return post.top_accounts_by_turnover(turnover_mart(_src(spark, root)))


def late_posting_days(spark: SparkSession, root: str) -> DataFrame:
    """Days that received postings after they closed."""
    return post.late_posting_days(_src(spark, root).gl_postings)


def duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical posting rows."""
    return post.duplicate_postings(_src(spark, root).gl_postings)


def posting_files_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per posting source file summary."""
    return post.posting_files_summary(_src(spark, root).gl_postings)


def approx_active_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active accounts per day."""
    return post.approx_active_accounts_daily(_src(spark, root).gl_postings)


def approx_posting_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly quantiles of credit amounts."""
    return post.approx_posting_amount_quantiles(_src(spark, root).gl_postings)


def heavy_hitter_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts on at least 1% of postings."""
    return post.heavy_hitter_accounts(_src(spark, root).gl_postings)


# --- statements ---------------------------------------------------------------


# --- controls -----------------------------------------------------------------


# --- loans ----------------------------------------------------------------------

def loan_mart(src: Tables) -> DataFrame:
    return loans.loan_holiday_info(src.loan_deals, src.loan_holidays, src.loan_products)


def deal_versions_on(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Distinct deal versions in force on one day."""
    return loans.deal_versions_on(_src(spark, root).loan_deals, day)


def loan_version_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Deal versions whose holidays or product sit under other dates."""
    src = _src(spark, root)
    return loans.loan_version_mismatches(src.loan_deals, src.loan_holidays, src.loan_products)


def holiday_summary_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Deals, holidays and finished holidays per product and holiday type."""
    return loans.holiday_summary_by_product(loan_mart(_src(spark, root)))


def loan_holiday_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Payment holidays that share days with another of the same deal."""
    src = _src(spark, root)
    return loans.holiday_overlaps(src.loan_holidays, src.loan_deals)


def connected_borrowers(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Clients linked by shared deals, accounts or agreements, and their debt on a day."""
    return borrowers.connected_borrowers(_src(spark, root).loan_deals, day)


def holiday_exposure_monthly(spark: SparkSession, root: str, first: int = 2023, last: int = 2024) -> DataFrame:
    """Deals in force and on holiday at each month's end of the years, by product."""
    src = _src(spark, root)
    firsts = [dt.date(y, m, 1) for y in range(first, last + 1) for m in range(1, 13)] + [dt.date(last + 1, 1, 1)]
    ends = [d - dt.timedelta(days=1) for d in firsts[1:]]
    return loans.holiday_exposure(src.loan_deals, src.loan_holidays, ends).select(
        F.trunc("day", "month").alias("month"), "product_rk", "deals", "deal_sum", "holiday_deals", "holiday_sum")


# --- run log ----------------------------------------------------------------------

def event_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each run-log event with its duration."""
    return runlog.event_durations(_src(spark, root).load_log)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per run from the run-log events."""
    return runlog.run_history(_src(spark, root).load_log)


def run_summary_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Run outcomes and total run time per table."""
    return runlog.run_summary_by_table(runlog.run_history(_src(spark, root).load_log))


# --- extracts -------------------------------------------------------------------

def _lines(src: Tables) -> DataFrame:
    return src.extract_lines


def read_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every extract data line as a map of header name to field text."""
    return extracts.read_extract(_lines(_src(spark, root)))


def guess_file_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Each extract line decoded with its file's guessed charset."""
    return encoding.guess_file_encoding(_lines(_src(spark, root)))


def extract_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Target, charset, BOM, line ends, separator and size of each file."""
    return extracts.extract_manifest(_lines(_src(spark, root)))


def extract_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Header columns present, missing and unknown per file."""
    return extracts.extract_header_check(_lines(_src(spark, root)))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept by the first-line-per-raw-key rule."""
    recs = extracts.records(_lines(_src(spark, root)))
    return cleanse.dedup_keep_first(recs).select("file_name", "line_no")


def cast_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct date texts of the core extracts and their parsed dates."""
    return cleanse.cast_dates(extracts.records(_lines(_src(spark, root))))


def cast_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct numeric texts of the core extracts and their exact values."""
    return cleanse.cast_numbers(extracts.records(_lines(_src(spark, root))))


def normalize_currency_code(spark: SparkSession, root: str) -> DataFrame:
    """Currency code texts and their normalised integer form."""
    return cleanse.normalize_currency_code(extracts.records(_lines(_src(spark, root))))


def conform_violations(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violation counts per core target and rule."""
    return cleanse.conform_violations(extracts.records(_lines(_src(spark, root))))


def _current(src: Tables, target: str) -> DataFrame:
    return getattr(src, loads.table_for(target)).select(*ALL_TARGETS[target].columns)


def upsert_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated and unchanged keys per balance and account file."""
    src = _src(spark, root)
    recs = extracts.records(_lines(src))
    parts = []
    for target in ("ft_balance_f", "md_account_d"):
        spec = ALL_TARGETS[target]
        accepted = cleanse.checked(recs, target).where(F.col("reason").isNull())
        parts.append(reconcile.change_counts(_current(src, target), accepted, spec))
    return parts[0].unionByName(parts[1])


def _extract_rows(src: Tables, target: str) -> DataFrame:
    spec = ALL_TARGETS[target]
    return cleanse.typed(extracts.records(_lines(src)), target).select(*spec.columns)


def diff_products(spark: SparkSession, root: str) -> DataFrame:
    """Two-way difference between the product extract and table."""
    src = _src(spark, root)
    cols = ALL_TARGETS["product_info"].columns
    return reconcile.table_diff(_extract_rows(src, "product_info"), src.loan_products, cols)


def diff_deals(spark: SparkSession, root: str) -> DataFrame:
    """Two-way difference between the deal extract and table."""
    src = _src(spark, root)
    cols = ALL_TARGETS["deal_info"].columns
    return reconcile.table_diff(_extract_rows(src, "deal_info"), src.loan_deals, cols)


# --- loan jobs --------------------------------------------------------------------


# --- report files and chains ----------------------------------------------------------


BUILD_TIME = dt.datetime(2018, 2, 5, tzinfo=dt.timezone.utc)
