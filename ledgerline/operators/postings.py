"""Analyses of the posting table: side totals, unknown accounts, late and
repeated postings, money flows between ledger accounts, and approximate
statistics for skew and distribution checks.

Postings are the large fact; every operator here aggregates them first
(with map-side partial aggregation) and only then joins dimensions, so a
hot account or day is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.functions.dates import month_start, utc_day_number
from ledgerline.functions.money import sum_money, zero_money
from ledgerline.operators.form101 import ledger_prefix
from ledgerline.operators.history import one_history
from ledgerline.operators.turnover import side_totals

POSTING_COLUMNS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount",
                   "debet_amount", "src_file", "loaded_at"]


def posting_side_totals(postings: DataFrame) -> DataFrame:
    """Per day and account on either side: raw credit and debit sums and the
    number of postings on each side, known accounts or not."""
    return side_totals(postings).withColumnRenamed("on_date", "oper_date")


def accounts_named(postings: DataFrame) -> DataFrame:
    """(account_rk) once per posting per distinct account it names."""
    return postings.select(F.explode(F.array_distinct(
        F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk"))


def posting_counts_by_account(postings: DataFrame) -> DataFrame:
    """(account_rk, postings): rows naming the account on either side, a row
    naming it twice counted once."""
    return accounts_named(postings).groupBy("account_rk").agg(F.count(F.lit(1)).alias("postings"))


def unmatched_posting_accounts(postings: DataFrame, snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts in postings missing from the snapshot table or the account
    dimension, with their posting counts and where they are known."""
    counts = posting_counts_by_account(postings)
    snap = snapshots.select("account_rk").distinct().withColumn("in_snapshots", F.lit(True))
    vers = accounts.select("account_rk").distinct().withColumn("in_versions", F.lit(True))
    j = counts.join(snap, "account_rk", "left").join(vers, "account_rk", "left")
    j = j.select("account_rk", "postings",
                 F.coalesce("in_snapshots", F.lit(False)).alias("in_snapshots"),
                 F.coalesce("in_versions", F.lit(False)).alias("in_versions"))
    return j.where(~F.col("in_snapshots") | ~F.col("in_versions"))


def postings_for_accounts(postings: DataFrame, accounts: list[int]) -> DataFrame:
    """Postings with a listed account on either side, each posting once,
    ordered by business date then arrival."""
    hit = F.col("credit_account_rk").isin(*accounts) | F.col("debet_account_rk").isin(*accounts)
    return postings.where(hit).select(*POSTING_COLUMNS).orderBy("oper_date", "loaded_at")


def is_late(oper_date="oper_date", loaded_at="loaded_at") -> F.Column:
    """Arrived at or after 00:00 UTC of the day after the business date."""
    return utc_day_number(F.col(loaded_at)) > F.unix_date(F.col(oper_date))


def late_posting_days(postings: DataFrame) -> DataFrame:
    """Days that received postings after they closed."""
    late = is_late()
    delay = utc_day_number(F.col("loaded_at")) - F.unix_date(F.col("oper_date"))
    g = postings.groupBy("oper_date").agg(
        F.count_if(late).alias("late_postings"),
        F.count_distinct(F.when(late, F.col("src_file"))).alias("late_files"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"))
    return g.where(F.col("late_postings") > 0)


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) with more than one row."""
    return (postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def posting_files_summary(postings: DataFrame) -> DataFrame:
    """Per source file: rows, business-date and arrival ranges, late rows and
    rows with a missing amount."""
    return postings.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("oper_date").alias("first_oper_date"), F.max("oper_date").alias("last_oper_date"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(is_late()).alias("late_rows"),
        F.count_if(F.col("credit_amount").isNull() | F.col("debet_amount").isNull()).alias("null_amount_rows"))


def approx_active_accounts_daily(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: an estimate of the distinct accounts on either side (a
    HyperLogLog++ sketch with relative standard deviation ``rsd``) and the
    exact posting count."""
    legs = postings.select("oper_date", F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(1).alias("first")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(0).alias("first")))))
    return legs.groupBy("oper_date").agg(
        F.approx_count_distinct("account_rk", rsd).cast("bigint").alias("active_accounts"),
        F.sum("first").cast("bigint").alias("postings"))


def approx_posting_amount_quantiles(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: approximate median, 90th and 99th percentile of credit
    amounts (rank error at most 1/``accuracy`` of the month's values) and
    the exact count of non-NULL amounts."""
    amt = F.col("credit_amount").cast("double")
    q = F.percentile_approx(amt, [0.5, 0.9, 0.99], accuracy)
    g = postings.groupBy(month_start(F.col("oper_date")).alias("month")).agg(
        F.count("credit_amount").alias("amounts"), q.alias("q"))
    return g.select("month", "amounts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def heavy_hitter_accounts(postings: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Accounts named by at least ``threshold`` of all postings, with their
    posting counts and share. Counts are exact: one grouped aggregate whose
    partial aggregation keeps the shuffle at one row per account and task,
    however hot an account is. The posting total is a single scalar."""
    n = postings.count()
    counts = posting_counts_by_account(postings)
    return counts.where(F.col("postings") >= F.lit(threshold * n)).select(
        "account_rk", "postings", (F.col("postings") / F.lit(float(max(n, 1)))).alias("share"))


def number_history(accounts: DataFrame) -> DataFrame:
    """(version_rk, starts, next_start, account_number, currency_code): each version
    of an account holds until the next one starts, whether or not it is still open."""
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    v = accounts.select("account_rk", "data_actual_date", "account_number", "currency_code").distinct()
    return v.select(F.col("account_rk").alias("version_rk"), F.col("data_actual_date").alias("starts"),
                    F.lead("data_actual_date").over(w).alias("next_start"), "account_number", "currency_code")


def interledger_flows(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly flows between ledger prefixes of the credit and debit
    accounts, each account mapped through its version valid on the posting
    date (NULL prefix without one).

    Postings are first summed per day and account pair. Accounts are joined as
    ranges of days: a row for each day would be too many to broadcast, and Spark
    can't foresee their number."""
    pairs = postings.groupBy("oper_date", "credit_account_rk", "debet_account_rk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("credit_amount").alias("cr"), F.sum("debet_amount").alias("db"))
    valid = one_history(accounts.select("account_rk", "data_actual_date", "data_actual_end_date",
                                        ledger_prefix(F.col("account_number")).alias("prefix")), "account_rk")
    for side in ("credit", "debet"):
        v = valid.select(F.col("account_rk").alias("version_rk"), F.col("data_actual_date").alias("starts"),
                         F.col("data_actual_end_date").alias("ends"), F.col("prefix").alias(f"{side}_prefix"))
        pairs = pairs.join(v.hint("merge"), (F.col(f"{side}_account_rk") == F.col("version_rk"))
                           & (F.col("oper_date") >= F.col("starts"))
                           & (F.col("ends").isNull() | (F.col("oper_date") <= F.col("ends"))), "left")
        pairs = pairs.drop("version_rk", "starts", "ends", f"{side}_account_rk")
    return pairs.groupBy(month_start(F.col("oper_date")).alias("month"), "credit_prefix", "debet_prefix").agg(
        F.sum("n").cast("bigint").alias("postings"),
        F.coalesce(sum_money("cr"), zero_money()).alias("credit_amount"),
        F.coalesce(sum_money("db"), zero_money()).alias("debet_amount"))


def top_accounts_by_turnover(turnover: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` accounts with the largest rouble turnover (debit
    plus credit), ties to the smaller account. The row-number filter lets
    Spark cut each month to ``k`` rows per task before the shuffle."""
    per = turnover.groupBy(month_start(F.col("on_date")).alias("month"), "account_rk").agg(
        sum_money(F.col("debet_amount_rub") + F.col("credit_amount_rub")).alias("turnover_rub"))
    w = Window.partitionBy("month").orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "account_rk", "turnover_rub")
