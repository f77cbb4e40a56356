"""Loan deals, payment holidays and products: the holiday mart and checks
on how deal, holiday and product versions line up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.money import money, zero_money
from ledgerline.operators.history import overlap_counts
from ledgerline.operators.skew import skew_safe_left_join
from ledgerline.operators.temporal import lit_date

HOLIDAY_COLUMNS = ["loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date",
                   "loan_holiday_fact_finish_date", "loan_holiday_finish_flg",
                   "loan_holiday_last_possible_date"]


def loan_holiday_info(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Every deal row with the holidays of the same deal and version date and
    the products of the same key and version date. Each combination of
    matches is a row (repeats multiply); no match gives NULLs. The effective
    dates come from the holiday, so they are NULL without one. The holiday
    join splits deals holding a large share of all holidays."""
    h = holidays.select(*[F.col(c).alias(f"h_{c}") for c in holidays.columns])
    p = products.select(*[F.col(c).alias(f"p_{c}") for c in ("product_rk", "product_name", "effective_from_date")])
    j = skew_safe_left_join(deals, h, ["deal_rk", "effective_from_date"], ["h_deal_rk", "h_effective_from_date"])
    j = j.join(p, (F.col("product_rk") == F.col("p_product_rk"))
               & (F.col("effective_from_date") == F.col("p_effective_from_date")), "left")
    return j.select(
        "deal_rk", F.col("h_effective_from_date").alias("effective_from_date"),
        F.col("h_effective_to_date").alias("effective_to_date"),
        "agreement_rk", "account_rk", "client_rk", "department_rk", "product_rk",
        F.col("p_product_name").alias("product_name"), "deal_type_cd", "deal_start_date", "deal_name",
        F.col("deal_num").alias("deal_number"), F.col("deal_sum").cast("decimal(23,8)").alias("deal_sum"),
        *[F.col(f"h_{c}").alias(c) for c in HOLIDAY_COLUMNS])


def deal_versions_on(deals: DataFrame, day: dt.date) -> DataFrame:
    """Distinct deal rows in force on ``day``, both ends inclusive."""
    d = lit_date(day)
    return deals.where((F.col("effective_from_date") <= d) & (d <= F.col("effective_to_date"))).distinct()


def loan_version_mismatches(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Deal versions whose holidays or product exist only under other
    effective dates, so that the holiday mart loses them."""
    versions = deals.select("deal_rk", "effective_from_date", "product_rk").distinct()
    hol = holidays.groupBy("deal_rk", F.col("effective_from_date").alias("h_from")).agg(
        F.count(F.lit(1)).alias("n"))
    hv = versions.join(hol, "deal_rk", "left").groupBy("deal_rk", "effective_from_date", "product_rk").agg(
        F.coalesce(F.sum(F.when(F.col("h_from") == F.col("effective_from_date"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("holidays_same"),
        F.coalesce(F.sum(F.when(~F.coalesce(F.col("h_from") == F.col("effective_from_date"), F.lit(False)),
                                F.col("n"))), F.lit(0)).cast("bigint").alias("holidays_other"))
    prod = products.select("product_rk", F.col("effective_from_date").alias("p_from")).distinct()
    pv = versions.join(prod, "product_rk", "left").groupBy("deal_rk", "effective_from_date", "product_rk").agg(
        F.coalesce(F.bool_or(F.col("p_from") == F.col("effective_from_date")), F.lit(False)).alias("product_same"))
    known = products.select("product_rk").distinct().withColumn("k", F.lit(True))
    pv = pv.join(known, "product_rk", "left").select(
        "deal_rk", "effective_from_date", "product_rk", "product_same",
        F.coalesce("k", F.lit(False)).alias("product_known"))
    keys = ["deal_rk", "effective_from_date", "product_rk"]
    j = hv.join(pv, [hv[k].eqNullSafe(pv[k]) for k in keys], "inner").select(
        *[hv[k] for k in keys], "holidays_same", "holidays_other", "product_same", "product_known")
    return j.where(((F.col("holidays_other") > 0) & (F.col("holidays_same") == 0))
                   | (F.col("product_known") & ~F.col("product_same")))


def holiday_summary_by_product(mart: DataFrame) -> DataFrame:
    """Per product and holiday type: distinct deals with holidays, distinct
    holidays (deal and start date), and how many of them finished."""
    h = mart.where(F.col("loan_holiday_start_date").isNotNull())
    per_holiday = h.groupBy("product_rk", "loan_holiday_type_cd", "deal_rk", "loan_holiday_start_date").agg(
        F.coalesce(F.bool_or(F.col("loan_holiday_finish_flg")), F.lit(False)).alias("finished"))
    return per_holiday.groupBy("product_rk", "loan_holiday_type_cd").agg(
        F.count_distinct("deal_rk").alias("deals"), F.count(F.lit(1)).alias("holidays"),
        F.count_if("finished").alias("finished"))


def holiday_overlaps(holidays: DataFrame, deals: DataFrame) -> DataFrame:
    """Holidays that share a day with another of the same deal, with their number of
    such ``overlaps``. A holiday is a type, start and finish of a deal, however often it
    is repeated. ``multiplied`` tells whether the holiday mart lists it beside an
    overlapping one for the same deal version."""
    what = ["deal_rk", "loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date"]
    dates = what[2:]
    h = holidays.select(*what, "effective_from_date").where(F.col(dates[0]) <= F.col(dates[1])).where("deal_rk is not null")
    all_of_deal = overlap_counts(h.select(*what).distinct(), ["deal_rk"], *dates)
    versions = ["deal_rk", "effective_from_date"]
    listed = h.distinct().join(deals.select(*versions).distinct(), versions, "left_semi")
    of_version = overlap_counts(listed, versions, *dates).select(*what, F.lit(0).cast("bigint").alias("overlaps"),
                                                                (F.col("overlaps") > 0).alias("multiplied"))
    both = all_of_deal.withColumn("multiplied", F.lit(False)).unionByName(of_version)
    return both.groupBy(*what).agg(F.max("overlaps").alias("overlaps"), F.max("multiplied").alias("multiplied")).where("overlaps > 0")


def holiday_exposure(deals: DataFrame, holidays: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per day of ``days`` and product: deals in force and their sum, and those of them
    on a payment holiday. Each deal counts once, by its version that started last.

    Both tables are read once for all days: every row is sent to the days that it covers,
    and a deal's version and holidays meet in one aggregate, without a join.
    """
    def covered(first: str, last) -> F.Column:
        return F.explode(F.filter(F.array(*[lit_date(d) for d in days]), lambda d: (F.col(first) <= d) & last(d)))

    open_end = lambda d: F.col("effective_to_date").isNull() | (F.col("effective_to_date") >= d)
    # The greatest counts: latest start, larger sum, smaller product; NULL is least.
    version = F.struct("effective_from_date", "deal_sum", (-F.col("product_rk")).alias("order"), "product_rk")
    in_force = deals.select("deal_rk", version.alias("v"), F.lit(False).alias("away"),
                            covered("effective_from_date", open_end).alias("day"))
    end = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    away = holidays.select("deal_rk", F.lit(True).alias("away"), covered("loan_holiday_start_date", lambda d: end >= d).alias("day"))
    per_deal = in_force.unionByName(away, allowMissingColumns=True).groupBy("day", "deal_rk").agg(
        F.max("v").alias("v"), F.max("away").alias("away")).where("v is not null")
    total = lambda value: F.coalesce(money(F.sum(value)), zero_money())
    return per_deal.groupBy("day", F.col("v.product_rk").alias("product_rk")).agg(
        F.count("*").alias("deals"), total(F.col("v.deal_sum")).alias("deal_sum"),
        F.count_if("away").alias("holiday_deals"), total(F.when(F.col("away"), F.col("v.deal_sum"))).alias("holiday_sum"))
