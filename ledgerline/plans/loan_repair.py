"""Repair of tables from their extracts, and the payment-holiday mart.

The repair run keeps scratch copies of the loan tables, writes the two-way
differences between the extracts and the tables, appends the distinct
extract rows the tables lack (a rerun appends nothing) and rebuilds the
holiday mart from the extended tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.loans import loan_holiday_info
from ledgerline.operators.reconcile import table_diff
from ledgerline.plans.marts import logged
from ledgerline.plans.warehouse import RunLog, Warehouse
from ledgerline.schemas import DEAL, HOLIDAY, LOAN_HOLIDAY_INFO, PRODUCT, TableSpec

MART = "loan_holiday_info"


def refresh_loan_holiday_info(wh: Warehouse) -> None:
    """Rebuild the whole mart from the warehouse's loan tables."""
    def body():
        mart = loan_holiday_info(wh.read(DEAL.name, DEAL.schema), wh.read(HOLIDAY.name, HOLIDAY.schema),
                                 wh.read(PRODUCT.name, PRODUCT.schema))
        wh.overwrite(mart, MART)

    logged(RunLog(wh), MART, "refresh_loan_holiday_info", body)


def clone_table(wh: Warehouse, source: str, target: str) -> None:
    """Scratch snapshot of a warehouse table."""
    wh.overwrite(wh.read(source), target)


def append_missing(wh: Warehouse, spec: TableSpec, before: DataFrame, extract: DataFrame) -> int:
    """Writes the two-way difference between ``extract`` and the table's rows
    ``before`` to ``diff_<table>`` and appends the rows the table lacks, whose
    number is returned. Other rows stay as they are; a rerun appends nothing."""
    diff = f"diff_{spec.name}"
    wh.overwrite(table_diff(extract, before, spec.columns), diff)
    missing = wh.read(diff).where(F.col("side") == "extract_only").select(*spec.columns)
    count = missing.count()
    if count:
        wh.append(missing, spec.name)
    return count


def reconcile_loans(wh: Warehouse, deal_extract: DataFrame, product_extract: DataFrame) -> dict[str, int]:
    """The repair run over the warehouse's loan tables; returns the number of
    rows appended per table."""
    appended = {}
    for spec, extract in ((DEAL, deal_extract), (PRODUCT, product_extract)):
        clone_table(wh, spec.name, f"scratch_{spec.name}")
        before = wh.read(f"scratch_{spec.name}", spec.schema)
        appended[spec.name] = append_missing(wh, spec, before, extract)
    clone_table(wh, HOLIDAY.name, f"scratch_{HOLIDAY.name}")
    refresh_loan_holiday_info(wh)
    return appended


def read_mart(wh: Warehouse) -> DataFrame:
    return wh.read(MART, LOAN_HOLIDAY_INFO).select(*LOAN_HOLIDAY_INFO.fieldNames())
