"""Declared warehouse tables: column types, keys and text length limits.

Money is ``decimal(23,8)``; rates are ``decimal(14,8)``. Keys are the
natural keys a load upserts by; ``None`` means the table has no key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)
EXACT = T.DecimalType(38, 8)

# Account type letters of the chart of accounts: Cyrillic A (asset) and
# Cyrillic Pe (liability), U+0410 and U+041F.
ASSET = "А"
LIABILITY = "П"

# Numeric currency codes of the rouble (the current and the pre-1998 code).
ROUBLE_CODES = ("810", "643")

# Number of leading account-number characters that name the ledger account.
LEDGER_PREFIX_LEN = 5


@dataclass(frozen=True)
class TableSpec:
    """``dated_by`` is the date column by whose months a loaded table is stored; for a
    keyed table it is part of the key."""
    name: str
    schema: T.StructType
    keys: tuple[str, ...] | None = None
    dated_by: str | None = None
    required: tuple[str, ...] = ()
    max_len: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


D, L, S, I, B, TS = T.DateType(), T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.TimestampType()

BALANCE = TableSpec(
    "acct_balance",
    _struct(("on_date", D), ("account_rk", L), ("currency_rk", L), ("balance_out", MONEY)),
    keys=("on_date", "account_rk"),
    dated_by="on_date",
    required=("on_date", "account_rk"),
)

POSTING = TableSpec(
    "gl_postings",
    _struct(("oper_date", D), ("credit_account_rk", L), ("debet_account_rk", L),
            ("credit_amount", MONEY), ("debet_amount", MONEY)),
    keys=None,
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
)

ACCOUNT = TableSpec(
    "acct_versions",
    _struct(("data_actual_date", D), ("data_actual_end_date", D), ("account_rk", L),
            ("account_number", S), ("char_type", S), ("currency_rk", L), ("currency_code", S)),
    keys=("data_actual_date", "account_rk"),
    dated_by="data_actual_date",
    required=("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"),
    max_len={"account_number": 20, "char_type": 1, "currency_code": 3},
)

CURRENCY = TableSpec(
    "currency_versions",
    _struct(("currency_rk", L), ("data_actual_date", D), ("data_actual_end_date", D),
            ("currency_code", S), ("code_iso_char", S)),
    keys=("currency_rk", "data_actual_date"),
    dated_by="data_actual_date",
    required=("currency_rk", "data_actual_date"),
    max_len={"currency_code": 3, "code_iso_char": 3},
)

RATE_TABLE = TableSpec(
    "fx_rates",
    _struct(("data_actual_date", D), ("data_actual_end_date", D), ("currency_rk", L),
            ("reduced_cource", RATE), ("code_iso_num", S)),
    keys=("data_actual_date", "currency_rk"),
    dated_by="data_actual_date",
    required=("data_actual_date", "currency_rk"),
    max_len={"code_iso_num": 3},
)

LEDGER = TableSpec(
    "ledger_chart",
    _struct(("chapter", S), ("chapter_name", S), ("section_number", I), ("section_name", S),
            ("subsection_name", S), ("ledger1_account", I), ("ledger1_account_name", S),
            ("ledger_account", I), ("ledger_account_name", S), ("characteristic", S),
            ("start_date", D), ("end_date", D),
            ("is_resident", I), ("is_reserve", I), ("is_reserved", I), ("is_loan", I),
            ("is_reserved_assets", I), ("is_overdue", I), ("is_interest", I), ("is_rub_only", I),
            ("pair_account", S), ("min_term", S), ("min_term_measure", S), ("max_term", S),
            ("max_term_measure", S), ("ledger_acc_full_name_translit", S), ("is_revaluation", S),
            ("is_correct", S)),
    keys=("ledger_account", "start_date"),
    dated_by="start_date",
    required=("ledger_account", "ledger_account_name", "start_date"),
)

PRODUCT = TableSpec(
    "loan_products",
    _struct(("product_rk", L), ("product_name", S), ("effective_from_date", D),
            ("effective_to_date", D)),
    dated_by="effective_from_date",
)

DEAL = TableSpec(
    "loan_deals",
    _struct(("deal_rk", L), ("deal_num", S), ("deal_name", S), ("deal_sum", MONEY),
            ("client_rk", L), ("account_rk", L), ("agreement_rk", L), ("deal_start_date", D),
            ("department_rk", L), ("product_rk", L), ("deal_type_cd", S),
            ("effective_from_date", D), ("effective_to_date", D)),
    dated_by="effective_from_date",
)

HOLIDAY = TableSpec(
    "loan_holidays",
    _struct(("deal_rk", L), ("loan_holiday_type_cd", S), ("loan_holiday_start_date", D),
            ("loan_holiday_finish_date", D), ("loan_holiday_fact_finish_date", D),
            ("loan_holiday_finish_flg", B), ("loan_holiday_last_possible_date", D),
            ("effective_from_date", D), ("effective_to_date", D)),
)

LOAD_LOG = TableSpec(
    "load_log",
    _struct(("event_id", L), ("log_id", L), ("table_name", S), ("status", S), ("message", S),
            ("start_time", TS), ("end_time", TS)),
    keys=("event_id",),
)

TURNOVER_MART = _struct(("on_date", D), ("account_rk", L), ("credit_amount", MONEY),
                        ("credit_amount_rub", MONEY), ("debet_amount", MONEY),
                        ("debet_amount_rub", MONEY))

BALANCE_MART = _struct(("on_date", D), ("account_rk", L), ("balance_out", MONEY),
                       ("balance_out_rub", MONEY))

FORM_101_FAMILIES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM_101_SPLITS = ("rub", "val", "total")
FORM_101_KEYS = ("from_date", "to_date", "chapter", "ledger_account", "characteristic")


def form_101_measures() -> list[str]:
    """The 24 report measures in report order: each family and split,
    followed by its thousands twin."""
    out = []
    for fam in FORM_101_FAMILIES:
        for split in FORM_101_SPLITS:
            out += [f"{fam}_{split}", f"r_{fam}_{split}"]
    return out


FORM_101 = _struct(("from_date", D), ("to_date", D), ("chapter", S), ("ledger_account", S),
                   ("characteristic", S), *[(m, MONEY) for m in form_101_measures()])

LOAN_HOLIDAY_INFO = _struct(
    ("deal_rk", L), ("effective_from_date", D), ("effective_to_date", D), ("agreement_rk", L),
    ("account_rk", L), ("client_rk", L), ("department_rk", L), ("product_rk", L),
    ("product_name", S), ("deal_type_cd", S), ("deal_start_date", D), ("deal_name", S),
    ("deal_number", S), ("deal_sum", MONEY), ("loan_holiday_type_cd", S),
    ("loan_holiday_start_date", D), ("loan_holiday_finish_date", D),
    ("loan_holiday_fact_finish_date", D), ("loan_holiday_finish_flg", B),
    ("loan_holiday_last_possible_date", D))

# Extract file targets: the file name starts with the target. Core targets
# are ';'-separated; loan targets are ','-separated.
CORE_TARGETS = {
    "ft_balance_f": BALANCE,
    "md_account_d": ACCOUNT,
    "ft_posting_f": POSTING,
    "md_currency_d": CURRENCY,
    "md_exchange_rate_d": RATE_TABLE,
    "md_ledger_account_s": LEDGER,
}
LOAN_TARGETS = {"product_info": PRODUCT, "deal_info": DEAL}
ALL_TARGETS = {**CORE_TARGETS, **LOAN_TARGETS}

# Date text format per core target: 'dmy.' is day.month.year, 'dmy-' is
# day-month-year, 'ymd' is year-month-day.
DATE_FORMATS = {
    "ft_balance_f": "dmy.",
    "ft_posting_f": "dmy-",
    "md_account_d": "ymd",
    "md_currency_d": "ymd",
    "md_exchange_rate_d": "ymd",
    "md_ledger_account_s": "ymd",
    "product_info": "ymd",
    "deal_info": "ymd",
}


def separator(target: str) -> str:
    return "," if target in LOAN_TARGETS else ";"
