"""A plain-Python model of extract decoding, parsing, cleansing and loading,
used as a brute-force check of the Spark operators on small data."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re
from collections import defaultdict

import duckdb

CORE = {
    "ft_balance_f": dict(cols=["on_date", "account_rk", "currency_rk", "balance_out"], keys=["on_date", "account_rk"],
                         required=["on_date", "account_rk"], lens={}),
    "md_account_d": dict(cols=["data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type",
                               "currency_rk", "currency_code"], keys=["data_actual_date", "account_rk"],
                         required=["data_actual_date", "data_actual_end_date", "account_rk", "account_number",
                                   "char_type", "currency_rk", "currency_code"],
                         lens={"account_number": 20, "char_type": 1, "currency_code": 3}),
    "ft_posting_f": dict(cols=["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"],
                         keys=None, required=["oper_date", "credit_account_rk", "debet_account_rk"], lens={}),
    "md_currency_d": dict(cols=["currency_rk", "data_actual_date", "data_actual_end_date", "currency_code",
                                "code_iso_char"], keys=["currency_rk", "data_actual_date"],
                          required=["currency_rk", "data_actual_date"], lens={"currency_code": 3, "code_iso_char": 3}),
    "md_exchange_rate_d": dict(cols=["data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource",
                                     "code_iso_num"], keys=["data_actual_date", "currency_rk"],
                               required=["data_actual_date", "currency_rk"], lens={"code_iso_num": 3}),
    "md_ledger_account_s": dict(cols=None, keys=["ledger_account", "start_date"],
                                required=["ledger_account", "ledger_account_name", "start_date"], lens={}),
}
LOAN = ["product_info", "deal_info"]
DATES = {"ft_balance_f": "dmy.", "ft_posting_f": "dmy-"}
LONGS = {"account_rk", "currency_rk", "credit_account_rk", "debet_account_rk", "deal_rk", "client_rk",
         "agreement_rk", "department_rk", "product_rk"}
INTS = {"section_number", "ledger1_account", "ledger_account", "is_resident", "is_reserve", "is_reserved", "is_loan",
        "is_reserved_assets", "is_overdue", "is_interest", "is_rub_only"}
DECS = {"balance_out", "credit_amount", "debet_amount", "reduced_cource", "deal_sum"}
DATE_COLS = {"on_date", "oper_date", "data_actual_date", "data_actual_end_date", "start_date", "end_date",
             "deal_start_date", "effective_from_date", "effective_to_date"}
NUMERIC = ["account_rk", "currency_rk", "credit_account_rk", "debet_account_rk", "balance_out", "credit_amount",
           "debet_amount", "reduced_cource", "section_number", "ledger1_account", "ledger_account"]


def target_of(name):
    for t in [*CORE, *LOAN]:
        if name.startswith(t):
            return t
    return None


def load_lines(path):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()
    files = defaultdict(list)
    for f, n, b in rows:
        files[f].append((n, bytes(b)))
    return {f: sorted(v) for f, v in files.items()}


def decode_file(lines):
    raw = [b[3:] if b.startswith(b"\xef\xbb\xbf") else b for _, b in lines]
    try:
        txt = [b.decode("utf-8") for b in raw]
    except UnicodeDecodeError:
        txt = [b.decode("cp1251", errors="replace") for b in raw]
    return [(n, t[:-1] if t.endswith("\r") else t) for (n, _), t in zip(lines, txt)]


def split(text, sep):
    vals = next(csv.reader([text], delimiter=sep, quotechar='"'), [])
    if text == "":
        vals = [""]
    return [v if v != "" else None for v in vals]


def records(files):
    """{file: (target, header, [(line_no, text, fields)])}"""
    out = {}
    for f, lines in files.items():
        t = target_of(f)
        sep = "," if t in LOAN else ";"
        dec = decode_file(lines)
        header = [(h or "").lower() for h in split(dec[0][1], sep)]
        data = []
        for n, text in dec[1:]:
            vals = split(text, sep)
            data.append((n, text, dict(zip(header, vals))))
        out[f] = (t, header, data)
    return out


def parse_date(s, fmt):
    if s is None:
        return None
    pats = {"dmy.": r"(\d{1,2})\.(\d{1,2})\.(\d{4})", "dmy-": r"(\d{1,2})-(\d{1,2})-(\d{4})",
            "ymd": r"(\d{4})-(\d{1,2})-(\d{1,2})"}
    m = re.fullmatch(pats[fmt], s)
    if not m:
        return None
    a, b, c = (int(x) for x in m.groups())
    y, mo, d = (c, b, a) if fmt != "ymd" else (a, b, c)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def parse_num(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return None
    return decimal.Decimal(s)


def cast(target, col, s):
    if col in DATE_COLS:
        return parse_date(s, DATES.get(target, "ymd"))
    if col in LONGS or col in INTS:
        return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None
    if col in DECS:
        v = parse_num(s)
        return None if v is None else v.quantize(decimal.Decimal("0.00000001"))
    if target == "md_currency_d" and col == "currency_code" and s is not None:
        v = parse_num(s)
        return s if v is None else str(int(v))
    return s


def kept_lines(recs, target):
    """[(file, line_no, text, fields)] after the first-line-per-raw-key rule."""
    keys = CORE[target]["keys"]
    out = []
    for f in sorted(recs):
        t, header, data = recs[f]
        if t != target:
            continue
        seen = set()
        for n, text, flds in data:
            if keys is not None:
                k = tuple(flds.get(c) for c in keys)
                if k in seen:
                    continue
                seen.add(k)
            out.append((f, n, text, flds, header))
    return out


def checked(recs, target, cols):
    spec = CORE[target]
    rows = []
    seen_keys = set()
    for f, n, text, flds, header in kept_lines(recs, target):
        row = {c: cast(target, c, flds.get(c)) for c in cols}
        reasons = []
        if any(row[c] is None for c in spec["required"]):
            reasons.append("null_required")
        if any(row[c] is not None and len(row[c]) > n_ for c, n_ in spec["lens"].items()):
            reasons.append("too_long")
        if spec["keys"] is not None:
            k = tuple(row[c] for c in spec["keys"])
            if all(x is not None for x in k):
                if (f, k) in seen_keys:
                    reasons.append("duplicate_key")
                seen_keys.add((f, k))
        rows.append(dict(file=f, line_no=n, text=text, row=row, reasons=reasons,
                         supplied={c for c in cols if c in header}))
    return rows


def upsert(table_rows, cols, keys, incoming):
    """Sequential model: apply accepted rows file by file."""
    state = {tuple(r[c] for c in keys): dict(r) for r in table_rows}
    for f in sorted({r["file"] for r in incoming}):
        for r in [x for x in incoming if x["file"] == f]:
            k = tuple(r["row"][c] for c in keys)
            cur = state.get(k, {c: None for c in cols})
            for c in cols:
                if c in r["supplied"] or c in keys:
                    cur[c] = r["row"][c]
            state[k] = cur
    return [tuple(v[c] for c in cols) for v in state.values()]


def change_counts(table_rows, cols, keys, incoming):
    """Per file, applied in name order: keys inserted, updated, unchanged."""
    state = {tuple(r[c] for c in keys): dict(r) for r in table_rows}
    out = {}
    for f in sorted({r["file"] for r in incoming}):
        ins = upd = same = 0
        for r in [x for x in incoming if x["file"] == f]:
            k = tuple(r["row"][c] for c in keys)
            if k not in state:
                ins += 1
                state[k] = {c: (r["row"][c] if (c in r["supplied"] or c in keys) else None) for c in cols}
                continue
            cur = state[k]
            if any(cur[c] != r["row"][c] for c in cols if c in r["supplied"] and c not in keys):
                upd += 1
            else:
                same += 1
            for c in cols:
                if c in r["supplied"]:
                    cur[c] = r["row"][c]
        out[f] = (ins, upd, same)
    return out
