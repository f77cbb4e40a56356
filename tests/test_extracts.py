import collections
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleanse, reconcile
from ledgerline.schemas import ALL_TARGETS
from ledgerline.sources import extracts
from tests import extract_model as M
from tests.helpers import assert_same_rows, data_dir, norm, rows_of

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def ds(request, spark):
    root = data_dir(request.param)
    lines = spark.read.parquet(os.path.join(root, "extract_lines.parquet"))
    files = M.load_lines(os.path.join(root, "extract_lines.parquet"))
    return root, lines, M.records(files)


def n(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def test_read_extract(ds):
    _, lines, recs = ds
    want = []
    for f, (t, header, data) in recs.items():
        for ln, text, flds in data:
            want.append((f, ln, flds))
    assert_same_rows(rows_of(extracts.read_extract(lines)), n(want), "read_extract")


def test_manifest(ds):
    root, lines, _ = ds
    files = M.load_lines(os.path.join(root, "extract_lines.parquet"))
    want = []
    for f, ls in files.items():
        raw = [b for _, b in ls]
        if all(max(b, default=0) < 0x80 for b in raw):
            enc = "ascii"
        else:
            try:
                [(b[3:] if i == 0 and b.startswith(b"\xef\xbb\xbf") else b).decode("utf-8") for i, b in enumerate(raw)]
                enc = "utf-8"
            except UnicodeDecodeError:
                enc = "windows-1251"
        t = M.target_of(f)
        want.append((f, t, enc, raw[0].startswith(b"\xef\xbb\xbf"), all(b.endswith(b"\r") for b in raw),
                     "," if t in M.LOAN else ";", len(raw) - 1))
    assert_same_rows(rows_of(extracts.extract_manifest(lines)), n(want), "manifest")


def test_dedup_keep_first(ds):
    _, lines, recs = ds
    want = [(f, ln) for t in M.CORE for f, ln, *_ in M.kept_lines(recs, t)]
    got = cleanse.dedup_keep_first(extracts.records(lines)).select("file_name", "line_no")
    assert_same_rows(rows_of(got), n(want), "dedup")


def test_cast_dates_and_numbers(ds):
    _, lines, recs = ds
    dates, nums = set(), set()
    for f, (t, header, data) in recs.items():
        if t not in M.CORE:
            continue
        cols = ALL_TARGETS[t].columns
        for _, _, flds in data:
            for c in cols:
                if c in M.DATE_COLS:
                    dates.add((t, c, flds.get(c), M.parse_date(flds.get(c), M.DATES.get(t, "ymd"))))
                if c in M.NUMERIC:
                    v = M.parse_num(flds.get(c))
                    nums.add((t, c, flds.get(c), None if v is None else v.quantize(M.decimal.Decimal("0.00000001"))))
    recs_df = extracts.records(lines)
    assert_same_rows(rows_of(cleanse.cast_dates(recs_df)), n(dates), "cast_dates")
    assert_same_rows(rows_of(cleanse.cast_numbers(recs_df)), n(nums), "cast_numbers")


def test_conform_and_quarantine(ds):
    _, lines, recs = ds
    counts = collections.Counter()
    quarantine = []
    for t in M.CORE:
        for r in M.checked(recs, t, ALL_TARGETS[t].columns):
            for reason in r["reasons"]:
                counts[(t, reason)] += 1
            if r["reasons"]:
                quarantine.append((r["file"], r["line_no"], t, r["reasons"][0], r["text"]))
    recs_df = extracts.records(lines)
    assert_same_rows(rows_of(cleanse.conform_violations(recs_df)),
                     n([(t, rule, c) for (t, rule), c in counts.items()]), "conform")
    assert_same_rows(rows_of(cleanse.quarantine(recs_df)), n(quarantine), "quarantine")


@pytest.mark.parametrize("target", ["ft_balance_f", "md_account_d", "md_exchange_rate_d", "md_ledger_account_s",
                                    "md_currency_d"])
def test_upsert_matches_sequential_load(ds, spark, target):
    root, lines, recs = ds
    spec = ALL_TARGETS[target]
    cols = spec.columns
    current = spark.read.parquet(os.path.join(root, f"{spec.name}.parquet")).select(*cols)
    accepted = [r for r in M.checked(recs, target, cols) if not r["reasons"]]
    want = M.upsert([r.asDict() for r in current.collect()], cols, list(spec.keys), accepted)
    acc_df = cleanse.checked(extracts.records(lines), target).where(F.col("reason").isNull())
    got = reconcile.upsert(current, acc_df, spec)
    assert_same_rows(rows_of(got), n(want), f"upsert {target}")


# Made-up lines for the test, not real extract data.
@pytest.mark.parametrize("text,sep,want", [
    (";21132;renamed;2008-01-01", ";", [None, "21132", "renamed", "2008-01-01"]),
    ('a;"b;c";""', ";", ["a", "b;c", None]),
    ('x,"say ""hi""",', ",", ["x", 'say "hi"', None]),
    ("", ";", [None]),
    (";;", ";", [None, None, None]),
    (" lead; trail ", ";", [" lead", " trail "]),
])
def test_split_fields(spark, text, sep, want):
    from ledgerline.functions.text import split_fields
    got = spark.createDataFrame([(text,)], "t string").select(split_fields(F.col("t"), sep).alias("v")).first().v
    assert got == want


def test_read_extract_files_keeps_bytes_and_order(spark, tmp_path):
    from ledgerline.sources.csv_files import read_extract_files
    folder = tmp_path / "files"
    folder.mkdir()
    # Made-up extract files for the test.
    files = {
        "ft_balance_f_a.csv": "﻿ON_DATE;ACCOUNT_RK\r\n" + "".join(f"0{i % 9 + 1}.01.2018;{i}\r\n" for i in range(400)),
        "md_ledger_account_s_b.csv": ("LEDGER_ACCOUNT;LEDGER_ACCOUNT_NAME\n20202;Касса\n\n30102;Счета, прочие ").encode("cp1251"),
    }
    for name, content in files.items():
        (folder / name).write_bytes(content.encode("utf-8") if isinstance(content, str) else content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = read_extract_files(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for name in files:
        data = (folder / name).read_bytes()
        if data.startswith(b"\xef\xbb\xbf"):
            data = data[3:]
        parts = data.split(b"\n")
        if parts[-1] == b"":
            parts = parts[:-1]
        want += [(name, i + 1, p) for i, p in enumerate(parts)]
    assert sorted((r.file_name, r.line_no, bytes(r.line)) for r in got) == sorted(want)
    recs = {(r.file_name, r.line_no): r.fields for r in extracts.read_extract(read_extract_files(spark, str(folder))).collect()}
    assert recs[("md_ledger_account_s_b.csv", 4)] == {"ledger_account": "30102", "ledger_account_name": "Счета, прочие "}
    assert recs[("ft_balance_f_a.csv", 2)] == {"on_date": "01.01.2018", "account_rk": "0"}


def test_change_counts_match_sequential_model(ds, spark):
    root, lines, recs = ds
    recs_df = extracts.records(lines)
    for target in ("ft_balance_f", "md_account_d"):
        spec = ALL_TARGETS[target]
        cols = spec.columns
        current = spark.read.parquet(os.path.join(root, f"{spec.name}.parquet")).select(*cols)
        accepted = [r for r in M.checked(recs, target, cols) if not r["reasons"]]
        want = M.change_counts([r.asDict() for r in current.collect()], cols, list(spec.keys), accepted)
        acc_df = cleanse.checked(recs_df, target).where(F.col("reason").isNull())
        got = {r.file_name: (r.inserted, r.updated, r.unchanged)
               for r in reconcile.change_counts(current, acc_df, spec).collect()}
        assert got == want, target


def test_long_and_continued_quoted_fields(spark):
    from ledgerline.functions.text import split_fields
    long = "x" * 100_000
    text = f'1;"{long}";"abc"def;"a""b";' + '"' + '""' * 50_000 + '"'
    got = spark.createDataFrame([(text,)], "t string").select(split_fields(F.col("t"), ";").alias("v")).first().v
    assert got == ["1", long, "abcdef", 'a"b', '"' * 50_000]


def test_equal_header_names_and_one_carriage_return(spark):
    from ledgerline.sources.extracts import read_extract
    lines = [("md_currency_d_1.csv", 1, b"A;A;B"), ("md_currency_d_1.csv", 2, b"1;2;3\r\r")]
    rows = spark.createDataFrame([(f, n, bytearray(b)) for f, n, b in lines], "file_name string, line_no int, line binary")
    assert read_extract(rows).first()["fields"] == {"a": "1", "b": "3\r"}


def test_zero_is_plain_without_ansi(spark):
    from decimal import Decimal

    from ledgerline.sources.csv_files import csv_lines
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = spark.createDataFrame([(Decimal(0),), (None,), (Decimal("-123456789012345.00000001"),)], "v decimal(23,8)")
        assert {r["line"] for r in csv_lines(rows).collect()} == {
            "v", "0.00000000", "", "-123456789012345.00000001"}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def made_up_lines(spark, files):
    rows = [(name, i, bytearray(text.encode())) for name, lines in files.items() for i, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def test_headers_are_checked_against_their_tables(spark):
    # Made-up headers: a byte-order mark, an odd name, a short one and a quoted one.
    lines = made_up_lines(spark, {
        "ft_balance_f_1.csv": ["﻿ON_DATE;EXTRA;ACCOUNT_RK\r", "01.01.2018;;1\r"],
        "product_info.csv": ['"PRODUCT_RK",product_name,effective_from_date,effective_to_date'],
    })
    got = {r.file_name: (r.present, r.missing, r.unknown) for r in extracts.extract_header_check(lines).collect()}
    assert got == {
        "ft_balance_f_1.csv": (["on_date", "account_rk"], ["currency_rk", "balance_out"], ["extra"]),
        "product_info.csv": (["product_rk", "product_name", "effective_from_date", "effective_to_date"], [], [])}


def test_currency_codes_become_whole_numbers(spark):
    # Made-up codes, one of them no number.
    codes = ["643.0", "36", "036", "-5.7", "RUB", "", "643.0"]
    lines = made_up_lines(spark, {"md_currency_d_1.csv": [
        "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR",
        *[f"{i};2018-01-01;;{code};X" for i, code in enumerate(codes)]]})
    got = {r.raw_text: (r.normalized, r.is_numeric) for r in cleanse.normalize_currency_code(extracts.records(lines)).collect()}
    assert got == {"643.0": ("643", True), "36": ("36", True), "036": ("36", True), "-5.7": ("-5", True),
                   "RUB": (None, False), None: (None, None)}
