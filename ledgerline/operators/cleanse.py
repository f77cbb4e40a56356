"""Cleansing extract records into typed table rows.

A load applies, per target: keep the first line per raw key text within a
file (file order, before casting), cast every field by the target's rules
(bad text becomes NULL, never an error), then check the declared
constraints: required values, text lengths and keys that collide once cast.
Rejected lines go to quarantine with the first rule they break.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ledgerline.functions.dates import parse_date
from ledgerline.functions.numbers import currency_code_integer, parse_decimal, parse_int, parse_long
from ledgerline.schemas import ALL_TARGETS, CORE_TARGETS, DATE_FORMATS

RULES = ("null_required", "too_long", "duplicate_key")

# Numeric columns of the core extracts.
NUMERIC_COLUMNS = ("account_rk", "currency_rk", "credit_account_rk", "debet_account_rk", "balance_out",
                   "credit_amount", "debet_amount", "reduced_cource", "section_number", "ledger1_account",
                   "ledger_account")


def field(name: str) -> Column:
    return F.col("fields").getItem(name)


def supplied(name: str) -> Column:
    """Whether the line's file header names the column."""
    return F.array_contains(F.col("header"), name)


def cast_field(target: str, name: str, dtype: T.DataType) -> Column:
    """Typed value of one field by the target's rules."""
    raw = field(name)
    if isinstance(dtype, T.DateType):
        return parse_date(raw, DATE_FORMATS[target])
    if isinstance(dtype, T.LongType):
        return parse_long(raw)
    if isinstance(dtype, T.IntegerType):
        return parse_int(raw)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(raw).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lower(raw).isin("true", "t", "1", "y")
    if target == "md_currency_d" and name == "currency_code":
        return F.when(raw.isNull(), raw).otherwise(F.coalesce(currency_code_integer(raw), raw))
    return raw


def typed(recs: DataFrame, target: str) -> DataFrame:
    """Records of one target as typed table columns, plus file_name,
    line_no, line_text and the supplied-column flags ``_s_<column>``."""
    spec = ALL_TARGETS[target]
    r = recs.where(F.col("target") == target)
    cols = [cast_field(target, f.name, f.dataType).alias(f.name) for f in spec.schema.fields]
    flags = [supplied(f.name).alias(f"_s_{f.name}") for f in spec.schema.fields]
    return r.select("file_name", "line_no", "line_text", *cols, *flags)


def raw_key(target: Column) -> Column:
    """The raw key texts of a line as an array, by its target's key columns;
    NULL for targets without a key (posting files keep every line)."""
    expr = None
    for t, spec in CORE_TARGETS.items():
        if spec.keys is None:
            continue
        arr = F.array(*[field(k) for k in spec.keys])
        expr = F.when(target == t, arr) if expr is None else expr.when(target == t, arr)
    return expr


def dedup_keep_first(recs: DataFrame) -> DataFrame:
    """Records kept by the first-line-per-raw-key rule of core files: the
    smallest line per (file, key text), keys compared exactly as written;
    posting files keep every line; loan files are not included. One grouped
    aggregate over all targets, partially aggregated before the shuffle, so
    a key repeated throughout a large file collapses early."""
    core = recs.where(F.col("target").isin(*CORE_TARGETS))
    keyed = core.where(F.col("target") != "ft_posting_f")
    payload = [c for c in core.columns if c != "file_name"]
    first = keyed.groupBy("file_name", raw_key(F.col("target")).alias("_k")).agg(
        F.min_by(F.struct(*payload), F.col("line_no")).alias("_r"))
    kept = first.select("file_name", *[F.col(f"_r.{c}").alias(c) for c in payload])
    return kept.unionByName(core.where(F.col("target") == "ft_posting_f"))


def _column_texts(recs: DataFrame, wanted) -> DataFrame:
    """(target, column_name, raw_text) for each core data line and each of
    its target's columns selected by ``wanted(field)``, in one scan."""
    expr = None
    for t, spec in CORE_TARGETS.items():
        pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), field(f.name).alias("raw_text"))
                          for f in spec.schema.fields if wanted(f)])
        expr = F.when(F.col("target") == t, pairs) if expr is None else expr.when(F.col("target") == t, pairs)
    core = recs.where(F.col("target").isin(*CORE_TARGETS))
    return core.select("target", F.inline(expr))


def cast_dates(recs: DataFrame) -> DataFrame:
    """Distinct date texts of core data lines per target and column, with
    their parsed value."""
    texts = _column_texts(recs, lambda f: isinstance(f.dataType, T.DateType)).distinct()
    value = None
    for t in CORE_TARGETS:
        v = parse_date(F.col("raw_text"), DATE_FORMATS[t])
        value = F.when(F.col("target") == t, v) if value is None else value.when(F.col("target") == t, v)
    return texts.select("target", "column_name", "raw_text", value.alias("value"))


def cast_numbers(recs: DataFrame) -> DataFrame:
    """Distinct numeric texts of core data lines per target and column, with
    their exact decimal value."""
    texts = _column_texts(recs, lambda f: f.name in NUMERIC_COLUMNS).distinct()
    return texts.select("target", "column_name", "raw_text", parse_decimal(F.col("raw_text")).alias("value"))


def normalize_currency_code(recs: DataFrame) -> DataFrame:
    """Distinct currency code texts of the currency extract with their
    normalised form; non-numeric text is flagged."""
    raw = field("currency_code")
    r = recs.where(F.col("target") == "md_currency_d").select(raw.alias("raw_text")).distinct()
    norm = currency_code_integer(F.col("raw_text"))
    return r.select("raw_text", norm.alias("normalized"),
                    F.when(F.col("raw_text").isNotNull(), norm.isNotNull()).alias("is_numeric"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations(rows: DataFrame, target: str) -> DataFrame:
    """Typed, deduplicated rows of one target with one boolean column per
    rule: null_required, too_long, duplicate_key (its cast, non-NULL key
    came on an earlier line of the same file)."""
    spec = ALL_TARGETS[target]
    null_req = F.lit(False)
    for c in spec.required:
        null_req = null_req | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in spec.max_len.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    out = rows.withColumn("null_required", null_req).withColumn("too_long", too_long)
    if spec.keys is None:
        return out.withColumn("duplicate_key", F.lit(False))
    key_ok = F.lit(True)
    for k in spec.keys:
        key_ok = key_ok & F.col(k).isNotNull()
    w = Window.partitionBy("file_name", *spec.keys).orderBy("line_no")
    dup = key_ok & (F.row_number().over(w) > 1)
    return out.withColumn("duplicate_key", dup)


def first_reason() -> Column:
    return (F.when(F.col("null_required"), F.lit("null_required"))
            .when(F.col("too_long"), F.lit("too_long"))
            .when(F.col("duplicate_key"), F.lit("duplicate_key")))


def checked(recs: DataFrame, target: str, kept: DataFrame | None = None,
            transforms: Iterable[Callable[[DataFrame], DataFrame]] = ()) -> DataFrame:
    """Deduplicated, typed, checked rows of one core target with
    ``reason``: NULL for accepted rows, else the first broken rule.
    ``kept`` is the deduplicated records of all targets, when the caller
    checks several targets from one deduplication. ``transforms`` change the
    typed rows before they are checked."""
    kept = dedup_keep_first(recs.where(F.col("target") == target)) if kept is None else kept
    rows = typed(kept, target)
    for change in transforms:
        rows = change(rows)
    return violations(rows, target).withColumn("reason", first_reason())


def conform_violations(recs: DataFrame) -> DataFrame:
    """Per core target and rule, the number of rows breaking it."""
    parts = []
    kept = dedup_keep_first(recs)
    for target in CORE_TARGETS:
        c = checked(recs, target, kept)
        parts.append(c.select(F.lit(target).alias("target"), F.inline(F.array(
            *[F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("int").alias("bad")) for rule in RULES]))))
    g = _union(parts).groupBy("target", "rule").agg(F.sum("bad").cast("bigint").alias("violations"))
    return g.where(F.col("violations") > 0)


def quarantine(recs: DataFrame) -> DataFrame:
    """Every rejected core line with its first broken rule and decoded text."""
    kept = dedup_keep_first(recs)
    parts = [checked(recs, t, kept).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.lit(t).alias("target"), "reason", "line_text") for t in CORE_TARGETS]
    return _union(parts)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Column names in lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def validate(df: DataFrame, checks: dict[str, Column]) -> list[str]:
    """The names of the checks that are false, in order. A check is an aggregate
    over all rows, such as ``F.sum("debet") == F.sum("credit")`` or
    ``F.bool_and(F.col("rate") > 0)``; one that is NULL, as over no rows, holds.
    All are computed in one pass."""
    if not checks:
        return []
    row = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(checks.values())]).first()
    return [name for name, holds in zip(checks, row) if holds is False]


def cast_columns(df: DataFrame, rules: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Casts text columns by rule: ``('datetime', pattern)``, ``('date',
    fmt)``, ``('numeric', None)`` or ``('string', None)``. Bad text gives
    NULL, never an error; NULL stays NULL; columns absent from ``df`` are
    skipped."""
    out = df
    for name, (kind, arg) in rules.items():
        if name not in df.columns:
            continue
        c = F.col(name)
        if kind == "datetime":
            val = F.try_to_timestamp(c, F.lit(arg)) if arg else F.try_to_timestamp(c)
        elif kind == "date":
            val = parse_date(c, arg)
        elif kind == "numeric":
            val = parse_decimal(c)
        elif kind == "string":
            val = c.cast("string")
        else:
            raise ValueError(f"unknown cast kind {kind!r}")
        out = out.withColumn(name, val)
    return out
