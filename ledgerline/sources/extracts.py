"""Reading raw extract files stored one line per row.

The ``extract_lines`` table holds (file_name, line_no, line bytes); line 1
of each file is its header. A file decodes as UTF-8 when every line is
valid UTF-8, else as Windows-1251. Its target table is the prefix of its
name, which also fixes the separator (',' for loan files, ';' otherwise).

All decisions that need a whole file (its charset, its header) come from
one grouped aggregate per file - a row per file, partially aggregated - that
is joined back to the lines, so a very large file is never gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions.text import (decode_cp1251, decode_utf8, drop_bom, drop_trailing_cr, is_ascii,
                                       is_valid_utf8, split_fields, starts_with_bom)
from ledgerline.schemas import ALL_TARGETS, LOAN_TARGETS


def target_of(file_name: Column) -> Column:
    """The target table a file name starts with, NULL for none."""
    expr = None
    for t in ALL_TARGETS:
        cond = file_name.startswith(t)
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def separator_of(target: Column) -> Column:
    return F.when(target.isin(*LOAN_TARGETS), F.lit(",")).otherwise(F.lit(";"))


def file_facts(lines: DataFrame) -> DataFrame:
    """One row per file: target, charset facts, the raw header and the
    number of data lines."""
    g = lines.groupBy("file_name").agg(
        F.bool_and(is_valid_utf8(drop_bom(F.col("line")))).alias("utf8"),
        F.bool_and(is_ascii(F.col("line"))).alias("ascii"),
        F.bool_and(F.decode(F.col("line"), "ISO-8859-1").endswith("\r")).alias("crlf"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_raw"),
        F.count_if(F.col("line_no") != 1).alias("data_lines"))
    return g.withColumn("target", target_of(F.col("file_name")))


def decode_line(raw: Column, utf8: Column) -> Column:
    """Decoded text without a leading BOM or a trailing CR."""
    body = drop_bom(raw)
    return drop_trailing_cr(F.when(utf8, decode_utf8(body)).otherwise(decode_cp1251(body)))


def fields_of(text: Column, target: Column) -> Column:
    return F.when(target.isin(*LOAN_TARGETS), split_fields(text, ",")).otherwise(split_fields(text, ";"))


def header_names(facts: DataFrame) -> DataFrame:
    """File facts with the decoded, lower-cased header names."""
    text = decode_line(F.col("header_raw"), F.col("utf8"))
    names = F.transform(fields_of(text, F.col("target")), lambda x: F.lower(F.coalesce(x, F.lit(""))))
    return facts.withColumn("header", names)


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's target and header, decoded text and split
    fields: (file_name, line_no, target, header, line_text, values, line)."""
    facts = header_names(file_facts(lines)).select("file_name", "target", "utf8", "header")
    j = lines.join(facts, "file_name", "inner")
    decoded = j.select("file_name", "line_no", "target", "header",
                       decode_line(F.col("line"), F.col("utf8")).alias("line_text"), "line")
    return decoded.select("file_name", "line_no", "target", "header", "line_text",
                          fields_of(F.col("line_text"), F.col("target")).alias("values"), "line")


def records(lines: DataFrame) -> DataFrame:
    """Data lines (line 1 excluded) with ``fields``: header name -> field
    text, NULL for an empty field. A short line lacks the missing names;
    extra fields are dropped. Of equal header names the first counts."""
    d = decoded_lines(lines).where(F.col("line_no") != 1)
    n = F.least(F.size("header"), F.size("values"))
    entries = F.zip_with(F.slice("header", 1, n), F.slice("values", 1, n), lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    first = F.filter(entries, lambda e, i: F.array_position("header", e["k"]) == i + 1)
    fields = F.map_from_entries(first)
    return d.select("file_name", "line_no", "target", "header", "line_text", fields.alias("fields"))


def read_extract(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, fields) for every data line of every file."""
    return records(lines).select("file_name", "line_no", "fields")


def extract_manifest(lines: DataFrame) -> DataFrame:
    """Per file: target, charset, byte-order mark, line ends, separator and
    the number of data lines."""
    f = file_facts(lines)
    enc = F.when(F.col("ascii"), F.lit("ascii")).when(F.col("utf8"), F.lit("utf-8")).otherwise(F.lit("windows-1251"))
    return f.select("file_name", "target", enc.alias("encoding"),
                    starts_with_bom(F.col("header_raw")).alias("has_bom"), "crlf",
                    separator_of(F.col("target")).alias("separator"), F.col("data_lines").cast("bigint"))


def extract_header_check(lines: DataFrame) -> DataFrame:
    """Per file: header names that are target columns (header order), target
    columns the header lacks (table order) and unknown names."""
    h = header_names(file_facts(lines))
    cols_expr = None
    for t, spec in ALL_TARGETS.items():
        arr = F.array(*[F.lit(c) for c in spec.columns])
        cols_expr = F.when(F.col("target") == t, arr) if cols_expr is None else cols_expr.when(F.col("target") == t, arr)
    h = h.withColumn("cols", F.coalesce(cols_expr, F.array().cast("array<string>")))
    present = F.filter("header", lambda x: F.array_contains(F.col("cols"), x))
    missing = F.filter("cols", lambda c: ~F.array_contains(F.col("header"), c))
    unknown = F.filter("header", lambda x: ~F.array_contains(F.col("cols"), x))
    return h.select("file_name", present.alias("present"), missing.alias("missing"), unknown.alias("unknown"))
