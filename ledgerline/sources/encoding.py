"""Guessing each extract file's character set from its first 10 KiB, as the
original loader does with a charset detector, then decoding its lines.

Only the head of each file travels to Python: lines whose start lies in the
first 10 KiB are kept (a file's line numbers start at 1 and a line takes at
least one byte, so at most 10 240 lines per file qualify, which bounds the
per-file window), each is cut to 10 KiB, and the heads are grouped per file
for the detector. Decoding then runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F, types as T

# Ship this module's functions to the Python workers by value, so executors
# need only pandas and charset_normalizer, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEAD_BYTES = 10 * 1024


def _detect(pdf: pd.DataFrame) -> pd.DataFrame:
    from charset_normalizer import detect

    pdf = pdf.sort_values("line_no")
    head = b"\n".join(bytes(b) for b in pdf["line"])[:HEAD_BYTES]
    enc = detect(head).get("encoding") or "utf-8"
    return pd.DataFrame({"file_name": [pdf["file_name"].iloc[0]], "encoding": [enc]})


@F.pandas_udf(T.StringType())
def _decode(line: pd.Series, enc: pd.Series) -> pd.Series:
    out = []
    for b, e in zip(line, enc):
        text = bytes(b).decode(e or "utf-8", errors="replace")
        out.append(text[1:] if text.startswith("﻿") else text)
    return pd.Series(out)


def guess_encodings(lines: DataFrame) -> DataFrame:
    """(file_name, encoding) as guessed from each file's first 10 KiB."""
    head = lines.where(F.col("line_no") <= HEAD_BYTES).select(
        "file_name", "line_no", F.substring("line", 1, HEAD_BYTES).alias("line"))
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("line") + 1).over(w), F.lit(0))
    head = head.withColumn("start", start).where(F.col("start") < HEAD_BYTES).drop("start")
    return head.groupBy("file_name").applyInPandas(_detect, "file_name string, encoding string")


def guess_file_encoding(lines: DataFrame) -> DataFrame:
    """Every line decoded with its file's guessed charset:
    (file_name, line_no, encoding, line_text), trailing CR removed."""
    enc = guess_encodings(lines)
    j = lines.join(enc, "file_name", "inner")
    text = F.regexp_replace(_decode(F.col("line"), F.col("encoding")), "\r$", "")
    return j.select("file_name", "line_no", "encoding", text.alias("line_text"))
