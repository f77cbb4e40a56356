"""Texts that repeat themselves: stretches of words in which a short passage
comes again and again, as stuck generators and broken page templates write them.

A run is a stretch of words with a smallest period of ``q`` words, at least
``max(6, 4 * q)`` words long, that no neighbouring word continues. In a run, every
word but the last ``q`` equals the word ``q`` places on, which makes at least ``3 * q``
equal pairs in a row. So for periods from ``p`` to ``2 * p - 1`` the runs of ``3 * p``
words that occur again are indexed, and each is paired with its next occurrence. As a
run of that many words is longer than the period, its next occurrence in a run lies
exactly one period on, so these pairs lead to every run, and their number grows
with the text alone, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_STRETCH = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays of one length have in common at their start."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return len(a)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period. ``words`` holds
    a number from 0 for each different word."""
    if len(words) < 6:
        return []
    different = int(words.max()) + 1
    grams = words[:-2] * different + words[1:-1]
    if different ** 3 >= 1 << 63:
        grams = np.unique(grams, return_inverse=True)[1]
    grams = grams * different + words[2:]
    at, period, width = np.arange(len(grams)), 1, 3
    found, reached = [], {}
    while len(at):
        order = np.argsort(grams, kind="stable")
        grams, place = grams[order], at[order]
        again = grams[1:] == grams[:-1]
        lag = place[1:] - place[:-1]
        seeds = again & (lag >= period) & (lag < 2 * period)
        starts, lags = place[:-1][seeds], lag[seeds]
        line = np.lexsort((starts, lags))
        starts, lags = starts[line], lags[line]
        # A seed right behind another on its diagonal lies in that one's extension.
        new = np.ones(len(starts), bool)
        new[1:] = (starts[1:] != starts[:-1] + 1) | (lags[1:] != lags[:-1])
        for start, q in zip(starts[new].tolist(), lags[new].tolist()):
            if start < reached.get(q, 0):
                continue
            after = agreement(words[start:len(words) - q], words[start + q:])
            before = agreement(words[:start][::-1], words[q:start + q][::-1])
            reached[q] = start + after
            if before + after + q >= max(6, 4 * q):
                found.append((start - before, before + after + q, q))
        # Twice the width: both halves must occur again.
        names = np.empty(len(at), np.int64)
        names[order] = np.concatenate([[0], np.cumsum(~again)])
        often = np.zeros(len(at), bool)
        often[order[1:]] = again
        often[order[:-1]] |= again
        at, names = at[often], names[often]
        half = np.searchsorted(at, at + width)
        whole = half < len(at)
        whole[whole] = at[half[whole]] == at[whole] + width
        grams = names[whole] * (int(names.max(initial=0)) + 1) + names[half[whole]]
        at, period, width = at[whole], period * 2, width * 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, texts = [], []
        for text in batch.column(1):
            parts = (text.as_py() or "").encode().split()
            numbers: dict[bytes, int] = {}
            found = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in parts), np.int64, len(parts)))
            if found:
                keep = np.ones(len(parts), bool)
                for start, length, period in found:
                    keep[start + period:start + length] = False
                parts = [parts[i] for i in np.flatnonzero(keep)]
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            texts.append(b" ".join(parts) if text.is_valid else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(runs, pa.list_(_STRETCH)), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["id", "runs", "text"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, text) for every row of ``docs``: the runs among its words, by
    start and period and counted from word 0, and the text without what they
    repeat: its words joined by one space, without those that a run holds after its
    first period.

    Words are divided by ASCII white space and compared exactly, whole texts of any
    length. A NULL text has no runs and stays NULL; an empty one stays empty. Repeated
    rows and rows with a NULL id each give a row. Other columns are not read, so
    their names cannot clash. An empty table gives none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scan, f"id {rows.schema['id'].dataType.simpleString()}, runs {RUNS}, text string")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` the number of runs, the one with the most repeats
    (the first of equals) and SHA-256 digests of all runs and of the text without
    repeats (a NULL text counts as empty)."""
    most = F.reduce("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return periodic_runs(docs, id_col, text_col).withColumn("most", most).select(
        F.col("id").alias(id_col), F.size("runs").cast("long").alias("n_runs"),
        F.col("most.start").alias("start"), F.col("most.length").alias("length"), F.col("most.period").alias("period"),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
