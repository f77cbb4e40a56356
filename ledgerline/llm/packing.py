"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.ranking import running_total
from ledgerline.llm.tokens import encoder

END_OF_TEXT = 0


def _piece_scan(vocabulary: str, capacity: int):
    def run(batches):
        encode = encoder(vocabulary)
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                out += [(doc.as_py(), k, a, b - a, zlib.crc32(ids[a:b]))
                        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*out, strict=True) if out else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every document's ids plus an end
    mark; one longer than ``capacity`` is cut from its end, so only its first
    piece may be shorter."""
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _piece_scan(vocabulary, capacity), "id long, piece int, start long, length long, ids_crc32 long")


def _best_two(left: np.ndarray, room: int) -> tuple[int, int]:
    """Two lengths among the counts ``left`` with the largest sum up to ``room``."""
    at = np.arange(len(left))
    upto = np.maximum.accumulate(np.where(left > 0, at, 0))
    a = np.flatnonzero(left[:room] > 0)
    if not len(a):
        return 0, 0
    b = upto[room - a]
    same = (b == a) & (left[a] < 2)
    b = np.where(same, upto[a - 1], b)
    best = int(np.argmax(np.where(b > 0, a + b, 0)))
    return (int(a[best]), int(b[best])) if b[best] else (0, 0)


def packing_plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Fills sequences of ``len(counts) - 1`` tokens with ``counts[n]`` pieces of
    length n. Returns (how many sequences, pieces of each length in one).

    A sequence first takes the largest piece that fits, again and again. Then its
    smallest piece gives way to two others, as long as they fill the gap it
    leaves more tightly. Sequences with equal contents are planned once, as many
    as the pieces allow; so the plan depends on the lengths that occur, not on
    the number of documents.
    """
    left, plan = counts.astype(np.int64).copy(), []
    left[0] = 0
    while left.any():
        gap, held = len(left) - 1, {}
        while gap and len(fits := np.flatnonzero(left[:gap + 1])):
            n = int(fits[-1])
            k = min(int(left[n]), gap // n)
            held[n] = held.get(n, 0) + k
            left[n] -= k
            gap -= n * k
        while gap:
            least = min(held)
            a, b = _best_two(left, gap + least)
            if a + b <= least:
                break
            held[least] -= 1
            left[least] += 1
            if not held[least]:
                del held[least]
            for n in (a, b):
                held[n] = held.get(n, 0) + 1
                left[n] -= 1
            gap += least - a - b
        more = min(int(left[n]) // k for n, k in held.items())
        for n, k in held.items():
            left[n] -= more * k
        plan.append((1 + more, held))
    return plan


def _place_scan(plan: list[tuple[int, dict[int, int]]]):
    """Gives the r-th piece of each length its sequence and offset."""
    rows, used, sequence = [], {}, 0
    for times, held in plan:
        offset = 0
        for n in sorted(held, reverse=True):
            rows.append((n << 40 | used.get(n, 0), held[n], sequence, offset))
            used[n] = used.get(n, 0) + times * held[n]
            offset += n * held[n]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)

    def run(frames):
        for frame in frames:
            length = frame["length"].to_numpy(np.int64)
            key = length << 40 | frame.pop("rank").to_numpy(np.int64) - 1
            start, copies, first, offset = table[np.searchsorted(table[:, 0], key, "right") - 1].T
            frame["sequence_id"] = first + (key - start) // copies
            frame["offset"] = offset + (key - start) % copies * length
            yield frame
    return run


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: (id, piece, start, length, ids_crc32, sequence_id,
    offset). ``vocabulary`` is the content of a tokenizers JSON file.

    Every document, NULL and empty ones included, ends with an end mark, so it
    has at least one token. Pieces of a sequence lie side by side from offset 0
    and never exceed ``capacity``. Repeated rows are packed as often as they
    occur. Spark's driver only sees how many pieces have each length.
    """
    pieces = saved(token_pieces(docs, vocabulary, capacity, id_col, text_col))
    counts = np.zeros(capacity + 1, np.int64)
    for n, k in pieces.groupBy("length").count().collect():
        counts[n] = k
    ranked = running_total(pieces, ["length"], ["id", "piece"], F.lit(1), "rank")
    columns = ["id", "piece", "start", "length", "ids_crc32"]
    placed = ranked.select(*columns, F.col("rank").cast("long")).mapInPandas(
        _place_scan(packing_plan(counts)), "id long, piece int, start long, length long, ids_crc32 long, "
                                           "sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)
