"""Removal of numbered parts, lines or sentences, from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.llm.components import saved
from ledgerline.llm.set_join import BROADCAST_ROWS, Starts
from ledgerline.llm.text_arrays import distinct, text_chunks


def line_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of lines; a line keeps its line feed."""
    return distinct(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))


def sentence_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of sentences: they end after a line feed, or after '.', '!' or '?'
    and the white space that follows."""
    space = np.isin(data, list(b" \t\r\n"))
    stop = np.isin(data, list(b".!?"))
    # White space at the start of a text does not follow the text before it.
    stop[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(stop[:-1] & space[1:]) + 2 if len(data) else np.empty(0, np.int64)
    return distinct(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1, ends]))


def numbered(starts: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts within the data, the row of each and its number in the row."""
    starts = starts[starts < len(data)]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return starts, rows, np.arange(len(starts)) - np.searchsorted(starts, bounds[rows])


def _ranges(batches):
    """mapInArrow function (id, parts) -> (id, first and last part of every run of parts)."""
    for batch in batches:
        part = batch.column(1).flatten().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
        order = np.lexsort((part, row))
        part, row = part[order], row[order]
        new = np.ones(len(part) + 1, bool)
        new[1:-1] = (row[1:] != row[:-1]) | (part[1:] > part[:-1] + 1)
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        offsets = 2 * np.searchsorted(row[first], np.arange(len(batch) + 1))
        ranges = pa.array(np.stack([part[first], part[last]], axis=1).ravel().astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), ranges)], names=["_id", "_parts"])


def _cut_scan(starts_of: Starts, counted: Starts | None):
    def run(batches):
        for batch in batches:
            cut, kept, removed = batch.column(1), [], []
            for row, data, bounds in text_chunks(batch.column(0)):
                starts, rows, _ = numbered(starts_of(data, bounds), data, bounds)
                begin = np.searchsorted(rows, np.arange(len(bounds)))
                ends = np.append(starts[1:], len(data))
                unit = np.searchsorted(counted(data, bounds), starts, "right") if counted else np.arange(len(starts))
                for r in range(len(bounds) - 1):
                    parts = cut[row + r].as_py()
                    whole = data[bounds[r]:bounds[r + 1]]
                    lost = set()
                    if parts:
                        keep = np.ones(len(whole), bool)
                        for first, last in begin[r] + np.array(parts).reshape(-1, 2):
                            keep[starts[first] - bounds[r]:ends[last] - bounds[r]] = False
                            lost.update(unit[first:last + 1].tolist())
                        whole = whole[keep]
                    kept.append(whole.tobytes().decode())
                    removed.append(len(lost))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(kept, pa.string()), pa.array(removed, pa.int64())],
                                             names=[*batch.schema.names[2:], "kept", "removed"])
    return run


def without_parts(docs: DataFrame, parts: DataFrame, starts: Starts, id_col: str, text_col: str,
                  removed_col: str | None = None, counted: Starts | None = None) -> DataFrame:
    """``docs`` with the text of the given parts, (id, parts array<int>), taken
    out; all columns stay in place. A NULL text that loses nothing stays NULL.
    ``removed_col`` adds the number of parts removed or, with ``counted``, of the
    larger parts that lost some."""
    parts = saved(parts.select(F.col("id").cast("long"), "parts").mapInArrow(_ranges, "_id long, _parts array<int>"))
    # An array of parts may be long, so its elements are what is counted.
    small = (parts.agg(F.sum(F.size("_parts") + 1)).first()[0] or 0) <= BROADCAST_ROWS
    # All columns in one, so that their names can't clash.
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(F.broadcast(parts) if small else parts, "_id", "left")
    schema = StructType([StructField("row", docs.schema), StructField("kept", StringType()),
                         StructField("removed", LongType())])
    cut = joined.select("text", "_parts", "row").mapInArrow(
        _cut_scan(starts, counted), schema)
    out = [F.when(F.col(f"row.{text_col}").isNotNull(), F.col("kept")).alias(c) if c == text_col
           else F.col(f"row.`{c}`") for c in docs.columns]
    return cut.select(*out, *([F.col("removed").alias(removed_col)] if removed_col else []))
