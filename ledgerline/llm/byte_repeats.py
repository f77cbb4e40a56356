"""Removal of byte strings that an earlier document holds as well."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.set_join import BROADCAST_ROWS, with_small
from ledgerline.llm.text_arrays import CHUNK_BYTES, byte_values, distinct, mixed, powers, text_chunks

LENGTH = 50
ANCHOR = 24
#: Anchor of strings that groups leave open; fewer texts share a longer one.
LONG_ANCHOR = 37
#: Anchors compared at once, with up to 76 bytes around each.
BLOCK_ANCHORS = 1 << 16


def anchors(data: np.ndarray, bounds: np.ndarray, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of the least string of ``size`` bytes, the first of equal
    ones, in each string of ``LENGTH`` bytes. Equal strings have equal anchors at
    the same distance, so a repeated string always shares one."""
    count, window = len(data) - size + 1, LENGTH - size + 1
    if count < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = powers(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values(False)[data] * up[:len(data)])])
    hashes = mixed((total[size:] - total[:-size]) * down[:count])
    low = np.uint64((1 << 24) - 1)
    # The place breaks ties; it counts anew every 2**23 bytes, which a window may straddle.
    least = hashes & ~low | (np.arange(count, dtype=np.uint64) & low)
    held = 1
    while held < window:
        step = min(held, window - held)
        least = np.minimum(least[:-step], least[step:])
        held += step
    start = np.arange(len(least))
    row = np.searchsorted(bounds, start, "right") - 1
    least, start = least[start + LENGTH <= bounds[row + 1]], start[start + LENGTH <= bounds[row + 1]]
    at = start + ((least & low).astype(np.int64) - start) % (1 << 24)
    at = distinct(at)
    return at, hashes[at]


def _anchor_scan(batches):
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(1)):
            at, hashes = anchors(data, bounds)
            rows = np.searchsorted(bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column(0).take(pa.array(rows + row)),
                 pa.array((at - bounds[rows]).astype(np.int32))], names=["anchor", "id", "at"])


def _region_scan(batches):
    """The bytes around a document's shared anchors, per hub, touching ones joined."""
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(1)):
            chosen = batch.column(2).slice(row, len(bounds) - 1)
            spots, text = chosen.flatten(), data.tobytes()
            doc = np.repeat(np.arange(len(chosen)), chosen.value_lengths().to_numpy())
            hub, at = spots.field("hub").to_numpy(), spots.field("at").to_numpy() + bounds[doc]
            order = np.lexsort((at, hub, doc))
            doc, hub, at = doc[order], hub[order], at[order]
            start = np.maximum(at + ANCHOR - LENGTH, bounds[doc])
            end = np.minimum(at + LENGTH, bounds[doc + 1])
            new = np.ones(len(at), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (hub[1:] != hub[:-1]) | (start[1:] > end[:-1])
            last = np.flatnonzero(np.append(new[1:], True)[:len(at)])
            new = np.flatnonzero(new)
            pieces = [text[a:b] for a, b in zip(start[new].tolist(), end[last].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hub[new]), batch.column(0).take(pa.array(doc[new] + row)),
                 pa.array(start[new] - bounds[doc[new]]), pa.array(pieces, pa.binary())], names=["hub", "id", "start", "piece"])


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the ``LENGTH`` bytes from each position on."""
    found = np.empty((2, len(data) - LENGTH + 1), np.uint64)
    up, down = powers(CHUNK_BYTES)
    for start in range(0, found.shape[1], CHUNK_BYTES - LENGTH + 1):
        part = data[start:start + CHUNK_BYTES]
        count = len(part) - LENGTH + 1
        for out, values in zip(found, (byte_values(False), mixed(~byte_values(False))), strict=True):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[part] * up[:len(part)])])
            out[start:start + count] = mixed((total[LENGTH:] - total[:-LENGTH]) * down[:count])
    return found[0], found[1]


def first_equal(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each pair of hashes the place of the first that equals it."""
    low = np.uint64((1 << len(one).bit_length()) - 1)
    # Sorting values that hold their places is much faster than sorting places.
    order = (np.sort(one & ~low | np.arange(len(one), dtype=np.uint64)) & low).astype(np.int64)
    a, b = order[:-1], order[1:]
    same = (one[a] | low) == (one[b] | low)
    if (same & ((one[a] != one[b]) | (two[a] != two[b]))).any():
        order = np.lexsort((two, one))
        a, b = order[:-1], order[1:]
        same = (one[a] == one[b]) & (two[a] == two[b])
    start = np.flatnonzero(np.concatenate([[True], ~same])[:len(one)])
    found = np.empty(len(one), np.int64)
    found[order] = np.repeat(order[start], np.diff(np.append(start, len(one))))
    return found


def _strings(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, piece) of every string of ``LENGTH`` bytes within joined pieces of these sizes."""
    count = np.maximum(size - LENGTH + 1, 0)
    piece = np.repeat(np.arange(len(size)), count)
    return np.arange(len(piece)) + (np.cumsum(size) - size - np.cumsum(count) + count)[piece], piece


def _stretches(at: np.ndarray, piece: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, piece) of the bytes of strings that follow each other by ``step`` at most."""
    new = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (at[1:] > at[:-1] + step)])[:len(at)])
    last = np.append(new[1:], len(at))[:len(new)] - 1
    return at[new], at[last] + LENGTH, piece[new]


def _repeats(group: pd.DataFrame) -> pd.DataFrame:
    """(id, start, end, piece) of the repeated bytes in a bundle of groups or a block
    of one, without ``piece``. If the group has other blocks, stretches of strings that
    are new in this one are listed too, with their bytes as ``piece``."""
    group = group.sort_values("id")
    size = group["piece"].map(len).to_numpy(np.int64)
    text = b"".join(group["piece"])
    at, piece = _strings(size)
    if not len(at):
        return pd.DataFrame({"id": [], "start": [], "end": [], "piece": []})
    one, two = (hashes[at] for hashes in string_hashes(np.frombuffer(text, np.uint8)))
    ids = group["id"].to_numpy()
    doc = ids[piece]
    hit = doc[first_equal(one, two)] < doc
    # The hub's own strings are in every block, so no other block needs to learn of them.
    rest = ~hit & (doc != group["hub"].iloc[0]) & bool(group["split"].iloc[0])
    known, fresh = _stretches(at[hit], piece[hit], LENGTH), _stretches(at[rest], piece[rest], 1)
    start, end, of = (np.concatenate(c) for c in zip(known, fresh, strict=True))
    sure = len(known[0])
    move = (group["start"].to_numpy() - np.cumsum(size) + size)[of]
    new = [None] * sure + [text[a:b] for a, b in zip(start[sure:].tolist(), end[sure:].tolist(), strict=True)]
    return pd.DataFrame({"id": ids[of], "start": start + move, "end": end + move, "piece": pd.Series(new, dtype=object)})


def _long_anchor_scan(batches):
    """The bytes around each longer anchor of a piece (id, start, piece)."""
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(2)):
            at, hashes = anchors(data, bounds, LONG_ANCHOR)
            rows, text = np.searchsorted(bounds, at, "right") - 1, data.tobytes()
            start = np.maximum(at + LONG_ANCHOR - LENGTH, bounds[rows])
            end = np.minimum(at + LENGTH, bounds[rows + 1])
            pieces = [text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column(0).take(pa.array(rows + row)),
                 pa.array(batch.column(1).to_numpy()[rows + row] + start - bounds[rows]), pa.array(pieces, pa.binary())],
                names=["anchor", "id", "start", "piece"])


def _string_scan(batches):
    """Two hashes of every string of ``LENGTH`` bytes in pieces (id, start, piece)."""
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(2)):
            at, piece = _strings(np.diff(bounds))
            one, two = string_hashes(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one[at].view(np.int64)), pa.array(two[at].view(np.int64)), batch.column(0).take(pa.array(piece + row)),
                 pa.array(batch.column(1).to_numpy()[piece + row] + at - bounds[piece])], names=["one", "two", "id", "start"])


def _repeats_between(pieces: DataFrame) -> DataFrame:
    """(id, start, end) of the strings in ``pieces`` (id, start, piece) that a piece of
    a smaller id holds too. Only those around an anchor that two ids share are listed."""
    around = pieces.mapInArrow(_long_anchor_scan, "anchor long, id long, start long, piece binary")
    shared = around.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    strings = around.join(shared, "anchor", "left_semi").select("id", "start", "piece").mapInArrow(
        _string_scan, "one long, two long, id long, start long")
    return (strings.withColumn("first", F.min("id").over(Window.partitionBy("one", "two"))).where("id > first")
            .select("id", "start", (F.col("start") + LENGTH).alias("end")))


def _compared(regions: DataFrame, spots: DataFrame, anchors: int) -> DataFrame:
    """(id, start, end) of the repeated bytes in all groups.

    A group of over ``BLOCK_ANCHORS`` anchors is dealt to blocks by document, each
    with the hub's bytes as well. What a block holds first may still be in another
    one, so those stretches are compared over all blocks. Other groups
    are compared in bundles: a string that two of them hold is a repeat as well.
    """
    large = saved(spots.select(F.explode("spots.hub").alias("hub")).groupBy("hub")
                  .agg(F.ceil(F.count("*") / BLOCK_ANCHORS).cast("int").alias("blocks")).where("blocks > 1"))
    count = large.count()
    split = F.col("blocks").isNotNull()
    block = (F.when(~split, F.array(F.lit(-1))).when(F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1))
             .otherwise(F.array(F.pmod(F.xxhash64("id"), "blocks").cast("int"))))
    found = (regions.join(F.broadcast(large) if count <= BROADCAST_ROWS else large, "hub", "left")
             .select(F.when(split, F.col("hub")).otherwise(F.pmod(F.xxhash64("hub"), F.lit(anchors // BLOCK_ANCHORS + 1))).alias("hub"),
                     "id", "start", "piece", split.alias("split"), F.explode(block).alias("block"))
             .groupBy("hub", "block").applyInPandas(_repeats, "id long, start long, end long, piece binary"))
    if not count:
        return found.select("id", "start", "end")
    found = saved(found)
    later = _repeats_between(found.where("piece IS NOT NULL").select("id", "start", "piece"))
    return found.where("piece IS NULL").select("id", "start", "end").union(later)


def _digest_scan(batches):
    for batch in batches:
        out = []
        for doc, text, repeats, copy in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = (text or "").encode()
            keep = np.ones(len(data), np.int8)
            for r in repeats or []:
                keep[r["start"]:r["end"]] = 0
            if copy and len(data) >= LENGTH:
                keep[:] = 0
            gone = np.diff(np.concatenate([[1], keep])) == -1
            rest = np.frombuffer(data, np.uint8)[keep == 1].tobytes()
            out.append((doc, len(data), int((keep == 0).sum()), int(gone.sum()), hashlib.sha256(rest).hexdigest(), rest))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 6, types, strict=True)],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_bytes, n_removed, n_spans, kept_sha256,
    kept).

    Removes every byte that lies in a string of ``LENGTH`` bytes which also starts
    in a document with a smaller id, judged on the texts as given. ``n_spans``
    counts runs of removed bytes and ``kept`` holds the others, which need not be
    whole UTF-8 characters. A NULL text is empty; rows with the same id are one
    document, and one with a NULL id keeps all its bytes.

    Of equal texts only the first is searched; the others lose all bytes. Texts
    that share an anchor meet under the first of them, with the bytes around it.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    digest = saved(texts.where("id IS NOT NULL").select("id", F.xxhash64("text").alias("one"), F.crc32("text").alias("two"),
                                                        F.length("text").alias("n")))
    first = digest.groupBy("one", "two", "n").agg(F.min("id").alias("first"))
    copies = saved(digest.join(first, ["one", "two", "n"]).where("id > first").select("id").distinct()
                   .withColumn("copy", F.lit(True)))
    found = texts.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(_anchor_scan, "anchor long, id long, at int")
    same = Window.partitionBy("anchor")
    shared = (found.withColumn("hub", F.min("id").over(same)).withColumn("top", F.max("id").over(same))
              .where("hub < top").select("id", "hub", "at").join(copies, "id", "left_anti"))
    spots = saved(shared.groupBy("id").agg(F.collect_list(F.struct("hub", "at")).alias("spots")))
    count = spots.agg(F.sum(F.size("spots"))).first()[0] or 0
    regions = with_small(texts, spots, ["id"], count).select(
        "id", "text", "spots").mapInArrow(_region_scan, "hub long, id long, start long, piece binary")
    repeats = saved(_compared(regions, spots, count).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("repeats")))
    return (texts.join(repeats, "id", "left").join(copies, "id", "left").select("id", "text", "repeats", "copy")
            .mapInArrow(_digest_scan, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))
