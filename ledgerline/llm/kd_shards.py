"""Shards of near-equal size by a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranking import running_total


def document_dimensions() -> list[Column]:
    """Metadata of the documents table as numbers: length (logarithmic, so a few
    long texts don't stretch it), source and language."""
    return [F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double")),
            F.crc32(F.coalesce("source", F.lit(""))).cast("double"),
            F.crc32(F.coalesce("lang", F.lit(""))).cast("double")]


def kd_shards(docs: DataFrame, dimensions: list[Column], target_bytes: int | None = None,
              shards: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, size, text_crc32, shard, slot).

    All documents start in one node. Each level cuts every node in two at the
    median of its bytes along the dimension in which the node is widest, compared
    with the whole table, until a leaf holds about ``target_bytes`` (or there are
    ``shards`` leaves, a power of two). Equal values are ordered by text and id,
    so copies stay together unless the cut falls among them, and a group of
    copies may be larger than a leaf. Leaves differ by no more than a few
    documents. ``size`` is the UTF-8 length plus one; a NULL text has length 0
    and checksum 0. NULL metadata counts as zero or an empty word. ``slot``
    numbers a shard's rows from 0 by id. An empty table gives no rows.
    """
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text_col), F.lit(0)).alias("text_crc32"), F.lit(0).alias("node"),
        *[d.alias(n) for d, n in zip(dimensions, names, strict=True)])
    spread = [(F.max(n) - F.min(n)).alias(n) for n in names]
    if shards:
        levels = round(math.log2(shards))
    else:
        total = rows.agg(F.sum("size")).first()[0] or 1
        levels = max(0, math.ceil(math.log2(total / target_bytes)))
    for _ in range(levels):
        # One row per node: at most as many as there are shards.
        nodes = rows.groupBy("node").agg(F.sum("size").alias("total"), *spread).collect()
        whole = rows.agg(*spread).first()
        widest = {r["node"]: max(names, key=lambda n, r=r: r[n] / (whole[n] or 1)) for r in nodes}
        if not widest:
            break
        key = F.coalesce(*[F.when(F.col("node").isin([k for k, v in widest.items() if v == n]), F.col(n))
                           for n in names if n in widest.values()])
        half = F.element_at(F.create_map(*[F.lit(x) for r in nodes for x in (r["node"], r["total"])]), F.col("node"))
        rows = running_total(rows.withColumn("key", key), ["node"], ["key", "text_crc32", "id"], F.col("size"), "sum")
        rows = rows.withColumn("node", (2 * F.col("node") + (2 * F.col("sum") - F.col("size") >= half).cast("int"))
                               .cast("int")).drop("key", "sum")
    rows = running_total(rows.select("id", "size", "text_crc32", "node"), ["node"], ["id", "text_crc32"],
                         F.lit(1), "place")
    return rows.select(F.col("id").alias(id_col), "size", "text_crc32", F.col("node").alias("shard"),
                       (F.col("place") - 1).cast("long").alias("slot"))
