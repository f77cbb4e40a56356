"""The operators of this package applied to whole tables of a warehouse
folder, with results reduced to ids, counts and digests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (byte_repeats, co_training, decontamination, jaccard_join, kd_shards, line_dedup, packing, secret_scan,
                            sentence_spans, small_world, web_archives)
from ledgerline.session import shared_root


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, by a k-d tree over
    their length, source and language."""
    rows = kd_shards.kd_shards(table(spark, root, "documents"), kd_shards.document_dimensions(), shards=8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in sequences of 2048, with as few sequences as
    best-two-fit packing finds."""
    return packing.pack(table(spark, root, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near-duplicates: 5-word shingles, Jaccard
    similarity of 0.75 or more."""
    return jaccard_join.near_duplicates(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of words that lie in ten or more words in
    a row of a benchmark item, and a digest of these items' ids."""
    docs = table(spark, root, "documents")
    hits = decontamination.contaminated_words(docs, table(spark, root, "benchmark"))
    return docs.select("doc_id", F.size(decontamination.words(F.col("text"))).cast("long").alias("n_words")).join(
        hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that repeat an earlier line, exactly or nearly."""
    return line_dedup.without_repeated_lines(table(spark, root, "documents"), removed_col="n_removed_lines").select(
        "doc_id", "text", "n_removed_lines")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages that an earlier text holds too."""
    return sentence_spans.without_repeated_passages(
        table(spark, root, "documents"), removed_col="n_removed_sentences").select(
        "doc_id", "text", "n_removed_sentences")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by format, and where they stand."""
    found = secret_scan.secrets(table(spark, root, "documents"))
    order = F.create_map(*[F.lit(x) for i, k in enumerate(["assign", "access", "hex", "random"]) for x in (k, i)])

    def listed(spans):
        placed = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]], s["kind"], s["end"])))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.concat("known", "random")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its near-duplicates of the same label: cosine 0.93 or more."""
    return small_world.near_duplicate_vectors(table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The documents worth keeping, with their chance of being good."""
    scored = co_training.with_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return scored.where("chance_good >= 0.5").select("doc_id", "chance_good")


def bytes_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with a digest of what is left without strings of 50 bytes
    that an earlier document holds."""
    return byte_repeats.without_repeats(table(spark, root, "documents")).drop("kept")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record tells after all pages were written to archives:
    length and digest of its payload, and the page that holds it if not itself."""
    folder = f"{shared_root(spark)}/archives-{uuid.uuid4().hex}"
    web_archives.write_archives(table(spark, root, "pages"), folder)
    return web_archives.read_archives(spark, folder, with_payload=False).select(
        web_archives.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        web_archives.page_number("refers_to").alias("refers_to"))
