"""Benchmark passages in training documents, found by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.set_join import with_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and all characters beyond
    ASCII, with A-Z in lower case; none for NULL."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def _grams(hashes: Column, k: int) -> Column:
    """Hash of the k words from each position on."""
    return F.when(F.size(hashes) >= k, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - k),
        lambda i: F.xxhash64(*[hashes[i + j] for j in range(k)]))).otherwise(F.array().cast("array<bigint>"))


def _least(grams: Column, window: int) -> Column:
    """The least of every ``window`` grams in a row."""
    return F.when(F.size(grams) >= window, F.transform(
        F.sequence(F.lit(1), F.size(grams) - window + 1),
        lambda i: F.array_min(F.slice(grams, i, window)))).otherwise(F.array().cast("array<bigint>"))


def _near(position: Column, lead: int, span: int) -> list[Column]:
    """The words around a gram, and how many of them come before it."""
    before = F.least(position, F.lit(lead))
    return [F.slice("words", position - before + 1, before + span).alias("near"), before.alias("before")]


def _places(marks: Column, sizes: list[int], lead: int, span: int) -> Column:
    """(mark, place, near, before) wherever one of ``marks`` stands."""
    def of(grams: str) -> Column:
        marked = F.filter(F.sequence(F.lit(0), F.size(grams)), lambda i: F.array_contains(marks, F.get(grams, i)))
        return F.transform(marked, lambda i: F.struct(F.get(grams, i).alias("mark"), i.alias("place"),
                                                      *_near(i, lead, span)))
    return F.concat(*[of(f"grams{k}") for k in sizes])


def _common_run(offsets: range) -> Column:
    """How many of the words at these offsets from the gram are the same in both texts."""
    run = F.lit(0)
    for j in reversed(offsets):
        same = F.get("near", F.col("before") + j) == F.get("item_near", F.col("item_before") + j)
        run = F.when(same, run + 1).otherwise(0)
    return run


def contaminated_words(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", span: int = 10,
                       gram: int = 5) -> DataFrame:
    """(id, n_hit, items) for every document that holds ``span`` words in a row
    of some benchmark item: the number of its words inside such runs, and the
    ids of these items as sorted text. An item of fewer words counts as one run.

    Of every ``span`` words the least hash of ``gram`` words is kept, from both
    sides. A shared run of ``span`` words keeps the same hash in both, so joining
    the hashes misses none. Around each joined hash the words themselves are then
    compared, once for all places of a text with the same words around them. NULL ids and texts, and texts without words, hit nothing; rows with
    the same id count as one document or item.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words")
    ).where(F.size("words") > 0).distinct()
    # Lengths below span: nine numbers at most.
    short = sorted(r[0] for r in wanted.where(F.size("words") < span).select(F.size("words")).distinct().collect())
    sizes = [gram, *[k for k in short if k != gram]]

    def with_grams(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        return hashed.withColumns({f"grams{k}": _grams(F.col("hashes"), k) for k in sizes}).drop("hashes")

    window = _least(F.col(f"grams{gram}"), span - gram + 1)
    own = window
    for k in short:
        own = F.when(F.size("words") == k, F.col(f"grams{k}")).otherwise(own)
    lead = span - gram
    places = saved(
        with_grams(wanted).withColumn("own", F.array_distinct(own))
        .select("item", F.least(F.size("words"), F.lit(span)).alias("need"),
                F.explode(_places(F.col("own"), sizes, lead, span)).alias("at"))
        .select("item", "need", "at.mark", F.col("at.near").alias("item_near"), F.col("at.before").alias("item_before"))
        .distinct())
    marks = saved(places.select("mark").distinct())
    every = F.array_distinct(F.concat(window, *[F.col(f"grams{k}") for k in short]))
    found = with_small(with_grams(texts.select("id", words(F.col("text")).alias("words")))
                       .select("id", F.explode(every).alias("mark")), marks, ["mark"], marks.count())
    found = saved(found.groupBy("id").agg(F.collect_set("mark").alias("marks")))
    again = with_small(texts, found, ["id"], found.count()).select("id", "marks", words(F.col("text")).alias("words"))
    near = with_grams(again).select("id", F.explode(_places(F.col("marks"), sizes, lead, span)).alias("at")).groupBy(
        "id", "at.mark", "at.near", "at.before").agg(F.collect_list("at.place").alias("places"))
    hits = (with_small(near, places, ["mark"], places.count())
            .withColumn("left", _common_run(range(-1, -lead - 1, -1))).withColumn("right", _common_run(range(span)))
            .where("left + right >= need").groupBy("id", "places")
            .agg(F.max("left").alias("left"), F.max("right").alias("right"), F.collect_set("item").alias("items")))
    run = F.transform("places", lambda p: F.sequence(p - F.col("left"), p + F.col("right") - 1))
    return hits.groupBy("id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.array_distinct(F.flatten(run)))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).withColumnRenamed("id", id_col)


def without_benchmarks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **rule) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, by the rule
    of ``contaminated_words``; all columns stay, and so do rows with a NULL id."""
    hits = contaminated_words(docs, items, id_col, text_col, **rule).select(id_col)
    return docs.join(hits, id_col, "left_anti").select(docs.columns)
