"""Document quality by two classifiers that teach each other."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.llm.text_arrays import WHITESPACE, distinct, text_chunks, words

TEXT_BUCKETS = 1 << 20
PAGE_BUCKETS = 1 << 12
LABELLED_ROWS = 12_000
LEAST_SCORE = 3.5
ROUNDS = 2
#: The share of each class, by rank, that a view is surest of and teaches the other.
SUREST = 0.2
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_NOT_SIGNS = bytes(b for b in range(256) if b not in _SIGNS)


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each different word, run of signs, and share of capitals
    and of signs, in steps, of a text."""
    rows, buckets = [], []
    for separators, kind in ((WHITESPACE + _SIGNS, 0), (_NOT_SIGNS, 1)):
        hashes, _, first = words(data, bounds, separators)
        rows.append(np.repeat(np.arange(len(bounds) - 1), np.diff(first)))
        buckets.append((hashes >> np.uint64(45)).astype(np.int64) * 2 + kind)
    length = np.maximum(np.diff(bounds), 1)
    for k, sort in enumerate((np.arange(65, 91), np.frombuffer(_SIGNS, np.uint8))):
        total = np.concatenate([[0], np.cumsum(np.isin(data, sort))])
        rows.append(np.arange(len(length)))
        buckets.append(100 * k + np.minimum(20 * (total[bounds[1:]] - total[bounds[:-1]]) // length, 20))
    key = distinct(np.concatenate(rows) * TEXT_BUCKETS + np.concatenate(buckets))
    return key // TEXT_BUCKETS, key % TEXT_BUCKETS


@dataclass
class Model:
    """Logistic regression over the buckets that tell the classes apart."""

    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        return self.bias + np.bincount(rows, self.weights[buckets], n)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _telling(held: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Buckets whose share of good documents is over ``LEAST_SCORE`` standard errors
    from that of all."""
    score = np.abs(good - held * share) / np.sqrt(np.maximum(held, 1) * share * (1 - share))
    return (held >= 4) & (score >= LEAST_SCORE)


def fit(rows: np.ndarray, buckets: np.ndarray, good: np.ndarray, size: int, steps: int = 300) -> Model:
    """Fits to documents 0 .. len(good) - 1, by the buckets that tell."""
    share = np.clip(good.mean(), 0.01, 0.99)
    held = np.bincount(buckets, minlength=size)
    used = _telling(held, np.bincount(buckets, good[rows], minlength=size), share)
    keep = used[buckets]
    rows, columns = rows[keep], (np.cumsum(used) - 1)[buckets[keep]]
    n, m = len(good), int(used.sum())
    w = np.zeros(m + 1)
    first, second = np.zeros(m + 1), np.zeros(m + 1)
    for step in range(1, steps + 1):
        error = _chance(w[-1] + np.bincount(rows, w[columns], n)) - good
        slope = np.append(np.bincount(columns, error[rows], m) / n + 1e-5 * w[:-1], error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        w -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(size)
    weights[used] = w[:-1]
    return Model(weights, float(w[-1]))


def _calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the scores, and a constant, that fit held-out labels best; where those
    don't tell, all scores count alike."""
    x = _columns(scores)
    start = np.append(np.full(scores.shape[1], 1 / scores.shape[1]), 0)
    w = start.copy()
    for _ in range(25):
        p = _chance(x @ w)
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - good) + 0.1 * (w - start))
    return w


def _columns(scores: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip(scores, -15, 15), np.ones(len(scores))])


@dataclass
class View:
    """What is known of documents from one side: a model fitted to labels, and ``taught``, weights of
    buckets by counts in labelled documents and those that the other view was sure of.
    ``known`` holds the counts of labelled ones: documents and good ones with each bucket, and in all."""

    model: Model
    known: np.ndarray | None
    taught: np.ndarray

    def scores(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([self.model.score(rows, buckets, n), np.bincount(rows, self.taught[buckets], n)])


def lesson(counts: np.ndarray) -> np.ndarray:
    """Weights of buckets from counts: how many documents hold each, how many good ones are
    expected among them, and, last, the same for all documents."""
    held, good = counts[:, :-1]
    documents, good_documents = counts[:, -1]
    share = np.clip(good_documents / max(documents, 1), 0.01, 0.99)
    bad, bad_documents = held - good, documents - good_documents
    weights = np.log((good + 2 * share) / (good_documents + 2)) - np.log((bad + 2 * (1 - share)) / (bad_documents + 2))
    return np.where(_telling(held, good, share), weights, 0).astype(np.float32)


@dataclass
class Teacher:
    """A view's weights for its two scores, and which documents it is sure of: those at ``high``
    or above, and at ``low`` or below. ``good`` is the share of good ones among either."""

    weights: np.ndarray
    low: float
    high: float
    good: tuple[float, float]

    def labels(self, scores: np.ndarray) -> np.ndarray:
        """The chance that each document is good; NaN where the view isn't sure."""
        at = _columns(scores) @ self.weights
        return np.where(at >= self.high, self.good[1], np.where(at <= self.low, self.good[0], np.nan))


def teacher(scores: np.ndarray, good: np.ndarray) -> Teacher:
    """Ranks and precision are those among held-out labelled documents."""
    weights, share = _calibrate(scores, good), good.mean()
    at = _columns(scores) @ weights
    low, high = np.quantile(at, [SUREST * (1 - share), 1 - SUREST * share])
    among = lambda use: float((good[use].sum() + share) / (use.sum() + 1))
    return Teacher(weights, float(low), float(high), (among(at <= low), among(at >= high)))


def _lesson_scan(views: list[View], teachers: list[Teacher]):
    """Counts of what each view's sure documents hold for the other view: (view taught, bucket,
    documents, good ones expected), bucket -1 for all of them."""
    sizes = (TEXT_BUCKETS, PAGE_BUCKETS)

    def run(batches):
        totals = [np.zeros((2, size + 1)) for size in sizes]
        for batch in batches:
            pages = _pages(batch.column(0), batch.num_rows)
            for row, data, bounds in text_chunks(batch.column(1)):
                n = len(bounds) - 1
                own = pages[row:row + n]
                seen = [text_features(data, bounds), (np.repeat(np.arange(n), own.shape[1]), own.ravel())]
                for view, other in ((0, 1), (1, 0)):
                    label = teachers[view].labels(views[view].scores(*seen[view], n))
                    sure = ~np.isnan(label)
                    rows, buckets = seen[other]
                    use = sure[rows]
                    totals[other][0, :-1] += np.bincount(buckets[use], minlength=sizes[other])
                    totals[other][1, :-1] += np.bincount(buckets[use], label[rows[use]], minlength=sizes[other])
                    totals[other][:, -1] += sure.sum(), label[sure].sum()
        for view, total in enumerate(totals):
            at = np.flatnonzero(total[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), view, np.int32)), pa.array(np.where(at == sizes[view], -1, at).astype(np.int32)),
                 pa.array(total[0, at]), pa.array(total[1, at])], names=["view", "bucket", "held", "good"])
    return run


def teach(docs: DataFrame, views: list[View], teachers: list[Teacher]) -> list[View]:
    """Both views after each has learned from all of ``docs`` (page, text) that the other is sure
    of. Only counts per bucket, whose number is fixed, reach Spark's driver."""
    counts = docs.mapInArrow(_lesson_scan([replace(v, known=None) for v in views], teachers), "view int, bucket int, held double, good double").groupBy(
        "view", "bucket").agg(F.sum("held").alias("held"), F.sum("good").alias("good")).where(
        "held >= 4 or bucket < 0").toArrow()
    view, bucket, held, good = (counts[c].to_numpy() for c in counts.column_names)
    out = []
    for k, old in enumerate(views):
        total = old.known.copy()
        total[:, bucket[view == k]] += held[view == k], good[view == k]
        out.append(View(old.model, old.known, lesson(total)))
    return out


def _feature_scan(batches):
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(2)):
            rows, buckets = text_features(data, bounds)
            first = np.searchsorted(rows, np.arange(len(bounds)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(bounds) - 1), batch.column(1).slice(row, len(bounds) - 1),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(buckets.astype(np.int32)))],
                names=["good", "page", "buckets"])


def _page_buckets(docs: DataFrame, columns: list[str]):
    """The metadata columns, each as a bucket: texts by value, numbers by size."""
    kinds = dict(docs.dtypes)
    return F.array(*[
        F.pmod(F.xxhash64(F.lit(c), F.col(c) if kinds[c] == "string" else F.floor(
            2 * F.log2(1 + F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0))))), F.lit(PAGE_BUCKETS)).cast("int")
        for c in columns])


def _pages(column: pa.Array, n: int) -> np.ndarray:
    return np.array(column.to_pylist(), int).reshape(n, -1)


def _score_scan(views: list[View], weights: np.ndarray):
    text, page = views

    def run(batches):
        for batch in batches:
            pages = _pages(batch.column(1), batch.num_rows)
            scores = np.zeros((batch.num_rows, 4))
            for row, data, bounds in text_chunks(batch.column(2)):
                n = len(bounds) - 1
                scores[row:row + n, :2] = text.scores(*text_features(data, bounds), n)
            scores[:, 2:] = page.scores(np.repeat(np.arange(len(pages)), pages.shape[1]), pages.ravel(), len(pages))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_chance(_columns(scores) @ weights))],
                                             names=["row", "chance"])
    return run


def with_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 metadata: tuple[str, ...] = ("lang", "source", "n_chars"), score_col: str = "chance_good") -> DataFrame:
    """``docs`` with ``score_col``: the chance that a document is good, that is,
    of quality 1 and not toxic in the terms of ``labels`` (id, quality, toxic).

    One classifier sees the text, the other the metadata. Both are fitted to at
    most ``LABELLED_ROWS`` labelled documents, taken by a hash of their ids, but for a fifth of them. In
    each of ``ROUNDS`` rounds all other documents are read, and each classifier learns from those
    that the other is surest of. The fifth held out tells how far a classifier can be
    trusted, and how to combine both; then every document is scored. NULL texts count as
    empty. A label with a NULL counts as none. Without both good and bad labels
    every document has the share of good ones, or 1 without any.
    """
    marks = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull()).groupBy(id_col).agg(
        F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")).alias("good"))
    chosen = F.broadcast(marks.orderBy(F.xxhash64(F.col(id_col)), id_col).limit(LABELLED_ROWS))
    page = _page_buckets(docs, list(metadata)).alias("page")
    taken = docs.select(F.col(id_col), page, F.col(text_col).alias("text")).join(chosen, id_col)
    seen = taken.select("good", "page", "text").mapInArrow(
        _feature_scan, "good double, page array<int>, buckets array<int>").toArrow().combine_chunks()
    good = seen["good"].to_numpy(zero_copy_only=False).astype(float)
    if not len(good) or good.min() == good.max():
        return docs.withColumn(score_col, F.lit(float(good[0]) if len(good) else 1.0))

    def parts(column: str):
        lists = seen[column].combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else lists.chunk(0)
        return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()

    # With few labels, all serve both ends.
    held = np.arange(len(good)) % 5 == 0 if len(good) >= 50 else np.ones(len(good), bool)
    fitted = ~held if len(good) >= 50 else held
    sides, views = [parts("buckets"), parts("page")], []
    for (rows, buckets), size in zip(sides, (TEXT_BUCKETS, PAGE_BUCKETS), strict=True):
        use = fitted[rows]
        model = fit((np.cumsum(fitted) - 1)[rows[use]], buckets[use], good[fitted], size)
        known = np.stack([np.append(np.bincount(buckets[use], by[rows[use]], size), by[fitted].sum()) for by in (np.ones(len(good)), good)])
        views.append(View(Model(model.weights.astype(np.float32), model.bias), known, lesson(known)))
    held_scores = lambda: [v.scores(*side, len(good))[held] for v, side in zip(views, sides, strict=True)]
    others = docs.join(chosen, id_col, "left_anti").select(page, F.col(text_col).alias("text"))
    for _ in range(ROUNDS):
        views = teach(others, views, [teacher(scores, good[held]) for scores in held_scores()])
    weights = _calibrate(np.column_stack(held_scores()), good[held])
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    scored = docs.select(row.alias("row"), page, F.col(text_col).alias("text"))
    kind = StructType([StructField("row", docs.schema), StructField("chance", DoubleType())])
    scored = scored.mapInArrow(_score_scan([replace(v, known=None) for v in views], weights), kind)
    return scored.select("row.*", F.col("chance").alias(score_col))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, **columns) -> DataFrame:
    """``docs`` that are good with a chance of ``least`` or more; columns stay."""
    return with_quality(docs, labels, score_col="_chance_good", **columns).where(
        F.col("_chance_good") >= least).drop("_chance_good")
