"""Near-duplicate vectors by navigable small-world graphs, one per shard."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, saved

SHARD_ROWS = 4096
DEGREE = 12
BEAM = 32
BATCH = 256
AUDITS = 64
RECALL = 0.99


@dataclass
class Graph:
    """Unit vectors and, per layer from the sparsest to the full one, its nodes
    and their neighbours by position in that layer (-1: none)."""

    unit: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]


def _beam(unit: np.ndarray, near: np.ndarray, queries: np.ndarray, entries: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar nodes that a search from ``entries`` meets, per
    query: (nodes, similarities), best first, -1 where there are fewer. All
    queries take their steps together."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(unit) + 1), bool)
    seen[:, -1] = True
    seen[rows, entries] = True
    nodes = np.full((len(queries), width), -1)
    score = np.full((len(queries), width), -2.0, np.float32)
    done = np.ones((len(queries), width), bool)
    new = entries
    at = np.arange(len(queries))
    while len(at):
        found = np.where(new >= 0, np.einsum("qd,qkd->qk", queries[at], unit[new]), np.float32(-2))
        nodes_all = np.concatenate([nodes[at], new], axis=1)
        score_all = np.concatenate([score[at], found], axis=1)
        done_all = np.concatenate([done[at], new < 0], axis=1)
        order = np.argsort(-score_all, axis=1, kind="stable")[:, :width]
        nodes[at], score[at], done[at] = (np.take_along_axis(x, order, 1) for x in (nodes_all, score_all, done_all))
        at = np.flatnonzero(~done.all(axis=1))
        if not len(at):
            break
        best = np.argmin(done[at], axis=1)
        done[at, best] = True
        new = near[nodes[at, best]]
        new = np.where(seen[at[:, None], new], -1, new)
        seen[at[:, None], new] = True
    return nodes, score


def _spread(unit: np.ndarray, own: np.ndarray, options: np.ndarray, degree: int) -> np.ndarray:
    """Neighbours for each node among its options: an option counts if it is more
    similar to the node than to every neighbour chosen before; free places go to
    the next best."""
    score = np.where(options >= 0, np.einsum("qd,qkd->qk", unit[own], unit[options]), np.float32(-2))
    order = np.argsort(-score, axis=1, kind="stable")
    options, score = np.take_along_axis(options, order, 1), np.take_along_axis(score, order, 1)
    mutual = np.einsum("qad,qbd->qab", unit[options], unit[options])
    chosen = np.zeros(options.shape, bool)
    for k in range(options.shape[1]):
        closer = np.where(chosen, mutual[:, k], np.float32(-2)).max(axis=1)
        chosen[:, k] = (options[:, k] >= 0) & (score[:, k] > closer) & (chosen.sum(axis=1) < degree)
    first = np.argsort(np.where(chosen, 0, np.where(options >= 0, 1, 2)), axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(options, first, 1)


def _layer(unit: np.ndarray) -> np.ndarray:
    """Neighbours of each node of one layer, nodes being added in batches."""
    n, degree = len(unit), 2 * DEGREE
    near = np.full((n + 1, degree), -1)
    for start in range(0, n, BATCH):
        own = np.arange(start, min(start + BATCH, n))
        among = unit[own] @ unit[own].T
        np.fill_diagonal(among, -2)
        peers = own[np.argsort(-among, axis=1)[:, :min(DEGREE, len(own) - 1)]] if len(own) > 1 else np.full((1, 0), -1)
        options = peers
        if start:
            entries = np.tile(np.linspace(0, start - 1, min(start, 8)).astype(int), (len(own), 1))
            options = np.concatenate([_beam(unit, near, unit[own], entries, BEAM)[0], peers], axis=1)
        if not options.shape[1]:
            continue
        near[own, :DEGREE] = -1
        chosen = _spread(unit, own, options, DEGREE)
        near[own, :chosen.shape[1]] = chosen
        # Neighbours link back and keep the best spread of what they then have.
        back = pd.DataFrame({"to": chosen.ravel(), "of": np.repeat(own, chosen.shape[1])}).query("to >= 0")
        back["k"] = back.groupby("to").cumcount()
        back = back[back["k"] < degree]
        to, place = np.unique(back["to"], return_inverse=True)
        more = np.full((len(to), degree), -1)
        more[place, back["k"]] = back["of"]
        known = (more[:, :, None] == near[to][:, None, :]).any(axis=2)
        near[to] = np.full(degree, -1)[None, :] if not len(to) else _padded(
            _spread(unit, to, np.concatenate([near[to], np.where(known, -1, more)], axis=1), degree), degree)
    return near


def _padded(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, width - x.shape[1])), constant_values=-1)


def build(vectors: np.ndarray) -> Graph:
    """Graph over the rows of ``vectors``; each layer above the full one holds a
    sixteenth of the nodes below."""
    unit = (vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)).astype(np.float32)
    order = np.random.default_rng(len(unit)).permutation(len(unit))
    layers, size = [], len(unit)
    while size:
        nodes = np.sort(order[:size])
        layers.insert(0, (nodes, _layer(unit[nodes])))
        size = size // 16 if size > BATCH else 0
    return Graph(unit, layers)


def search(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Most similar nodes to unit vectors, from the sparsest layer down."""
    entry = None
    for depth, (nodes, near) in enumerate(graph.layers):
        start = (np.tile(np.linspace(0, len(nodes) - 1, min(len(nodes), 8)).astype(int), (len(queries), 1))
                 if entry is None else np.searchsorted(nodes, entry))
        last = depth == len(graph.layers) - 1
        found, score = _beam(graph.unit[nodes], near, queries, start, width if last else 8)
        if last:
            return found, score
        entry = nodes[np.where(found >= 0, found, found[:, :1])]
    raise ValueError("a graph has at least one layer")


def similar_pairs(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) for the nodes at least ``least`` similar to each query.

    A beam that holds nothing less similar may have missed some and is widened.
    Some queries are compared with every node; while the search finds less than
    ``RECALL`` of their pairs, all beams are widened, at last to the whole shard,
    which compares everything.
    """
    floor = np.float32(least - 1e-5)
    # From here on, steps of a search cost more than comparing the whole shard.
    widest = max(2 * BEAM, len(graph.unit) // 16)
    audits = np.linspace(0, len(queries) - 1, min(AUDITS, len(queries))).astype(int)
    truth = int((queries[audits] @ graph.unit.T >= floor).sum())
    width = BEAM
    while True:
        found, open_, beam = [], np.arange(len(queries)), width
        while len(open_):
            again = []
            for part in np.array_split(open_, -(-len(open_) // BATCH)):
                if beam >= widest:
                    q, node = np.nonzero(queries[part] @ graph.unit.T >= floor)
                    found.append((part[q], node))
                    continue
                nodes, score = search(graph, queries[part], beam)
                full = score[:, -1] >= floor
                q, k = np.nonzero((score >= floor) & ~full[:, None])
                found.append((part[q], nodes[q, k]))
                again.append(part[full])
            open_ = np.concatenate(again) if again else np.empty(0, int)
            beam *= 4
        query, node = (np.concatenate(x) for x in zip(*found, strict=True))
        if width >= widest or np.isin(query, audits).sum() >= RECALL * truth:
            return query, node
        width *= 2


def _build_shard(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(group["vector"].to_numpy()).astype(np.float32)
    shard = (group["id"].to_numpy(), group["copies"].to_numpy(), vectors, build(vectors))
    return pd.DataFrame({"label": group["label"][:1], "shard": group["shard"][:1], "graph": [pickle.dumps(shard)]})


def _compare_shards(least: float):
    def run(frames):
        for frame in frames:
            for one, two in zip(frame["one"], frame["two"], strict=True):
                ids, copies, vectors, own = pickle.loads(one)
                others, weights, targets, graph = pickle.loads(two)
                a, b = similar_pairs(graph, own.unit, least)
                exact = np.empty(len(a))
                for s in range(0, len(a), 65536):
                    x, y = vectors[a[s:s + 65536]].astype(float), targets[b[s:s + 65536]].astype(float)
                    exact[s:s + 65536] = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
                keep = (exact >= least) & (ids[a] != others[b])
                a, b = a[keep], b[keep]
                links = np.bincount(a, weights[b], len(ids)).astype(np.int64)
                # Each vector points to the smallest id it is linked with, and its partners to the smallest of theirs.
                names, at = np.unique(np.concatenate([ids, others[b]]), return_inverse=True)
                a, b = at[:len(ids)][a], at[len(ids):]
                root, last = np.arange(len(names)), None
                while last is None or (root != last).any():
                    last = root.copy()
                    np.minimum.at(root, a, last[b])
                    np.minimum.at(root, b, last[a])
                    root = root[root]
                moved = root != np.arange(len(names))
                yield pd.DataFrame({"id": np.concatenate([ids, names[moved]]),
                                    "links": np.concatenate([links, np.zeros(moved.sum(), np.int64)]),
                                    "root": np.concatenate([ids, names[root[moved]]])})
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: (id, n_links, component_id, kept).

    Vectors with the same label are linked when their cosine, in double
    precision, is at least ``least``. ``n_links`` counts linked vectors,
    ``component_id`` is the smallest id reachable, and ``kept`` tells whether it is
    the vector's own. Equal vectors are compared once. A label's vectors are dealt
    to shards of about ``SHARD_ROWS``; each shard gets a graph, and every vector
    searches all shards of its label. Vectors that are NULL, zero, hold a NULL or
    non-finite component or have no label are linked with nothing, nor are those
    of different length."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"),
                          F.col(label_col).cast("string").alias("name"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(fine & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("label", F.when(usable, F.concat_ws(":", "name", F.size("vector"))
                                           )).withColumn("label", F.when(F.col("name").isNotNull(), F.col("label")))
    good = rows.where("label IS NOT NULL AND id IS NOT NULL")
    distinct = saved(good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    shards = distinct.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))
    graphs = saved(dealt.select("label", "shard", "id", "copies", "vector").groupBy("label", "shard")
                   .applyInPandas(_build_shard, "label string, shard int, graph binary"))
    pairs = graphs.select("label", F.col("graph").alias("one")).join(
        graphs.select("label", F.col("graph").alias("two")), "label").select("one", "two")
    slices = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = saved(pairs.repartition(slices).mapInPandas(_compare_shards(least), "id long, links long, root long"))
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(linked, F.col("id") == F.col("node"), "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
