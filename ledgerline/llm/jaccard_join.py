"""Near-duplicate documents by the Jaccard similarity of their word shingles,
found exactly with adaptive multi-match prefixes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, saved
from ledgerline.llm.set_join import Candidates, SetRule, candidates, compare, compare_rest
from ledgerline.llm.text_arrays import shingles, words


def shingle_sets(width: int):
    """Splitter that takes each text as one part with its word shingles."""
    def split(data, bounds):
        hashes, _, first = words(data, bounds)
        hashes, first = shingles(hashes, first, width)
        rows = np.arange(len(bounds) - 1)
        return rows, np.zeros(len(rows), np.int64), hashes, first
    return split


def shared_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of tokens that each two sets share."""
    n = len(sets)
    tokens, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(x) for x in sets])
    keep = counts[column] > 1
    row, column = row[keep], (np.cumsum(counts > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int((counts > 1).sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((n, width), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def _links_within(percent: int):
    """Compares a group; gives each document linked to a smaller one there a
    link to the smallest that it reaches."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, matches = group["id"].to_numpy(), group["matches"].to_numpy()
        sets = group["tokens"].tolist()
        prefix = shared_tokens([x[:n] for x, n in zip(sets, group["prefix"], strict=True)])
        candidate = prefix >= np.minimum(matches[:, None], matches[None, :])
        np.fill_diagonal(candidate, False)
        at = np.flatnonzero(candidate.any(axis=1))
        if not len(at):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        size = np.array([len(sets[i]) for i in at])
        shared = shared_tokens([sets[i] for i in at])
        link = candidate[np.ix_(at, at)] & (100 * shared >= percent * (size[:, None] + size[None, :] - shared))
        np.fill_diagonal(link, True)
        root, last = np.arange(len(at)), None
        while last is None or (root != last).any():
            last = root
            root = np.where(link, root[None, :], len(at)).min(axis=1)
            root = root[root]
        moved = root != np.arange(len(at))
        return pd.DataFrame({"a": ids[at[moved]], "b": ids[at[root[moved]]]})
    return run


def _open_documents(found: Candidates, links: DataFrame) -> DataFrame:
    """Of groups with several blocks, the documents outside the group's largest
    component so far. Two documents within it need no further comparison."""
    groups = (found.members.where("blocks > 1").join(connected_components(links).withColumnRenamed("node", "id"),
                                                     "id", "left")
              .select("hub", "id", "part", F.coalesce("component", "id").alias("component")))
    sizes = groups.groupBy("hub", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("hub").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    return groups.join(largest, "hub").where("component <> largest").select("hub", "id", "part")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                    width: int = 5) -> DataFrame:
    """One row per row of ``docs``: (id, n_shingles, component_id).

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text's set holds its runs of ``width`` words; a shorter text has one run. Two
    texts are linked when they share at least ``percent`` % of the runs of both.
    ``component_id`` is the smallest id reachable over links. NULL, empty and
    blank texts have no runs and are linked with nothing. Rows that repeat an id
    are one document; a NULL id is linked with nothing and has a NULL component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = candidates(texts, SetRule(shingle_sets(width), percent, most_matches=4))
    within = _links_within(percent)
    links = compare(found, within, "a long, b long")
    if found.members.where("blocks > 1").limit(1).count():
        links = saved(links)
        rest = compare_rest(found, _open_documents(found, links), within, "a long, b long")
        links = links.union(rest)
    linked = connected_components(links)
    classes = (found.classes.select("one", "two", "size", F.col("first.id").alias("node"))
               .join(linked, "node", "left")
               .select("one", "two", "size", F.coalesce("component", "node").alias("component")))
    return found.sets.join(classes, ["one", "two", "size"], "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with
    the smallest id; all columns stay. Rows with a NULL id stay."""
    extra = near_duplicates(docs, id_col, text_col, **rule).where(F.col("component_id") != F.col(id_col))
    return docs.join(extra.select(F.col(id_col)).distinct(), id_col, "left_anti").select(docs.columns)
