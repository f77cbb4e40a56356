"""Removal of lines that repeat an earlier line or nearly so."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.set_join import SetRule, candidates, compare, compare_rest
from ledgerline.llm.text_arrays import words
from ledgerline.llm.text_parts import line_starts, numbered, without_parts


#: Lines of more words than this are compared by single words.
PAIRED_WORDS = 70


def _line_starts(data, bounds):
    return numbered(line_starts(data, bounds), data, bounds)[0]


def _line_sets(data, bounds):
    """Splitter that takes each line as a part with the set of its words."""
    starts, rows, numbers = numbered(line_starts(data, bounds), data, bounds)
    hashes, _, first = words(data, np.append(starts, len(data)))
    return rows, numbers, hashes, first


def _later_matches(percent: int):
    """Marks every line of a group that is similar to an earlier one.

    Lines are taken by size. Each looks up its prefix tokens among the lines
    before it; a candidate must be large enough, and the tokens after the shared
    position must still allow the similarity. Only then are the sets compared."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = group["tokens"].tolist()
        place = list(zip(group["id"], group["part"], strict=True))
        prefix = group["prefix"].to_numpy()
        later: set[int] = set()
        index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for x in sorted(range(len(sets)), key=lambda i: (len(sets[i]), place[i])):
            size, checked, own = len(sets[x]), set(), None
            tokens = sets[x][:prefix[x]].tolist()
            for i, token in enumerate(tokens):
                for y, j in index[token]:
                    other = len(sets[y])
                    last = x if place[x] > place[y] else y
                    if y in checked or last in later or 100 * other < percent * size:
                        continue
                    checked.add(y)
                    shared = 1 + min(size - i - 1, other - j - 1)
                    if (100 + percent) * shared < percent * (size + other):
                        continue
                    own = own or set(sets[x].tolist())
                    shared = sum(t in own for t in sets[y].tolist())
                    if 100 * shared >= percent * (size + other - shared):
                        later.add(last)
            for i, token in enumerate(tokens):
                index[token].append((x, i))
        at = sorted(later)
        hub = group["hub"].to_numpy()
        return pd.DataFrame({"hub": hub[at], "id": group["id"].to_numpy()[at], "part": group["part"].to_numpy()[at]})
    return run


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 90,
                   least_words: int = 5) -> DataFrame:
    """(id, parts) with the numbers, from 0, of each document's lines that are
    similar to an earlier line, in order of document id and line.

    A line's set holds its distinct words, A-Z in lower case. Two lines are
    similar when they share at least ``percent`` % of the words of both. Lines
    with fewer than ``least_words`` different words are left alone, blank ones
    included, as are rows with a NULL id."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = candidates(texts, SetRule(_line_sets, percent, least_words, paired_to=PAIRED_WORDS, short_list=256,
                                      starts=_line_starts))
    within, schema = _later_matches(percent), "hub long, id long, part int"
    near = saved(compare(found, within, schema, bundled=True))
    if found.members.where("blocks > 1").limit(1).count():
        still = found.members.where("blocks > 1").join(near, ["id", "part"], "left_anti").select("hub", "id", "part")
        near = near.union(compare_rest(found, still, within, schema, bundled=True))
    equal = found.sets.join(found.classes, ["one", "two", "size"]).where(
        F.struct("id", "part") != F.col("first")).select("id", "part")
    return near.select("id", "part").union(equal).groupBy("id").agg(F.collect_set("part").alias("parts"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           removed_col: str | None = None, **rule) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; all columns and
    rows stay. ``removed_col`` adds how many lines a document lost."""
    return without_parts(docs, repeated_lines(docs, id_col, text_col, **rule), line_starts, id_col, text_col,
                         removed_col)
