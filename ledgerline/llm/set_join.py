"""Shared steps of the exact set-similarity joins over parts of texts.

A part is a whole document or one of its lines; its set holds token hashes.
The steps follow prefix filtering: tokens get one global order, rare ones
first, and two sets can only be similar if their first tokens overlap. Parts
that share such a token meet in the group of its smallest part (the hub). A
group gets one row per part, however many tokens it shares, and is compared
inside a task. Groups over ``GROUP_ROWS`` parts are compared in blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.text_arrays import CHUNK_BYTES, distinct, mixed, text_chunks

GROUP_ROWS = 512
SHORT_LIST = 64
BROADCAST_ROWS = 1_000_000
FREQUENCY_BITS = 18
FREQUENCY_BUCKETS = 1 << FREQUENCY_BITS
_BUCKET = np.uint64(64 - FREQUENCY_BITS)
_PARTS = 1 << 18

#: (bytes, row bounds) -> (row of each part, its number in the row, token hashes, first token of each part)
Splitter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

#: (bytes, row bounds) -> start of every part; a part ends where the next starts.
Starts = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SetRule:
    """How texts become sets, and when two sets are similar: their shared
    tokens are at least ``percent`` % of all tokens of both. With
    ``most_matches`` over 1 a prefix may grow by that many tokens less one.

    Sets of up to ``paired_to`` tokens meet where they share a rare prefix token, or two
    if the first is common: common words are in very many lines, but few lines have two
    of them first. Larger sets have too many pairs; sets near the limit do both.

    Sets that share a token are told apart by their fingerprints where up to
    ``short_list`` of them do. That pays for small sets, whose fingerprints say more.

    ``starts`` tells where the parts of texts start; without it whole texts are parts.
    ``split`` takes a part's own text as one part."""

    split: Splitter
    percent: int
    least_tokens: int = 1
    most_matches: int = 1
    paired_to: int = 0
    short_list: int | None = None
    starts: Starts | None = None


def _pieces(first: np.ndarray) -> Iterator[tuple[int, int]]:
    for a in range(0, len(first) - 1, _PARTS):
        yield a, min(a + _PARTS, len(first) - 1)


def _distinct_tokens(hashes: np.ndarray, first: np.ndarray, classes: np.ndarray | None = None,
                     ) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of each part, in order of part, class and hash, and
    before them a key of part, class (8 bits) and the hash's upper 38 bits. Hashes
    that agree in these bits only are different tokens."""
    key = np.repeat(np.arange(len(first) - 1, dtype=np.uint64) << np.uint64(46), np.diff(first)) | hashes >> np.uint64(26)
    if classes is not None:
        key |= classes[(hashes >> _BUCKET).astype(np.int64)].astype(np.uint64) << np.uint64(38)
    order = np.argsort(key)
    keys, tokens = key[order], hashes[order]
    if ((keys[1:] == keys[:-1]) & (tokens[1:] != tokens[:-1])).any():
        order = np.lexsort((hashes, key))
        keys, tokens = key[order], hashes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (tokens[1:] != tokens[:-1])
    return keys[new], tokens[new]


def _fingerprints(tokens: np.ndarray, start: np.ndarray) -> np.ndarray:
    """64 bits per set. Each token turns over one of the lower 32, so these differ
    between two sets in as many bits as the sets do in tokens at most."""
    upper = mixed(np.add.reduceat(mixed(tokens), start)) >> np.uint64(32) << np.uint64(32)
    return upper | np.bitwise_xor.reduceat(np.uint64(1) << (tokens & np.uint64(31)), start)


def scan_sets(rule: SetRule):
    """mapInArrow function (id, text) -> one row per part with its set's size
    and two fingerprints, and rows (bucket, tokens) that count tokens."""
    def run(batches):
        counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in batches:
            ids = batch.column(0)
            for row, data, bounds in text_chunks(batch.column(1)):
                rows, numbers, hashes, first = rule.split(data, bounds)
                counts += np.bincount((hashes >> _BUCKET).astype(np.int64), minlength=FREQUENCY_BUCKETS)
                size, one, two = (np.zeros(len(rows), t) for t in (np.int32, np.uint64, np.uint64))
                for a, b in _pieces(first):
                    n = np.diff(first[a:b + 1])
                    key, token = _distinct_tokens(hashes[first[a]:first[b]], first[a:b + 1])
                    part = key >> np.uint64(46)
                    at = np.flatnonzero(n)
                    starts = np.searchsorted(part, at.astype(np.uint64))
                    size[a:b] = np.bincount(part.astype(np.int64), minlength=b - a)
                    if len(at):
                        one[a + at] = _fingerprints(token, starts)
                        two[a + at] = np.add.reduceat(mixed(~token), starts)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows + row)), pa.array(numbers.astype(np.int32)), pa.array(size),
                     pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                     pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.int64())], names=_SCAN_NAMES)
        at = np.flatnonzero(counts)
        null = [pa.nulls(len(at), t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*null, pa.array(at.astype(np.int32)), pa.array(counts[at])],
                                         names=_SCAN_NAMES)
    return run


_SCAN = "id long, part int, size int, one long, two long, bucket int, tokens long"
_SCAN_NAMES = [x.split()[0] for x in _SCAN.split(", ")]


def frequency_classes(scan: DataFrame) -> np.ndarray:
    """For every bucket of token hashes, 0 where its count is that of rare
    tokens only, else a class that grows with the logarithm of the excess. The
    table has a fixed size whatever the corpus, counts all of it, and only
    decides an order: any order gives the same links."""
    counted = scan.where("bucket IS NOT NULL").groupBy("bucket").agg(F.sum("tokens").alias("n")).toPandas()
    counts = np.zeros(FREQUENCY_BUCKETS)
    counts[counted["bucket"].to_numpy(int)] = counted["n"].to_numpy(float)
    usual = np.median(counts)
    excess = counts - usual
    common = excess > 4 * np.sqrt(usual) + 8
    return np.where(common, 1 + np.floor(2 * np.log2(np.maximum(excess, 1))), 0).astype(np.uint8)


def _common_tokens(percent: int, size: np.ndarray) -> np.ndarray:
    """Least number of tokens a set shares with any set similar to it."""
    return -(-percent * size // 100)


def _joinable(rule: SetRule, size: np.ndarray) -> np.ndarray:
    """Whether sets of this size take part and can be similar to one that is not
    equal: the most similar has one token more. Equal sets need no join."""
    return (size >= rule.least_tokens) & (100 * size >= rule.percent * (size + 1))


def _matches(rule: SetRule, size: np.ndarray, level: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shared prefix tokens each part asks for: the number m for which
    a prefix longer by m - 1 tokens promises the fewest candidates, taken as its
    tokens' expected partners over m."""
    if rule.most_matches == 1:
        return np.ones(len(size), np.int64)
    total = np.concatenate([[0.0], np.cumsum(_expected(level))])
    base = size - _common_tokens(rule.percent, size)
    best, matches = None, np.ones(len(size), np.int64)
    for m in range(1, rule.most_matches + 1):
        partners = (total[first + np.minimum(size, base + m)] - total[first]) / m
        better = (partners < 0.8 * best) & (base + m <= size) if m > 1 else np.ones(len(size), bool)
        best = np.where(better, partners, best) if m > 1 else partners
        matches[better] = m
    return matches


def _expected(classes: np.ndarray) -> np.ndarray:
    return np.where(classes > 0, 2.0 ** ((classes.astype(float) - 1) / 2), 0.01)


def _prefix_rows(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = [np.int64, np.int64, np.int32, np.int32, np.int32]
    return pa.RecordBatch.from_arrays([pa.array(c.view(k) if k == np.int64 else c.astype(k)) for c, k in zip(columns, kinds, strict=True)],
                                      names=["token", "item", "size", "at", "matches"])


def _paired_rows(token: np.ndarray, at: np.ndarray, item: np.ndarray, size: np.ndarray, length: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Prefix rows for two shared tokens among the first ``length`` of each part: a
    rare first one alone, a common one with each that may come second."""
    reach, rare = np.repeat(length, size), token >> np.uint64(38) == 0
    for gap in range(int(length.max(initial=0))):
        i = np.flatnonzero((at + gap < reach) & ~rare if gap else (at + 1 < reach) & rare)
        part = np.repeat(np.arange(len(size)), size)[i]
        key = mixed(mixed(token[i]) + token[i + gap]) if gap else token[i]
        yield _prefix_rows(key, item[part], size[part], at[i], np.ones(len(i)))


def scan_prefixes(rule: SetRule, classes: np.ndarray):
    """mapInArrow function (id, text) -> (token, item, size, at, matches) for the
    prefix tokens of every part, or pairs of them, ``at`` their place in the order;
    ``item`` is the set's first fingerprint, and a set is written once per task however
    often it occurs there."""
    alone_from = _common_tokens(rule.percent, rule.paired_to + 1)

    def run(batches):
        seen = np.zeros(1, np.uint64)
        for batch in batches:
            new = []
            for _, data, bounds in text_chunks(batch.column(1)):
                _, _, hashes, first = rule.split(data, bounds)
                for a, b in _pieces(first):
                    key, full = _distinct_tokens(hashes[first[a]:first[b]], first[a:b + 1], classes)
                    if not len(key):
                        continue
                    part = (key >> np.uint64(46)).astype(np.int64)
                    token = key & np.uint64((1 << 46) - 1)
                    start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
                    size = np.diff(np.concatenate([start, [len(key)]]))
                    item = _fingerprints(full, start)
                    more = _matches(rule, size, token >> np.uint64(38), start)
                    length = np.minimum(size, size - _common_tokens(rule.percent, size) + more)
                    _, once = np.unique(item, return_index=True)
                    fresh = np.zeros(len(item), bool)
                    fresh[once] = True
                    fresh &= _joinable(rule, size) & (seen[np.searchsorted(seen, item) % len(seen)] != item)
                    new.append(item[fresh])
                    length = np.where(fresh & (size >= alone_from), length, 0)
                    at = np.arange(len(key)) - np.repeat(start, size)
                    keep = at < np.repeat(length, size)
                    yield _prefix_rows(token[keep], np.repeat(item, length), np.repeat(size, length), at[keep],
                                       np.repeat(more, length))
                    pairs = np.minimum(size, size - _common_tokens(rule.percent, size) + 2)
                    yield from _paired_rows(token, at, item, size, np.where(fresh & (size <= rule.paired_to), pairs, 0))
            if new:
                seen = distinct(np.concatenate([seen, *new]))
    return run


_MEETING = "hub long, item long, asked int, sizes int, left int"


def _meetings(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = [np.int64, np.int64, np.int32, np.int32, np.int32]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True)],
                                      names=[x.split()[0] for x in _MEETING.split(", ")])


def _pairs(rows: np.ndarray, run: np.ndarray, percent: int, longest: int) -> pa.RecordBatch:
    """The pairs within each run of rows (token, item, size, at, matches), which are in order of size."""
    _, item, size, at, matches = rows
    left = size - at
    found = []
    for step in range(1, longest):
        i = np.flatnonzero(run[step:] == run[:-step])
        if not len(i):
            break
        j = i + step
        # Different sets of one size share one token less than they have, at most.
        most, sizes = size[i] - (size[i] == size[j]), size[i] + size[j]
        keep = (item[i] != item[j]) & ((100 + percent) * most >= percent * sizes)
        # Similar sets of n tokens together differ in n * (100 - percent) / (100 + percent) at most.
        differ = np.bitwise_count((item[i] ^ item[j]) & 0xFFFFFFFF).astype(np.int64)
        keep &= (100 + percent) * differ <= (100 - percent) * sizes
        i, j = i[keep], j[keep]
        found.append((np.minimum(item[i], item[j]), np.maximum(item[i], item[j]), np.minimum(matches[i], matches[j]),
                      sizes[keep], np.minimum(left[i], left[j])))
    return _meetings(*(np.concatenate(c) for c in zip(*found, strict=True))) if found else _meetings(*np.empty((5, 0)))


def scan_lists(percent: int, longest: int):
    """mapInArrow function over prefix rows in order of token, size and item ->
    meetings. Of a token's list it holds ``longest`` rows and a batch at most."""
    def under(hub: np.ndarray, item: np.ndarray) -> pa.RecordBatch:
        return _meetings(hub, item, *np.zeros((3, len(item)), np.int64))

    def run(batches):
        held, token, hub = np.empty((5, 0), np.int64), None, None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            if token is not None:
                # The rest of a long list that an earlier batch began.
                other = held[0] != token
                rest = int(other.argmax()) if other.any() else len(other)
                yield under(np.full(rest, hub), held[1, :rest])
                held = held[:, rest:]
            if not held.shape[1]:
                continue
            token = None
            start = np.flatnonzero(np.concatenate([[True], held[0, 1:] != held[0, :-1]]))
            count = np.diff(np.append(start, held.shape[1]))
            later = held[:, :0]
            if batch is not None:
                if count[-1] > longest:
                    token, hub = held[0, -1], held[1, start[-1]]
                else:
                    held, later = held[:, :start[-1]], held[:, start[-1]:]
                    start, count = start[:-1], count[:-1]
            number = np.repeat(np.arange(len(start)), count)
            long = np.repeat(count > longest, count)
            yield under(held[1, start][number[long]], held[1, long])
            short = ~long & np.repeat(count > 1, count)
            yield _pairs(held[:, short], number[short], percent, longest)
            held = later
    return run


def candidate_groups(prefixes: DataFrame, percent: int, longest: int) -> DataFrame:
    """(hub, item): every two items that may be similar meet under some hub.

    Items of a token that up to ``longest`` of them hold are paired. A pair is
    kept if it shares as many such tokens as the less demanding of both asks for,
    the sizes allow the similarity, and so do the tokens left after the first
    shared one. A token held by more items pairs none: all of them meet under the
    first. So rows grow with tokens, not with pairs.
    """
    lists = prefixes.repartition("token").sortWithinPartitions("token", "size", "item")
    return (
        lists.mapInArrow(scan_lists(percent, longest), _MEETING).groupBy("hub", "item")
        .agg(F.count("*").alias("shared"), F.min("asked").alias("asked"), F.max("left").alias("left"),
             F.min("sizes").alias("sizes"))
        .where((F.col("shared") >= F.col("asked")) & ((100 + percent) * F.col("left") >= percent * F.col("sizes")))
        .select("hub", F.explode(F.array("hub", "item")).alias("item")).distinct()
    )


def with_small(large: DataFrame, small: DataFrame, on: list[str], rows: int) -> DataFrame:
    """Joins a saved table of ``rows`` rows: broadcast up to ``BROADCAST_ROWS``
    of them, else by a shuffle of both sides."""
    return large.join(F.broadcast(small) if rows <= BROADCAST_ROWS else small, on)


def scan_wanted(rule: SetRule):
    """mapInArrow function (id, text, places) -> a row for every place (hub, left,
    block, part) of the text with that part's own text, which is much smaller than its set.
    Whole texts are compressed one by one, by a third more than the shuffle does."""
    def run(batches):
        for batch in batches:
            ids, lists = batch.column(0), batch.column(2)
            for row, data, bounds in text_chunks(batch.column(1)):
                starts = bounds[:-1] if rule.starts is None else rule.starts(data, bounds)
                chosen = lists.slice(row, len(bounds) - 1)
                places = chosen.flatten()
                of_row = np.repeat(np.arange(len(chosen)), chosen.value_lengths().to_numpy())
                part = places.field("part")
                at = np.searchsorted(starts, bounds[of_row]) + part.to_numpy()
                ends = np.append(starts, len(data)).astype(np.int64)
                texts = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                    None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
                # A text goes to several groups; a few places at a time bound the copies.
                edges = [0, *(np.flatnonzero(np.diff(np.cumsum(ends[at + 1] - ends[at]) >> 22)) + 1), len(at)]
                for lo, hi in zip(edges, edges[1:]):
                    own = texts.take(pa.array(at[lo:hi])).cast(pa.binary())
                    if rule.starts is None:
                        own = pa.array([zlib.compress(text, 1) for text in own.to_pylist()], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(of_row[lo:hi] + row)), part.slice(lo, hi - lo),
                         *[places.field(k).slice(lo, hi - lo) for k in _PLACE],
                         own],
                        names=["id", "part", *_PLACE, "text"])
    return run


def _ordered_sets(rule: SetRule, classes: np.ndarray, texts: list[bytes]) -> Iterator[tuple[np.ndarray, int, int]]:
    """For the text of every part its tokens in the global order, the length of
    the prefix, and the shared prefix tokens asked."""
    ends = np.cumsum([0, *map(len, texts)])
    edges = [0, *(np.flatnonzero(np.diff(ends[1:] // CHUNK_BYTES)) + 1), len(texts)]
    for a, b in zip(edges, edges[1:]):
        _, _, tokens, first = rule.split(np.frombuffer(b"".join(texts[a:b]), np.uint8), ends[a:b + 1] - ends[a])
        part = np.repeat(np.arange(b - a), np.diff(first))
        level = classes[(tokens >> _BUCKET).astype(np.int64)]
        order = np.lexsort((tokens, part.astype(np.uint64) << np.uint64(8) | level))
        part, tokens, level = part[order], tokens[order], level[order]
        new = np.concatenate([[True], (part[1:] != part[:-1]) | (tokens[1:] != tokens[:-1])])[:len(part)]
        part, tokens, level = part[new], tokens[new], level[new]
        start = np.searchsorted(part, np.arange(b - a + 1))
        size = np.diff(start)
        more = _matches(rule, size, level, start[:-1])
        length = np.minimum(size, size - _common_tokens(rule.percent, size) + more)
        yield from zip(np.split(tokens, start[1:-1]), length.tolist(), more.tolist(), strict=True)


_PLACE = ("hub", "left", "block")


@dataclass(frozen=True)
class Candidates:
    """What the joins work on. ``sets``: (id, part, size, one, two) of every
    part; ``classes``: its distinct sets with their first part; ``members``:
    (hub, id, part, lead) of the groups with ``blocks`` blocks each. The parts of
    members are read anew from the ``texts`` and go straight to their groups, where
    they become sets."""

    sets: DataFrame
    classes: DataFrame
    members: DataFrame
    texts: DataFrame
    rule: SetRule
    levels: np.ndarray

    def with_texts(self, rows: DataFrame) -> DataFrame:
        """(hub, left, block, id, part) with the text of each part, compressed if parts are whole texts."""
        places = saved(rows.groupBy("id").agg(F.collect_list(F.struct("part", *_PLACE)).alias("places")))
        count = places.agg(F.sum(F.size("places") + 1)).first()[0] or 0
        return with_small(self.texts, places, ["id"], count).select("id", "text", "places").mapInArrow(
            scan_wanted(self.rule), "id long, part int, hub long, left int, block int, text binary")

    def in_groups(self, rows: DataFrame, keys: list[str], count: int, within: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str, bundled: bool) -> DataFrame:
        """Applies ``within`` to the sets of each group of ``rows``, or of bundles of about
        ``GROUP_ROWS`` rows of whole groups, which saves calls where most groups are tiny."""
        rule, levels = self.rule, self.levels

        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.drop_duplicates(["id", "part"])
            texts = group.pop("text").tolist()
            if rule.starts is None:
                texts = [zlib.decompress(text) for text in texts]
            group["tokens"], group["prefix"], group["matches"] = zip(*_ordered_sets(rule, levels, texts))
            return within(group)

        rows = self.with_texts(rows)
        if bundled:
            rows = rows.withColumn("bundle", F.pmod(F.xxhash64(*keys), F.lit(count // GROUP_ROWS + 1)))
            keys = ["bundle"]
        return rows.groupBy(*keys).applyInPandas(run, schema)


def candidates(texts: DataFrame, rule: SetRule) -> Candidates:
    """Reads ``texts`` (id long, text string) three times: for fingerprints and
    token counts, for prefixes, and for the sets of parts in some group."""
    scan = saved(texts.mapInArrow(scan_sets(rule), _SCAN))
    levels = frequency_classes(scan)
    sets = scan.where("bucket IS NULL").select("id", "part", "size", "one", "two")
    classes = saved(sets.where(F.col("size") >= rule.least_tokens).where("id IS NOT NULL")
                    .groupBy("one", "two", "size").agg(F.min(F.struct("id", "part")).alias("first")))
    prefixes = texts.where("id IS NOT NULL").mapInArrow(scan_prefixes(rule, levels),
                                                        "token long, item long, size int, at int, matches int")
    groups = saved(candidate_groups(prefixes, rule.percent, rule.short_list or SHORT_LIST))
    # A hub is an item of other groups too. All of its group moves to the smallest
    # of those, so near copies with many hubs share one group; no meeting is lost.
    higher = groups.groupBy(F.col("item").alias("hub")).agg(F.min("hub").alias("higher"))
    groups = saved(groups.join(higher, "hub").select(F.col("higher").alias("hub"), "item").distinct())
    members = groups.join(classes.withColumnRenamed("one", "item"), "item").select(
        "hub", "first.id", "first.part",
        (F.row_number().over(Window.partitionBy("hub").orderBy("item")) == 1).alias("lead"))
    counts = members.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("blocks"))
    return Candidates(sets, classes, saved(members.join(counts, "hub")), texts, rule, levels)


def _block(blocks: str) -> F.Column:
    return F.pmod(F.xxhash64("id", "part", "hub"), F.col(blocks)).cast("int")


def compare(found: Candidates, within: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
            bundled: bool = False) -> DataFrame:
    """Runs ``within`` on every group, large ones in blocks that each hold the
    group's first item as well."""
    block = F.when(F.col("lead"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_block("blocks")))
    rows = found.members.select("hub", "id", "part", F.lit(0).alias("left"), F.explode(block).alias("block"))
    return found.in_groups(rows, ["hub", "block"], found.members.count(), within, schema, bundled)


def compare_rest(found: Candidates, open_parts: DataFrame, within: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str, bundled: bool = False) -> DataFrame:
    """Second pass over groups of several blocks: every part that the first
    pass left open, (hub, id, part), meets all parts of its group, block by
    block. Rows grow with open parts x blocks, not with pairs."""
    large = found.members.where("blocks > 1").select("hub", "id", "part", "blocks")
    counts = open_parts.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("open_blocks"))
    large = large.join(counts, "hub")
    every = large.select("hub", "id", "part", F.explode(F.sequence(F.lit(0), F.col("open_blocks") - 1)).alias("left"),
                         _block("blocks").alias("block"))
    opened = large.join(open_parts, ["hub", "id", "part"]).select(
        "hub", "id", "part", _block("open_blocks").alias("left"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    rows = saved(every.union(opened).distinct())
    count = rows.count()
    return found.in_groups(rows, ["hub", "left", "block"], count, within, schema, bundled)
