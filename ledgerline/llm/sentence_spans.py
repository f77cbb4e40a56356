"""Removal of passages that an earlier text holds as well.

Texts are cut into sentences, and long sentences into parts. Where a sentence is
cut depends on the ``PART_WORDS`` words on either side only, so a passage is cut
alike in every text that holds it, also if it starts or ends in mid-sentence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import WHITESPACE, distinct, mixed, powers, text_chunks, words
from ledgerline.llm.text_parts import numbered, sentence_starts, without_parts

#: A part of a sentence has this many words at most.
PART_WORDS = 10


def _extreme(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of every ``PART_WORDS`` values in a row."""
    n = len(values) - PART_WORDS + 1
    out = values[:n].copy()
    for k in range(1, PART_WORDS):
        pick(out, values[k:n + k], out=out)
    return out


def _cuts(data: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Words after which a text is cut, whatever white space follows: those that
    end a sentence, and of any ``PART_WORDS`` words in a row without such a word
    the one with the least hash, if possible one before a comma or the like."""
    blank = np.isin(data, list(WHITESPACE))
    ends = np.append(blank[1:], True)
    ends[bounds[1:][bounds[1:] > 0] - 1] = True
    kind = np.full(256, 2, np.uint64)
    kind[list(b",;:")] = 1
    kind[list(b".!?")] = 0
    kind = kind[data[ends & ~blank]]
    cut = kind == 0
    if len(hashes) >= PART_WORDS:
        rank = kind << np.uint64(62) | hashes >> np.uint64(2) | np.uint64(1)
        least = _extreme(np.minimum, rank)
        least[row[:len(least)] != row[PART_WORDS - 1:]] = 0
        cut |= _extreme(np.maximum, np.pad(least, PART_WORDS - 1)) == rank
    return np.flatnonzero(cut)


def _parts(data: np.ndarray, bounds: np.ndarray):
    """Starts of all parts; the words' hashes, places and rows; and the first words
    of sentences and of parts that don't depend on line feeds."""
    hashes, places, first = words(data, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    starts = sentence_starts(data, bounds)
    whole = distinct(np.searchsorted(places, starts))
    if not len(hashes):
        return starts, hashes, places, row, whole, whole
    cut = distinct(np.concatenate([first[:-1], _cuts(data, bounds, hashes, row) + 1]))
    whole, cut = whole[whole < len(hashes)], cut[cut < len(hashes)]
    starts = distinct(np.concatenate([starts, places[np.setdiff1d(cut, whole)]]))
    return starts, hashes, places, row, whole, cut


def part_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of sentences and of the parts of long ones."""
    return _parts(data, bounds)[0]


def _runs(whole: np.ndarray, cut: np.ndarray, row: np.ndarray, sentences: int, least_words: int) -> np.ndarray:
    """Runs (first word, word after the last) within one text: the shortest ones of
    whole sentences from each sentence on, and of parts from each part on and up to
    the end of each sentence."""
    def onward(begin, parts):
        end = np.append(begin[1:], len(row))
        last = np.maximum(np.arange(len(begin)) + parts - 1, np.searchsorted(end, begin + least_words))
        return np.stack([begin[last < len(begin)], end[last[last < len(begin)]]])

    end = np.append(whole[1:], len(row))
    end = end[end >= least_words]
    back = np.stack([cut[np.searchsorted(cut, end - least_words, "right") - 1], end])
    runs = np.concatenate([onward(whole, sentences), onward(cut, 1), back], axis=1)
    return runs[:, row[runs[0]] == row[runs[1] - 1]]


def _span_scan(sentences: int, least_words: int):
    """mapInArrow function (id, text) -> (span, id, first, last) for every run."""
    def run(batches):
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                starts, hashes, places, rows, whole, cut = _parts(data, bounds)
                if not len(hashes):
                    continue
                starts, _, numbers = numbered(starts, data, bounds)
                begin, end = _runs(whole, cut, rows, sentences, least_words).astype(np.uint64)
                runs = distinct(begin << np.uint64(32) | end)
                if not len(runs):
                    continue
                begin, end = (runs >> np.uint64(32)).astype(np.int64), (runs & np.uint64(0xFFFFFFFF)).astype(np.int64)
                # Hash of the words from begin to end: each weighs by its distance from the end.
                up, down = powers(len(hashes))
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])])
                span = mixed((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))
                # Equal runs that overlap, as of one word many times, are the first and one row for the others.
                again = np.zeros(len(span) + 1, bool)
                again[1:-1] = (span[1:] == span[:-1]) & (begin[1:] < end[:-1])
                at = np.flatnonzero(~again[:-1] | ~np.append(False, again[:-2]))
                stop = np.flatnonzero(~again[1:])
                last = np.where(again[at], stop[np.searchsorted(stop, at)], at)
                word = np.searchsorted(places, starts)
                part = lambda x, word=word: np.searchsorted(word, x, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span[at].view(np.int64)), batch.column(0).take(pa.array(rows[begin[at]] + row)),
                     pa.array(numbers[part(begin[at])].astype(np.int32)),
                     pa.array(numbers[part(end[last] - 1)].astype(np.int32))],
                    names=["span", "id", "first", "last"])
    return run


def repeated_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: int = 2,
                       least_words: int = 20) -> DataFrame:
    """(id, parts) with the numbers, from 0, of the parts of each document, as
    ``part_starts`` cuts it, that lie in a run which occurs earlier, in order of
    id and place.

    A run has ``least_words`` words or more and is made of whole sentences,
    ``sentences`` at least, or of parts of sentences. Every passage of
    ``least_words + 3 * PART_WORDS - 2`` words holds a run, wherever it starts and
    ends. Runs are equal when their words are, A-Z in lower case. Rows with a NULL
    id take no part."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    # The texts are scanned twice, as the runs take more room than the texts.
    spans = texts.mapInArrow(_span_scan(sentences, least_words), "span long, id long, first int, last int")
    # Summed up before the join, so a run that very many documents hold is one row.
    earliest = (spans.groupBy("span").agg(F.min(F.struct("id", "first")).alias("earliest"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    later = spans.join(earliest, "span").where(F.struct("id", "first") != F.col("earliest"))
    return later.select("id", F.explode(F.sequence("first", "last")).alias("part")).groupBy("id").agg(
        F.collect_set("part").alias("parts"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              removed_col: str | None = None, **rule) -> DataFrame:
    """``docs`` without the parts that ``repeated_sentences`` finds; all columns
    and rows stay. ``removed_col`` adds how many sentences lost words."""
    return without_parts(docs, repeated_sentences(docs, id_col, text_col, **rule), part_starts, id_col, text_col,
                         removed_col, sentence_starts)
