"""Benchmark passages against comparing every window, on texts made up here."""

import random
import re

from ledgerline.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def model(docs, items):
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(len(w), 10)
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
            for k in range(len(own) - n + 1 if w else 0):
                if tuple(own[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(item)
        if hit:
            out[i] = (len(hit), sorted(found))
    return out


def found(spark, docs, items):
    got = decontamination.contaminated_words(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id string, text string"))
    return {r.doc_id: (r.n_hit, r["items"]) for r in got.collect()}


def test_hits_equal_comparing_all_windows(spark):
    r = random.Random(8)
    some = lambda n, k=4: " ".join(r.choice("abcdefgh"[:k]) for _ in range(n))
    items = [(f"i{k}", some(r.choice([1, 4, 7, 9, 10, 14, 40]), r.choice([1, 2, 8]))) for k in range(25)] + [("none", None), ("blank", " . ")]
    docs = [(k, some(r.choice([0, 3, 12, 60]), r.choice([1, 2, 8])) + r.choice(["", ". É x", " A B"])) for k in range(60)]
    docs += [(100, None), (101, items[3][1]), (102, items[5][1].upper())]
    assert found(spark, docs, items) == model(docs, items)


def test_one_word_repeated_very_often(spark):
    docs, items = [(1, "la " * 30_000), (2, "la " * 9)], [("song", "la " * 20_000)]
    assert found(spark, docs, items) == {1: (30_000, ["song"])}
