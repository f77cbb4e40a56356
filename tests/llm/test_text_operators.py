"""Text operators against brute-force versions, on small rows made up here."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (byte_repeats, co_training, decontamination, jaccard_join, kd_shards, line_dedup, packing,
                            secret_scan, sentence_spans, set_join, small_world, text_parts)
from ledgerline.llm.tokens import encoder


def made_up_texts(seed=1):
    """Random words, near copies of one text, copies, odd and empty texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    line = lambda: " ".join(word() for _ in range(r.randint(6, 24)))
    base = [word() for _ in range(120)]
    texts = [None, "", "  \n ", "one", "One  ONE", "\n\n"]
    texts += ["\n".join(line() + "." for _ in range(r.randint(1, 6))) for _ in range(20)]
    for _ in range(12):
        near = list(base)
        near[r.randrange(120)] = word()
        texts.append(" ".join(near[:60]) + ". " + " ".join(near[60:]))
    return list(enumerate(texts + texts[8:12]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "x") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, hub string, size string")


def texts_of(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


@pytest.mark.parametrize("group_rows", [512, 4])
def test_near_duplicates_equal_all_pairs(docs, monkeypatch, group_rows):
    monkeypatch.setattr(set_join, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(set_join, "SHORT_LIST", 64 if group_rows > 4 else 2)
    sets = {}
    for i, t in texts_of(docs).items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_both_scans_give_a_set_one_fingerprint():
    # Two tokens differ in their last bits only, and one occurs twice.
    hashes = np.array([*(np.arange(1, 9, dtype=np.uint64) << np.uint64(40)), (3 << 40) + 1, 5 << 40], np.uint64)
    rule = set_join.SetRule(lambda data, bounds: (np.array([0]), np.array([0]), hashes, np.array([0, 10])), 75)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["text"])], names=["id", "text"])
    one = next(set_join.scan_sets(rule)([batch])).to_pylist()[0]
    rows = next(set_join.scan_prefixes(rule, np.zeros(set_join.FREQUENCY_BUCKETS, np.uint8))([batch])).to_pylist()
    assert one["size"] == 9
    assert {(r["item"], r["size"]) for r in rows} == {(one["one"], 9)}


@pytest.mark.parametrize("paired_to", [0, 12, 70])
def test_similar_lines_meet_whatever_their_size(spark, paired_to):
    # Made-up lines of 5 to 40 words from a small vocabulary, many of them edited copies.
    r = random.Random(6)
    lines = [r.sample(range(60), r.randint(5, 40)) for _ in range(60)]
    lines += [[*w[:-1], 99] if r.random() < 0.7 else [*w, 98, 97][:-r.randint(1, 2)] for w in lines for _ in range(2)]
    texts = spark.createDataFrame([(i, " ".join(f"w{x}" for x in w)) for i, w in enumerate(lines)], "id long, text string")
    found = set_join.candidates(texts, set_join.SetRule(line_dedup._line_sets, 90, 5, 4, paired_to))
    meet = defaultdict(set)
    for m in found.members.collect():
        meet[m.hub].add(m.id)
    first = {}
    for i, w in enumerate(lines):
        first.setdefault(frozenset(w), i)
    for a, i in first.items():
        for b, j in first.items():
            if i < j and 100 * len(a & b) >= 90 * len(a | b):
                assert any({i, j} <= group for group in meet.values()), (a, b)


def test_groups_get_texts_which_are_smaller_than_their_sets(spark):
    # Made-up texts: the second line of each is nearly the same.
    same = "a b c d e f g h i j k l m n o p q r s t"
    docs = spark.createDataFrame([(1, f"x\n{same}"), (2, f"y y\n{same} u\n")], "id long, text string")
    rule = set_join.SetRule(line_dedup._line_sets, 90, 5, paired_to=70, starts=line_dedup._line_starts)
    places = "id long, part int, hub long, left int, block int"
    rows = set_join.candidates(docs, rule).with_texts(spark.createDataFrame([(1, 1, 7, 0, 0), (2, 1, 7, 0, 0), (2, 1, 8, 0, 1)], places))
    assert sorted((r.id, r.hub, r.block, bytes(r.text).decode()) for r in rows.collect()) == [
        (1, 7, 0, same), (2, 7, 0, f"{same} u\n"), (2, 8, 1, f"{same} u\n")]


def test_whole_texts_go_to_their_groups_compressed(spark):
    # A made-up text.
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(1, text)], "id long, text string")
    rule = set_join.SetRule(jaccard_join.shingle_sets(5), 75)
    place = spark.createDataFrame([(1, 0, 7, 0, 0)], "id long, part int, hub long, left int, block int")
    sent = bytes(set_join.candidates(docs, rule).with_texts(place).first().text)
    assert len(sent) < len(text) / 2 and zlib.decompress(sent).decode() == text


def test_columns_of_any_name_stay(spark):
    # Made-up texts; one line comes twice.
    line = "one two three four five six\n"
    df = spark.createDataFrame([(1, line, 7, "x", 1), (2, line + "other", 8, "y", 1)],
                               "doc_id long, text string, _id long, `a b` string, parts int")
    got = {r[0]: tuple(r) for r in line_dedup.without_repeated_lines(df).collect()}
    assert got == {1: (1, line, 7, "x", 1), 2: (2, "other", 8, "y", 1)}
    assert sentence_spans.without_repeated_passages(df).columns == df.columns
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    assert co_training.with_quality(df, labels, metadata=("a b",)).columns == [*df.columns, "chance_good"]


def test_lines_like_an_earlier_one_go(docs):
    seen, want = [], {}
    for i, t in sorted(texts_of(docs).items()):
        kept = []
        for text in (t or "").splitlines(keepends=True):
            w = set(text.encode().lower().split())
            if not (len(w) >= 5 and any(100 * len(w & s) >= 90 * len(w | s) for s in seen)):
                kept.append(text)
            seen += [w] if len(w) >= 5 else []
        want[i] = None if t is None else "".join(kept)
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == docs.columns
    assert texts_of(got) == want


@pytest.mark.parametrize("block_anchors", [1 << 16, 5])
def test_repeated_bytes_go(docs, monkeypatch, block_anchors):
    monkeypatch.setattr(byte_repeats, "BLOCK_ANCHORS", block_anchors)
    seen, want = set(), {}
    for i, t in sorted(texts_of(docs).items()):
        b = (t or "").encode()
        own, keep = [b[k:k + 50] for k in range(len(b) - 49)], bytearray(b"\1" * len(b))
        for k, s in enumerate(own):
            if s in seen:
                keep[k:k + 50] = bytes(50)
        seen.update(own)
        want[i] = bytes(x for x, k in zip(b, keep, strict=True) if k)
    assert {r["doc_id"]: bytes(r["kept"]) for r in byte_repeats.without_repeats(docs).collect()} == want


def test_small_groups_of_repeated_bytes_are_compared_together(spark, monkeypatch):
    # Made-up texts: 200 pairs share 60 bytes each.
    texts = [(i, "".join(f"{i % 200:03d}{c}" for c in "abcdefghijklmno")) for i in range(400)]
    docs = spark.createDataFrame([(i, t + "." * (i > 199)) for i, t in texts], "doc_id long, text string")
    calls, compare = spark.sparkContext.accumulator(0), byte_repeats._repeats

    def counted(group: pd.DataFrame) -> pd.DataFrame:
        calls.add(1)
        return compare(group)

    monkeypatch.setattr(byte_repeats, "_repeats", counted)
    got = {r["doc_id"]: r["n_removed"] for r in byte_repeats.without_repeats(docs).collect()}
    assert got == {i: 60 * (i > 199) for i, _ in texts}
    assert calls.value == 1


def test_new_strings_of_a_block_are_listed_in_stretches():
    # Made-up texts: both share 60 bytes with the first one, then go on for 200 of their own.
    shared = bytes(range(60))
    own = [bytes((i * k * k + k + i) % 251 for k in range(200)) for i in (3, 5)]
    group = pd.DataFrame({"hub": 1, "id": [1, 2, 3], "start": [0, 7, 0], "piece": [shared, shared + own[0], shared + own[1]],
                          "split": True, "block": 0})
    got = byte_repeats._repeats(group).astype({"piece": object}).to_numpy().tolist()
    assert got == [[2, 7, 67, None], [3, 0, 60, None], [2, 18, 267, shared[11:] + own[0]], [3, 11, 260, shared[11:] + own[1]]]


def test_equal_hashes_lead_to_their_first_place():
    one = np.array([9 << 40, 1, 9 << 40, (9 << 40) + 1, 1, 9 << 40], np.uint64)
    two = np.array([5, 0, 5, 5, 0, 6], np.uint64)
    assert byte_repeats.first_equal(one, two).tolist() == [0, 1, 0, 3, 1, 5]


def test_repeated_passages_go_and_others_stay(spark):
    passage = " ".join(f"w{i}" for i in range(30)) + ". And so it ends here."
    rows = [(1, f"First one. {passage} Own words of one."), (2, f"Second text. {passage} Own words of two."), (3, None)]
    got = texts_of(sentence_spans.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == {1: rows[0][1], 2: "Second text. Own words of two.", 3: None}


@pytest.mark.parametrize("seed", range(3))
def test_passages_within_sentences_go(spark, seed):
    r = random.Random(seed)
    some = lambda n: " ".join(f"w{r.randrange(10**6)}" + r.choice(["", "", "", ","]) for _ in range(n))
    shared = [some(50) for _ in range(20)] + [some(20) + ". " + some(30) for _ in range(20)] + ["junk " * 49 + "junk"]
    first = [f"{some(15)} {x} {some(15)}." for x in shared]
    # The same words, but in other lines.
    later = [f"{some(12)} {x.replace(' ', chr(10), 9)} {some(12)}." for x in shared]
    own = [some(100) + "." for _ in range(20)]
    rows = list(enumerate(first + later + own))
    got = texts_of(sentence_spans.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    n = len(shared)
    # The last passage, one word over and over, repeats itself.
    assert all(got[i] == rows[i][1] for i in [*range(n - 1), *range(2 * n, len(rows))])
    for i in range(n, 2 * n):
        left = got[i].split()
        assert len(left) <= 74 - 20
        assert left[:12] == later[i - n].split()[:12] and left[-12:] == later[i - n].split()[-12:]


def test_sentences_do_not_depend_on_the_text_before():
    texts = [b" Led by a blank. Two.", b"\tTab! Two.", b"\rCR. Two? Three.", b"", b"One."]

    def counts(order):
        data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        bounds = np.cumsum([0] + [len(texts[i]) for i in order])
        _, rows, _ = text_parts.numbered(text_parts.sentence_starts(data, bounds), data, bounds)
        return {i: int((rows == k).sum()) for k, i in enumerate(order)}

    assert counts([0, 1, 2, 3, 4]) == counts([4, 3, 2, 0, 1]) == {0: 2, 1: 2, 2: 3, 3: 0, 4: 1}


def test_shards_have_near_equal_bytes(docs):
    rows = docs.withColumn("source", F.lit("s")).withColumn("lang", F.lit(None).cast("string")).withColumn(
        "n_chars", F.length("text"))
    got = kd_shards.kd_shards(rows, kd_shards.document_dimensions(), shards=4).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == docs.count() and set(size) == {0, 1, 2, 3}
    assert max(size.values()) - min(size.values()) <= 3 * max(r["size"] for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_tiles_sequences(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        got = packing.pack(docs, f.read(), capacity=64).collect()
    places = defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spots in places.values():
        end = 0
        for offset, length in sorted(spots):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.1 * sum(r["length"] for r in got) / 64 + 1


def test_fast_encoder_gives_the_ids_of_the_vocabulary_file():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    slow, r = Tokenizer.from_file(path), random.Random(2)
    with open(path, encoding="utf-8") as f:
        fast = encoder(f.read())
    for _ in range(300):
        text = "".join(r.choice(["a", "I'm", " ", "\n", "\t", "é", "中", "😀", "12", "<|endoftext|>", "--", "\x00", "ß "])
                       for _ in range(30))
        assert fast(text) == slow.encode(text, add_special_tokens=False).ids


def test_benchmark_runs_of_ten_words(spark):
    item = " ".join(f"q{i}" for i in range(14))
    rows = [(1, f"Start {item.upper()} end"), (2, " ".join(item.split()[:9])), (3, None), (4, "a short item here"),
            (5, " ".join(item.split()[3:13]))]
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (10, "")], "item_id long, text string")
    got = decontamination.contaminated_words(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {tuple(map(str, r)) for r in got.collect()} == {("1", "14", "['7']"), ("4", "2", "['8']"), ("5", "10", "['7']")}


def test_secrets_of_known_formats(spark):
    # The credentials are made up for this test.
    text = 'é token="abcdef12" secret=token:"abcdefgh" AKIA' + "Q7" * 8 + " " + "0af3" * 6 + " password: abc"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["known"]]
           for r in secret_scan.secrets(rows).collect()}
    assert got == {1: [("assign", 'token="abcdef12'), ("access", "AKIA" + "Q7" * 8), ("hex", "0af3" * 6)], 2: []}


def test_small_world_links_equal_all_pairs(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + r.normal(size=(20, 16)) * 0.1, base[:3]])
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None)]
    got = {x["vec_id"]: x["n_links"] for x in small_world.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    want = dict(enumerate((links.sum(axis=1) - 1).tolist())) | dict.fromkeys([900, 901, 902, 903], 0)
    assert got == want


def test_quality_on_held_out_documents(spark):
    r = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        words = [f"w{r.randrange(500)}" for _ in range(60)] + (["junkword", "badword"] if bad else [])
        rows.append((i, " ".join(words), "en", "s1", 300))
        labels.append((i, int(not bad), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = co_training.good_documents(docs, spark.createDataFrame(labels[:300], "doc_id long, quality int, toxic int"))
    found = {x["doc_id"] for x in kept.collect()}
    assert sum((i in found) == (i % 4 != 0) for i in range(300, 400)) >= 95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.near_duplicates(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert byte_repeats.without_repeats(none).count() == 0
    assert secret_scan.secrets(none).count() == 0
    assert decontamination.contaminated_words(docs, none.withColumn("item_id", F.col("doc_id"))).count() == 0
