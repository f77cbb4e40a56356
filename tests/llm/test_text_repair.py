"""Repair of conversations, periodic runs and web archives against brute-force
versions, on rows made up here."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import conversation_repair, periodic_runs, web_archives


def sound_conversations(rows):
    """Every (cost, letters, lines) that repairs ``rows``, by trying all edits."""
    def go(i):
        if i == len(rows):
            return [(5 * n, "I" * n, said) for n in range(3) for said in product(["user:", "assistant:"], repeat=n)]
        role, text, fault = rows[i]
        cut = 5 * (fault == "truncated")
        own = [(2, "D", ())]
        if fault not in ("blank", "duplicate"):
            own += [(cut, "K", (f"{role}:{text}",)), *[(cut + 1, "R", (f"{r}:{text}",)) for r in ("user", "assistant")]]
        rest = go(i + 1)
        return [(5 * n + c + c2, "I" * n + e + e2, said + line + l2) for n in range(2) for c, e, line in own
                for said in product(["user:", "assistant:"], repeat=n) for c2, e2, l2 in rest]
    return [x for x in go(0) if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in x[2]))]


def test_repairs_are_the_cheapest_of_all(spark):
    r = random.Random(5)
    texts = ["One.", "Two!", "cut", " \n", "", None]  # made up, some damaged on purpose
    rows = [(c, r.choice([None, 0, 1, 2, 5]), r.choice(["system", "user", "assistant", None]), r.choice(texts), "x")
            for c in range(60) for _ in range(r.randint(1, 3))]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string")
    got = {x.conv_id: x for x in conversation_repair.repair_reports(df).collect()}
    for c in range(60):
        mine = sorted([x[1:4] for x in rows if x[0] == c], key=lambda x: [(v is not None, v) for v in x])
        faults = [conversation_repair.fault_of(x[2], x[1:] in [y[1:] for y in mine[:i]]) for i, x in enumerate(mine)]
        cost, letters, lines = min(sound_conversations([(x[1], x[2], f) for x, f in zip(mine, faults)]))
        assert (got[c].cost, got[c].audit) == (cost, letters)
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
    assert conversation_repair.repair(df.limit(0)).count() == 0


def test_long_conversations_are_settled_as_they_are_read():
    # Either row of each pair may go, so two histories stay equally cheap.
    def turns():
        for i in range(20_000):
            yield i, "user" if i % 4 < 2 else "assistant", f"turn {i}.", False
            most.append(i)

    most, behind = [], 0
    for edit in conversation_repair.cheapest_edits(turns()):
        if edit[1] is not None and len(most) < 20_000:
            behind = max(behind, most[-1] - edit[1])
    assert behind < 20


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            stretch = words[start:start + length]
            if length >= max(6, 4 * q) and end > start and not any(
                    stretch[d:] == stretch[:-d] for d in range(1, q)):
                found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_runs_equal_trying_every_period(spark):
    r = random.Random(2)
    texts = [None, "", "  \n", "a", "a " * 5, "a " * 6, "no no  no\tno\nno no", "x y " * 4000]
    for _ in range(300):
        words = []
        for _ in range(r.randint(1, 6)):
            passage = [r.choice("abcdefgh"[:r.randint(1, 8)]) for _ in range(r.randint(1, 12))]
            words += (passage * r.randint(1, 7))[:r.randint(1, 60)]
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    for row in periodic_runs.periodic_runs(df).collect():
        words = (texts[row.id] or "").split()
        runs = plain_runs(words)
        assert [tuple(x) for x in row.runs] == runs
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.text == (None if texts[row.id] is None else " ".join(w for i, w in enumerate(words) if i not in gone))
    first = periodic_runs.run_digests(df.where("doc_id = 6")).first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 0, 6, 1, 6000)
    assert periodic_runs.run_digests(df.limit(0)).count() == 0


def test_many_different_words_keep_runs_exact():
    words = np.arange(3_000_000)
    words[100:120] = words[100:104].tolist() * 5
    assert periodic_runs.find_runs(np.unique(words, return_inverse=True)[1]) == [(100, 20, 4)]


@pytest.fixture(scope="module")
def pages(spark):
    r = random.Random(1)
    page = lambda: "<html>" + " ".join(r.choice(["<p>", "text", "é", "\r\n\r\n", "WARC/1.1"]) for _ in range(r.randint(1, 900)))
    html = [page() for _ in range(120)] + [None, "", "", "x" * 3_000_000]
    html += html[:40]
    rows = [(i, None if i % 7 == 0 else f"http://a.example/é {i}\r\nEvil: 1", h, "x") for i, h in enumerate(html)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


@pytest.mark.parametrize("dictionary", [None, b""])
def test_pages_come_back_from_archives(spark, pages, tmp_path, dictionary):
    web_archives.write_archives(pages, f"{tmp_path}/a", dictionary)
    records = web_archives.read_archives(spark, f"{tmp_path}/a")
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    back = {r.page: r for r in web_archives.with_revisited(records).withColumn(
        "page", web_archives.page_number("record_id")).collect()}
    assert {i: bytes(r.payload) for i, r in back.items()} == html
    last = {h: i for i, h in sorted(html.items())}
    for i, r in back.items():
        assert r.payload_bytes == len(html[i])
        assert (r.record_type, r.refers_to) == (
            ("response", None) if last[html[i]] == i else ("revisit", f"urn:page:{last[html[i]]}"))
        assert r.uri == (None if i % 7 == 0 else f"http://a.example/é%20{i}%0D%0AEvil:%201")


def test_faulty_records_are_told(spark, tmp_path):
    import zstandard
    good = web_archives.record("1", None, 2, hashlib.sha1(b"ok").digest(), b"ok", None, "2024-01-01T00:00:00Z")
    pack = zstandard.ZstdCompressor(write_checksum=True).compress
    broken = bytearray(pack(good))
    broken[-1] ^= 1
    cases = [good, good.replace(b"Content-Length: ", b"Content-Length: 1", 1), good.replace(b"ok\r\n", b"no\r\n"),
             good.replace(b"WARC-Date", b"WARC-Day"), b"text", good]
    folder = tmp_path / "faulty"
    folder.mkdir()
    (folder / "one.warc.zst").write_bytes(b"".join(map(pack, cases)) + broken + pack(good) + pack(good)[:-9])
    (folder / "none.warc.zst").write_bytes(b"")
    found = web_archives.read_archives(spark, str(folder), strict=False).orderBy("frame_at").collect()
    assert [r.problem is None for r in found] == [True, False, False, False, False, True, False, True, False]
    with pytest.raises(Exception, match="Content-Length says"):
        web_archives.read_archives(spark, str(folder)).collect()


def test_no_pages_give_no_records(spark, pages, tmp_path):
    web_archives.write_archives(pages.where(F.lit(False)), f"{tmp_path}/none")
    assert web_archives.read_archives(spark, f"{tmp_path}/none").count() == 0
