"""Secrets against Python's own matching, and how well random strings are told from names. All
credentials here are made up."""

import random
import re
import string

from ledgerline.llm import secret_scan

NAMES = ["getCustomerAddressLine2ById", "images/products/item-1234-large", "TheQuickBrownFox4JumpsOverTheLazyDog",
         "org/apache/commons/lang3/StringUtils", "550e8400-e29b-41d4-a716-446655440000", "MAX_BUFFER_SIZE_IN_BYTES_32"]


def known(text):
    out = [("assign", m) for m in re.finditer(secret_scan.ASSIGNMENT, text) if len(m[2]) >= 6]
    out += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, *m.span(), m[0]) for kind, m in out]


def test_known_formats_equal_plain_matching(spark):
    r = random.Random(5)
    parts = ["password = ", "Token:", "api_key='", "hunter2", "é𝄞 ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef" * 2, " ", "\n", "x", "secret=abc"]
    texts = [None, "", *["".join(r.choice(parts) for _ in range(40)) for _ in range(60)]]
    texts.append("".join(f"é token={i:06d} " for i in range(20_000)))  # one long text with many finds
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: [tuple(s) for s in x.known] for x in secret_scan.secrets(df).collect()}
    assert got == {i: known(t or "") for i, t in enumerate(texts)}


def test_random_strings_are_told_from_names(spark):
    r = random.Random(3)
    letters = string.ascii_letters + string.digits + "+/"
    made = {"".join(r.choice(letters) for _ in range(20)) for _ in range(200)}
    testable = {s for s in made if re.search("[0-9]", s)}
    df = spark.createDataFrame([(i, f"see {s} there") for i, s in enumerate([*sorted(made), *NAMES])], "doc_id long, text string")
    found = {s.found for x in secret_scan.secrets(df).collect() for s in x.random}
    assert found <= made
    assert len(found) >= 0.95 * len(testable)
    strings = spark.createDataFrame([(s,) for s in [*made, *NAMES]], "found string")
    assert len({x.found for x in secret_scan.random_strings(strings).collect()} & made) >= 190
    # Names alone give nothing to report.
    assert secret_scan.random_strings(strings.where(~strings.found.isin(list(made)))).count() == 0
