"""Each classifier learns from the other what no labelled document shows. Texts, sources and
labels are made up here."""

import random

from ledgerline.llm import co_training


def test_both_views_teach_each_other(spark):
    r = random.Random(2)
    some = lambda *extra: " ".join([f"w{r.randrange(300)}" for _ in range(30)] + list(extra))
    rows, labels = [], []
    for i in range(600):  # labelled: either side tells good documents from bad ones
        bad = i % 2
        rows.append((i, some("junk") if bad else some("fine"), "en", "bad.example" if bad else "good.example"))
        labels.append((i, 1 - bad, 0))
    for i in range(600, 1600):
        bad = i % 2
        if i % 4 < 2:  # only the source tells; the text has a word of its own
            rows.append((i, some("scam") if bad else some("calm"), "en", "bad.example" if bad else "good.example"))
        else:  # only the text tells; the source is new
            rows.append((i, some("junk") if bad else some("fine"), "en", "worse.example" if bad else "better.example"))
    # Nothing but what one side had to learn from the other.
    rows += [(2000, some("scam"), "en", "x"), (2001, some("calm"), "en", "x"),
             (2002, some(), "en", "worse.example"), (2003, some(), "en", "better.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    scored = co_training.with_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
                                      metadata=("lang", "source"))
    got = {x.doc_id: x.chance_good for x in scored.where("doc_id >= 2000").collect()}
    assert got[2000] < got[2001] - 0.2, got
    assert got[2002] < got[2003] - 0.2, got
