import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from terrasum.llm import ranked_search
from terrasum.llm.ranked_search import ranked_documents


def _plain(texts: dict, items: dict, k: int) -> dict:
    """All documents scored one by one."""
    split = lambda t: [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counts = {i: Counter(split(t)) for i, t in texts.items()}
    n_docs, n_words = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    out = {}
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(split(text)) if c[w])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def _found(df) -> dict:
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in df.collect()}


def test_ranks_equal_scoring_every_document(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_PLACES", 2)
    rng = np.random.default_rng(3)
    vocabulary = sorted({w for t in texts.values() for w in (t or "").split()[:40]})
    items = {i: " ".join(rng.choice(vocabulary, rng.integers(1, 15))) for i in range(12)} | {20: None, 21: "", 22: "nowhere-found", 23: "ONE one é", 24: " ".join(vocabulary)}
    asked = spark.createDataFrame([*items.items(), (0, items[0]), (None, "one")], "item_id bigint, text string").withColumn("score", F.lit(1))
    expected = _plain(texts, items, 5)
    assert _found(ranked_documents(documents, asked, k=5)) == expected
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", 600)  # many shards, whose best documents meet
    monkeypatch.setattr(ranked_search, "PASS_WORDS", 50)
    assert _found(ranked_documents(documents, asked, k=5)) == expected


def test_equal_scores_are_ranked_by_id_and_repeated_rows_stay(spark):
    texts = [(i, "same words here") for i in (9, 3, 7, 5, 1, 3)] + [(20, "other text"), (21, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = ranked_documents(docs, spark.createDataFrame([(1, "words")], "item_id bigint, text string"), k=4)
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [1, 3, 3, 5]


def test_empty_tables_find_nothing(spark, none, documents):
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert ranked_documents(none, items).count() == ranked_documents(documents, items.limit(0)).count() == 0
