import re

import numpy as np

from terrasum.llm.benchmark_leaks import benchmark_leaks
from terrasum.llm.licenses import NOTICES, license_notices
from terrasum.llm.nearest_vectors import top_inner_products
from terrasum.llm.secrets_scan import secret_spans


def test_notices_stand_where_their_words_do(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "MIT license; mit-LICENSE cc BY cc by nc", "GNU General\nPublic License version 3 GPL", "the license of mit", None, "", "--", "ccé by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = {}
    for row in license_notices(docs).collect():
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", texts[row.doc_id] or "") if w]
        words = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in words]
        places = sorted(k for p in NOTICES for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert (row.n_words, row.places) == (len(words), places) and 0 <= row.score <= 1
        assert set(row.notice_labels) <= set(row.labels)
        labels[row.doc_id] = row.labels
    assert labels == {0: ["apache", "apache-2.0"], 1: ["cc-by", "cc-by-nc", "mit"], 2: ["gpl", "gpl-3.0"], 3: [], 4: [], 5: [], 6: [], 7: []}


def test_secrets_equal_plain_regex_matches(spark):
    # made up for the test, none of these was ever valid
    parts = ["token", "Password", "api_key", "=", ":", " ", '"', "abc", "0123456789abcdef" * 2, "AKIA", "ABCDEFGH1234", "é", "\n", "x"]
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(3000)] + [None]
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", assign, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    for row in secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        expected = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(rules) for m in re.finditer(p, texts[row.doc_id] or "", re.A) if len(m[g]) >= least]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in ("assign", "access", "hex")] == [(rules[k][0], a, b) for a, k, b in sorted(expected)]


def test_best_matches_equal_a_full_product(spark):
    vectors = np.random.default_rng(9).normal(size=(700, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = np.floor(vectors * 64)
    found = {}
    for r in top_inner_products(df, df.where("vec_id % 100 = 0"), k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert sorted(found) == list(range(0, 700, 100))
    for q, ranks in found.items():
        order = sorted(((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q))[:5]
        assert [ranks[k] for k in range(1, 6)] == [(-s, i) for s, i in order]


def test_leaks_are_found_and_clean_documents_left(spark):
    rng = np.random.default_rng(10)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 400, n)]
    items = [(i, " ".join(words(int(n)))) for i, n in enumerate(rng.integers(12, 60, 40))] + [(90, "w1 w2"), (91, None)]
    near = items[3][1].split()
    near[-1] = "changed"
    docs = [(0, " ".join(words(300) + items[0][1].upper().split() + words(50))), (1, items[1][1]), (2, " ".join(words(9) + near + words(9))), (3, " ".join(words(3000))), (4, None), (5, "w1 w2")]
    found = benchmark_leaks(spark.createDataFrame([*docs, docs[0]], "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(0, 0, 300), (1, 1, 0), (2, 3, 9)]


def test_empty_tables_give_empty_results(spark, none):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id int, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert license_notices(none).count() == secret_spans(none).count() == benchmark_leaks(none, items).count() == top_inner_products(vectors, vectors).count() == 0
