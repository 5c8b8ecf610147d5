import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrasum.llm import language_model, toxicity
from terrasum.llm.language_model import LowOrders, adapted_scores, score_documents
from terrasum.llm.packing import best_fit, pack_documents


def test_base_scores_equal_plain_counts(documents, texts):
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for row in score_documents(documents, F.col("doc_id") % 3 != 0).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isfinite(row.score) and row.score < 0


def test_the_model_prefers_words_like_those_it_learned(spark):
    docs = [(i, "river garden stone winter " * 20) for i in range(20)] + [(100, "river stone gardens"), (101, "xqzk vvjq wwpyhhz")]
    found = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(docs, "doc_id int, text string"), F.col("doc_id") < 100).collect()}
    assert found[100] > found[101] + 5


def test_the_model_learns_which_words_follow_each_other(spark, monkeypatch):
    words = "river garden stone winter signal bright quiet stolen bridge".split()
    texts = {i: " ".join(words) for i in range(40)} | {100: " ".join(words), 101: " ".join(words[::-1])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    score = lambda: {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") < 100).collect()}
    found = score()
    assert found[100] > found[101] + 3
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 300)  # several blocks share their counts
    assert all(math.isclose(found[i], x, rel_tol=1e-6) for i, x in score().items())


def test_low_orders_share_out_all_of_the_chance():
    rng = np.random.default_rng(2)
    codes = np.unique(rng.integers(0, 40, 3000) << 8 | rng.integers(0, 256, 3000))
    low = LowOrders((codes, rng.integers(1, 9, len(codes))), (codes, rng.integers(1, 9, len(codes))))
    byte, excluded = np.arange(256), rng.random((1, 256)) < 0.2
    for wide, narrow in ((3, 3), (3, 99), (99, 300)):
        wide, narrow = np.full(256, wide), np.full(256, narrow)
        assert math.isclose(low.chances(wide, narrow, byte).sum(), 1)
        assert math.isclose(low.after_escape(wide, narrow, byte, np.zeros(256, int), excluded)[~excluded[0]].sum(), 1)


def test_documents_share_out_all_of_the_chance_as_they_adapt():
    before, chance = [0, 1, 0, 2, 0, 1, 0], np.array([0.4, 0.2, 0.2, 0.2])
    tokens = np.array([[*before, x] for x in range(4)], np.uint64).ravel()
    found = adapted_scores(np.log10(chance)[tokens.astype(int)], tokens, np.arange(0, 33, 8)).reshape(4, 8)
    assert math.isclose((10 ** found[:, -1]).sum(), 1) and np.allclose(found[:, 0], np.log10(0.4))
    assert found[1, -1] > found[2, -1] > found[3, -1]


def test_documents_are_easier_than_by_word_shares_alone(spark, data_dir):
    # spelling out new words pays from some millions of training words on
    found = language_model.document_code_lengths(spark, f"{data_dir}/sf0.1")
    row = found.where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert row.score > row.base


def test_sequences_hold_every_token_once(documents, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents, capacity=256).collect():
        assert row.length <= 256 and len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in texts.items():
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.length for r in own[1:]] == [256] * (len(own) - 1)
    total = 0
    for rows in sequences.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
        total += end
    assert len(sequences) <= math.ceil(total / 256) * 1.03 + 1


def test_every_capacity_holds():
    lengths = np.random.default_rng(4).integers(1, 101, 500)
    sequence, _ = best_fit(lengths, 100, 4, 100.0**2)
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 100**2


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(6)
    emission, transition = rng.normal(size=(toxicity.STRENGTHS + 1, 2)), rng.normal(size=(2, 2))
    observed = np.array([0, 0, 3, 0, 1, 1, 0])
    weights = {}
    for code in range(1 << len(observed)):
        tags = [code >> k & 1 for k in range(len(observed))]
        weights[code] = math.exp(sum(transition[a, b] for a, b in zip([0, *tags], tags)) + sum(emission[o, t] for o, t in zip(observed, tags)))
    places, chance = toxicity.marginals(observed, emission, transition)
    expected = [sum(w for c, w in weights.items() if c >> int(k) & 1) / sum(weights.values()) for k in places]
    assert np.allclose(chance, expected)


def test_toxic_documents_are_found_on_held_out_labels(spark, data_dir):
    found = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("toxic is not null")
    rows = found.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in rows}
    assert share[1] > 0.85 and share[0] < 0.02


def test_spans_are_the_offending_words(spark):
    docs = [(i, f"a quiet river {'vile ' * (i % 2)}stone nr{i}") for i in range(400)] + [(999, "é vile stone"), (1000, None)]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    model = toxicity.fit(docs, docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    found = {r.doc_id: r for r in toxicity.toxic_spans(docs, model).where("doc_id > 900").collect()}
    assert [tuple(s) for s in found[999].spans] == [(2, 6)] and found[999].score > 0.5
    assert found[1000].spans == [] and found[1000].score < 0.3


def test_late_words_of_long_documents_shape_the_field(spark):
    def stay(tail):
        """Weight of two toxic words in a row, learned from texts that end so."""
        clean = "a quiet river ran past the old stone "
        docs = [(i, (f"vile {clean}" * 70 + tail) if i % 2 else clean) for i in range(200)]
        docs = spark.createDataFrame(docs, "doc_id int, text string")
        return toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))).transition[1, 1]

    assert stay("vile " * 200) > stay("") + 0.1


def test_empty_tables_give_empty_results(none):
    assert score_documents(none, F.lit(True)).count() == 0
    assert pack_documents(none).count() == 0
    model = toxicity.fit(none, none.selectExpr("doc_id", "1 as toxic"))
    assert toxicity.toxic_spans(none, model).count() == 0
