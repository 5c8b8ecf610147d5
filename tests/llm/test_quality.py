import numpy as np
from pyspark.sql import functions as F

from terrasum.llm import quality


def _auc(score: np.ndarray, good: np.ndarray) -> float:
    return float((score[good][:, None] > score[~good][None]).mean() + 0.5 * (score[good][:, None] == score[~good][None]).mean())


def test_held_out_texts_are_told_apart(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = quality.document_quality(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").where("held_out").toPandas()
    good = rows["quality"].to_numpy() == 1
    assert _auc(rows["score"].to_numpy(), good) > 0.97
    assert ((rows["predicted"] == 1) == good).mean() > 0.95


def test_tables_learn_single_figures_and_pairs():
    rng = np.random.default_rng(6)
    figures = rng.random((4000, 3))
    both = (figures[:, 0] > 0.5) ^ (figures[:, 1] > 0.5)  # no figure alone says anything
    model = quality.fit_tables(figures, both.astype(float))
    fresh = rng.random((2000, 3))
    assert model.pairs[0] == (0, 1)
    assert _auc(quality.scores(fresh, model), (fresh[:, 0] > 0.5) ^ (fresh[:, 1] > 0.5)) > 0.98
    alone = quality.fit_tables(figures, (figures[:, 2] > 0.3).astype(float))
    assert _auc(quality.scores(fresh, alone), fresh[:, 2] > 0.3) > 0.99


def test_odd_texts_and_labels(spark, documents, none):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 7), (999, 1), (1, 1)], "doc_id bigint, quality int")
    model = quality.fit(documents, labels)
    twice = documents.union(documents).withColumn("score", F.lit("x"))
    found = {}
    for row in quality.quality_scores(twice, model).collect():
        found.setdefault(row.doc_id, []).append(row.score)
    assert all(len(s) == 2 and s[0] == s[1] and 0 <= s[0] <= 1 for s in found.values())
    assert found[70] == found[71] and len(found) == documents.count()
    assert quality.quality_scores(none, quality.fit(none, labels)).count() == 0


def test_figures_of_a_text():
    import pyarrow as pa

    figures = dict(zip(quality.FIGURES, quality.measure(pa.array(["One one TWO é.\n\nOne one TWO é.", None]))[0], strict=True))
    assert figures["distinct words"] == 3 / 8 and figures["repeated neighbours"] == 2 / 8 and figures["repeated lines"] == 0.5
    assert figures["capitals"] == 8 / 22 and figures["marks"] == 2 / 22 and figures["word length"] == 22 / 8
