import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_a_text_with_many_copies_comes_out_once(spark, tmp_path):
    copied = "The river rises behind the old mill.\nIts garden wall was built from grey stone.\nNobody has counted the steps."
    texts = {i: copied for i in range(3, 15)} | {1: "A signal crossed the winter sky and was gone.", 2: "Its garden wall was built from grey stone.\nBread is baked before the sun is up."}
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], columns),
        "labels": spark.createDataFrame([(1, 0, 0)], "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, "Which of these seven planets has no moon that anyone has seen so far?")], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    ids = defaultdict(list)
    for row in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: r.piece):
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = [tokenizer.decode(own[:-1]) for own in ids.values()]
    assert sorted(t for t in found if t) == sorted({*texts.values()})
