import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from terrasum.llm import repeated_lines
from terrasum.llm.near_duplicates import REGISTERS, _registers, estimate_similarity, near_duplicates
from terrasum.llm.repeated_passages import RUN_ROWS, _surroundings, drop_repeated_passages
from terrasum.llm.suffix_runs import merge_runs, read_run, write_run


@pytest.mark.parametrize("length", [2, 5])
def test_groups_equal_those_of_all_pairs(documents, texts, length):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + length]) for k in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain of links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(documents, shingle_words=length).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_rows_and_missing_ids_share_a_group(spark):
    rows = [(2, "a b c"), (2, "a b c"), (None, "a b c"), (None, "d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 2, False), (2, 2, True), (2, 2, True)]


def test_estimate_is_near_the_true_similarity():
    rng = np.random.default_rng(3)
    all_of = rng.integers(1, 1 << 63, 3000, dtype=np.uint64)
    a, b = all_of[:2400], all_of[600:]
    sketches = _registers(np.concatenate([a, b]), np.array([0, len(a)]))
    found = estimate_similarity(sketches[:1], sketches[1:], np.array([2400.0]), np.array([2400.0]))[0]
    assert abs(found - 1800 / 3000) < 4 * (0.24 / REGISTERS) ** 0.5


def test_repeated_lines_go_everywhere(documents, texts):
    keys = {i: [x.strip(" \t\n\x0b\f\r").lower() for x in (t or "").split("\n")] for i, t in texts.items()}
    docs_of = Counter(k for own in keys.values() for k in set(own) if k)
    for row in repeated_lines.drop_repeated_lines(documents).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x, k in zip(lines, keys[row.doc_id]) if docs_of[k] < 10]
        assert (row.text, row.n_lines, row.n_dropped, row.id) == ("\n".join(kept), len(lines), len(lines) - len(kept), row.doc_id)


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(i, "same\nsame\nown" + str(i)) for i in range(3)], "doc_id int, text string")
    found = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs, min_docs=2, keep_first=True).collect()}
    assert found == {0: "same\nown0", 1: "own1", 2: "own2"}


def test_copies_of_one_text_can_count_once(spark):
    docs = spark.createDataFrame([(i, "line\nother", i) for i in range(5)] + [(9, "line\nown", 9)], "doc_id int, text string, n_lines int")
    for least, dropped in ((2, 1), (3, 0)):
        found = repeated_lines.drop_repeated_lines(docs, min_docs=least, distinct_texts=True).collect()
        assert {(r.n_lines, r.n_dropped) for r in found} == {(2, dropped)} and len(found) == 6


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_passages_equal_a_count_of_all_strings(documents, texts, length):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k : k + length] for t in raw.values() for k in range(len(t) - length + 1))
    for row in drop_repeated_passages(documents, length=length).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(b for b, x in zip(text, gone) if not x)
        assert (hashlib.sha256(row.kept).digest(), row.n_removed, row.n_spans) == (hashlib.sha256(kept).digest(), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))


def test_runs_merge_in_order_with_their_common_prefixes():
    rng = np.random.default_rng(1)
    runs = [sorted(bytes(rng.integers(97, 99, rng.integers(0, 12)).astype(np.uint8)) for _ in range(n)) for n in (30, 0, 7, 19, 1)]
    assert [s for s, _ in read_run(write_run(runs[0]))] == runs[0]
    merged = list(merge_runs([write_run(r) for r in runs]))
    assert [s for s, _ in merged] == sorted(s for r in runs for s in r)
    for (a, _), (b, shared) in zip(merged, merged[1:]):
        assert a[:shared] == b[:shared] and (a[shared : shared + 1] != b[shared : shared + 1] or a == b)


def test_empty_tables_give_empty_results(none):
    assert near_duplicates(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert drop_repeated_passages(none).count() == 0


def test_surroundings_are_cut_and_sorted_in_one_python_step(spark):
    docs = spark.createDataFrame([(k, "".join(chr(97 + k * i * i % 23) for i in range(600))) for k in (1, 1, 2)], "doc_id long, text string")
    plan = drop_repeated_passages(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # one for the runs and one for the result


def test_wanted_surroundings_come_in_bounded_lists():
    wanted = [{"first": k, "before": 0, "more": 0, "core": k, "key": k, "times": 2} for k in range(50)]
    n = 3 * RUN_ROWS // 50
    batch = pa.RecordBatch.from_pydict({"id": range(n), "print": range(n), "text": ["x" * 120] * n, "wanted": [wanted] * n})
    sizes = [len(rows) for rows in _surroundings(iter([batch]), 64)]
    assert sum(sizes) == 50 * n
    assert max(sizes) < RUN_ROWS + 50
