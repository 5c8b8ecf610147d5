import numpy as np

from terrasum.llm.vector_codes import grow, nearest_entries, vector_codes


def _plain(whole: np.ndarray, n_parts: int, n_entries: int, rounds: int):
    """Every part compared with every entry."""
    parts = whole.reshape(len(whole), n_parts, -1)
    books = parts[:n_entries].transpose(1, 0, 2).copy()
    nearest = lambda p: np.square(parts[:, p, None] - books[p][None]).sum(2)
    for _ in range(rounds):
        codes = [nearest(p).argmin(1) for p in range(n_parts)]
        for p in range(n_parts):
            for e in set(codes[p].tolist()):
                own = parts[codes[p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    away = np.stack([nearest(p) for p in range(n_parts)], 1)
    return away.argmin(2), away.min(2).sum(1), books


def test_the_tree_finds_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(4)
    for spread in (2, 5, 300):
        entries = rng.integers(-spread, spread, (64, 3))  # few places: many ties and equal entries
        points = rng.integers(-spread, spread, (2000, 3))
        away = np.square(points[:, None] - entries[None]).sum(2)
        number, least = nearest_entries(points, entries, grow(entries, np.arange(64)))
        assert (number == away.argmin(1)).all() and (least == away.min(1)).all()


def test_codes_equal_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8)).round(1)
    vectors[30:60] = vectors[:30]
    odd = [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), (900, [1.0] * 3, 1), (901, [], 1)]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>, label int").repartition(4)
    codes, books = vector_codes(df.selectExpr("*", "1 AS x", "2 AS code"), n_parts=4, n_entries=16)
    expected, error, expected_books = _plain(np.floor(vectors * 256).astype(int), 4, 16, 2)
    assert (books == expected_books).all()
    found = {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()}
    assert found == {i: (bytes(expected[i].tolist()).hex(), error[i], i % 3 or None) for i in range(400)}


def test_few_repeated_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>, label int"
    codes, books = vector_codes(spark.createDataFrame([(1, [0.5, 1.0], 0)] * 3, schema), n_parts=2)
    assert [(r.code, r.error) for r in codes.collect()] == [("0000", 0)] * 3 and books.shape == (2, 3, 1)
    assert vector_codes(spark.createDataFrame([], schema))[0].count() == 0
