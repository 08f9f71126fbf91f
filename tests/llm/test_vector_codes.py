"""Product codes of vectors against a plain version that compares every part with every entry."""

import numpy as np

from tidemark.llm.vector_codes import encode_vectors, nearest, reassign


def plain_codes(vectors, parts, entries, rounds, scale=1024):
    """Codes and errors of a list of vectors in id order, and the codebooks, in Python integers."""
    whole = np.floor(np.array(vectors, dtype=np.float64) * scale).astype(np.int64)
    codes, errors, books = [], [], []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(axis=2)
            code = squares.argmin(axis=1)
            if step < rounds:
                for i in set(code.tolist()):
                    members = part[code == i]
                    book[i] = [int(total) // len(members) for total in members.sum(axis=0)]
        codes.append(code)
        errors.append(squares.min(axis=1))
        books.append(book)
    return np.stack(codes, axis=1), np.stack(errors, axis=1), np.stack(books)


def test_codes_match_full_comparison(spark):
    rng = np.random.default_rng(3)
    # Coarse values make many ties; every vector occurs twice.
    good = (rng.integers(-4, 5, (150, 8)) / 4).repeat(2, axis=0).tolist()
    odd = [None, [], [1.0] * 7, [1.0] * 4, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [0.0] * 7]
    rows = [(i, x, i % 3, "old") for i, x in enumerate(good)] + [(1000 + i, x, None, None) for i, x in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, entries string").repartition(5)
    found = encode_vectors(vectors, entries=20)
    codes, errors, books = plain_codes(good, 4, 20, 4)
    got = sorted(found.rows.collect(), key=lambda row: row.vec_id)
    assert [row.vec_id for row in got] == list(range(len(good))) and [row.label for row in got] == [i % 3 for i in range(len(good))]
    assert np.array_equal([row.entries for row in got], codes) and np.array_equal([row.distances for row in got], errors)
    assert np.array_equal(found.codebooks, books)


def test_moved_entries_alone_give_the_full_result():
    rng = np.random.default_rng(5)
    x, book = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (30, 3))
    before = nearest(x, book)
    moved = np.zeros(30, dtype=bool)
    moved[[0, 7, 29]] = True
    book[moved] = rng.integers(-3, 4, (3, 3))
    for found, wanted in zip(reassign(x, book, moved, *before), nearest(x, book), strict=True):
        assert np.array_equal(found, wanted)


def test_large_components_and_tables_without_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    large = encode_vectors(spark.createDataFrame([(1, [1e300] * 4), (2, [-3e5] * 4), (None, [0.0] * 4)], schema), rounds=1)
    assert sorted(row.distances for row in large.rows.collect()) == [[0] * 4] * 3
    for rows in ([], [(1, None)]):
        found = encode_vectors(spark.createDataFrame(rows, schema))
        assert found.rows.columns == ["vec_id", "entries", "distances"] and found.rows.count() == 0 and found.codebooks.size == 0
