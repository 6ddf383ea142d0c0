"""Vector codes: exact products, and the whole procedure against plain Python integers."""

from __future__ import annotations

import math

import numpy as np

from tickforge.llm.vector_codes import decode_vectors, encode_vectors, exact_product, fit_codebooks, scaled_vectors


def test_products_are_exact():
    random = np.random.default_rng(1)
    left, right = random.integers(-2**27, 2**27, (50, 24)), random.integers(-2**27, 2**27, (24, 9))
    assert np.array_equal(exact_product(left, right), np.array(left.astype(object) @ right.astype(object), np.int64))


def plain_version(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    size = len(next(iter(vectors.values()))) // parts
    cut = {key: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for key, v in vectors.items()}
    books = [[cut[key][p] for key in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for key in cut:
                members[nearest(cut[key][p], books[p])[1]].append(cut[key][p])
            books[p] = [tuple(sum(x) // len(some) for x in zip(*some)) if some else old
                        for some, old in zip(members, books[p])]
    return books, {key: [nearest(cut[key][p], books[p]) for p in range(parts)] for key in cut}


def test_same_as_plain_integers(spark):
    random = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in random.normal(size=8).round(1)], 1) for i in random.permutation(120)]
    rows += [(200 + i, rows[0][1], 2) for i in range(5)]
    odd = [(300, None, 1), (301, [1.0, None] * 4, 1), (302, [math.nan] * 8, 1), (303, [math.inf] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code int").repartition(3)
    vectors = scaled_vectors(table.drop("code"), 64)
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows}
    assert {row.vec_id: list(row.vector) for row in vectors.collect()} == whole
    books = fit_codebooks(vectors, 4, 5, 3)
    expected_books, expected = plain_version(whole, 4, 5, 3)
    assert books.tolist() == [[list(entry) for entry in book] for book in expected_books]
    coded = encode_vectors(vectors, books)
    found = {row.vec_id: (list(row.code), row.error) for row in coded.collect()}
    assert found == {key: ([i for _, i in parts], sum(d for d, _ in parts)) for key, parts in expected.items()}
    for row in decode_vectors(coded, books).collect():
        assert sum((a - b) ** 2 for a, b in zip(row.vector, whole[row.vec_id])) == row.error


def test_few_short_repeated_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [1, 2, 3]), (1, [5]), (1, [5]), (None, [1, 2, 4])], "vec_id long, vector array<long>")
    books = fit_codebooks(table, 2, 16, 1)
    assert books.shape == (2, 2, 2) and encode_vectors(table, books).count() == 4
    empty = fit_codebooks(table.limit(0))
    assert empty.shape[1] == 0 and encode_vectors(table.limit(0), empty).count() == 0
