"""Vector codes, compared with k-means that looks at every pair of part and entry."""

import math
import random

import numpy as np

from catalogkit.llm.vector_codes import ENTRIES, compress_vectors, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row int"


def plain_codes(rows, rounds=4):
    """Codes, errors and codebooks by brute force over (vec_id, vector)."""
    ids = sorted(i for i, _ in rows)
    scaled = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows}
    width = len(scaled[ids[0]]) // 4
    codes, errors, books = {i: "" for i in ids}, dict.fromkeys(ids, 0), []
    for p in range(4):
        part = {i: scaled[i][p * width:(p + 1) * width] for i in ids}
        book = [list(part[i]) for i in ids[:ENTRIES]]

        def nearest(x):
            return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            members = {}
            for x in part.values():
                members.setdefault(nearest(x)[1], []).append(x)
            for k, own in members.items():
                book[k] = [sum(c) // len(own) for c in zip(*own)]
        for i, x in part.items():
            error, k = nearest(x)
            codes[i] += f"{k:02x}"
            errors[i] += error
        books.append(book)
    return codes, errors, books


def check(spark, rows, **options):
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    usable = [(r[0], np.array(r[1], np.float32)) for r in rows]
    codes, errors, expected = plain_codes(usable)
    assert [b.tolist() for b in books] == expected
    result = {r.vec_id: r for r in found.collect()}
    assert {i: r.code for i, r in result.items()} == codes
    assert {i: r.error for i, r in result.items()} == errors
    by_label = {}
    for r in rows:
        by_label[r[2]] = by_label.get(r[2], 0) + errors[r[0]]
    assert all(result[r[0]].label_error == by_label[r[2]] for r in rows)


def test_agrees_with_comparing_all_pairs(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i * 7 - 500, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)], rng.choice([1, 2, None]), "x", 0) for i in range(700)]
    check(spark, rows, block_rows=16)


def test_ties_repeated_vectors_and_large_components(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.randint(-1, 1)) for _ in range(4)], 1, None, None) for i in range(400)]
    check(spark, rows)
    check(spark, [(i, [rng.uniform(-60000, 60000) for _ in range(4)], 1, None, None) for i in range(300)])


def test_rows_that_take_no_part(spark):
    bad = [None, [], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf")] * 4, [1e30] * 4, [1.0] * 8, [1.0] * 3]
    rows = [(i, v, 1, "x", 0) for i, v in enumerate(bad)] + [(10 + i, [0.5, 0.25, 0.0, 1.0], None, "x", 0) for i in range(3)]
    rows += [(None, [0.5, 0.25, 0.0, -1.0], None, "x", 0), (10, [0.5, 0.25, 0.0, 2.0], None, "x", 0)]
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id is None, r.vec_id, r.error) for r in found.collect()) == [
        (False, 10, 0), (False, 10, 0), (False, 11, 0), (False, 12, 0), (True, None, 0)]
    assert len(books[0]) == 5


def test_empty_table(spark):
    found, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and books == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    ordered = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()
