"""Spelling variants, compared with looking at every pair of words."""

import random

from catalogkit.llm.spelling import count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, times):
    rows = {}
    for w, n in counts.items():
        near = [o for o in counts if one_edit(w, o)]
        best = min(near, key=lambda o: (-counts[o], o), default=None)
        form = best if best and counts[best] >= times * n else None
        rows[w] = [form, n, len(near), form and counts[form]]
    for w in rows:
        root = w
        while rows[root][0]:
            root = rows[root][0]
        rows[w].append(root)
    return rows


def test_agrees_with_all_pairs(spark):
    rng = random.Random(6)
    counts = {"".join(rng.choices("abcé", k=rng.randint(1, 5))): 3 ** rng.randint(0, 8) for _ in range(400)}
    counts |= {"aaaaaa": 1, "aaaaaaa": 5, "aaaaaaaa": 25, "aaaaaaaaa": 125, "solitary": 7, "ÿÿ": 9}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    found = {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in spelling_variants(words, 3).collect()}
    assert found == brute_force(counts, 3)


def test_words_of_texts(spark):
    rows = [(None,), ("",), ("Grüße GRÜSSE grüsse, grüsse's x1y MüllerœMüller",), ("MÜller " * 3,), ("müller",)]
    found = {r.word: r.n for r in count_words(spark.createDataFrame(rows, "text string"), min_letters=5, min_count=1).collect()}
    # Only A-Z changes case, and other letters than these end a word.
    assert found == {"grüße": 1, "grÜsse": 1, "grüsse": 2, "müller": 3, "mÜller": 3}
    assert count_words(spark.createDataFrame(rows, "text string"), min_letters=5, min_count=3).count() == 2


def test_odd_words(spark):
    rows = [(None, 5), ("", 5), ("word", None), ("word", 2), ("word", 8), ("ward", 1), ("none", 0), ("w\0rd", 4)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert sorted(map(tuple, found)) == [("ward", "word", "word", 1, 1, 10), ("word", None, "word", 10, 1, None)]
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
