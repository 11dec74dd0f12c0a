"""Removal of repeated passages, compared with looking at every window."""

import random

from catalogkit.llm.repeated_text import remove_repeated_text


def brute_force(rows, length):
    """Kept bytes by id: rows (id, text) with different ids."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        body = (text or "").encode()
        removed = set()
        for start in range(len(body) - length + 1):
            window = body[start:start + length]
            if window in seen:
                removed.update(range(start, start + length))
            seen.add(window)
        kept[doc_id] = bytes(b for i, b in enumerate(body) if i not in removed)
    return kept


def made_up_texts(seed):
    """Texts of few different letters with shared passages, periods and odd rows."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abä ", k=rng.randint(5, 60))) for _ in range(6)]
    texts = [None, "", "x", "ab" * 90, "a" * 150, "a" * 151, "line\n" * 30, "Line\n" + "line\n" * 31]
    for _ in range(60):
        texts.append("".join(rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("abcdeé", k=rng.randint(1, 40)))
                             for _ in range(rng.randint(1, 8))))
    rng.shuffle(texts)
    return [(i * 3 - 20, t) for i, t in enumerate(texts)]


def test_agrees_with_looking_at_every_window(spark):
    for seed, length in ((1, 12), (2, 31), (3, 1), (4, 100)):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, body string, start int")
        found = {r.doc_id: r for r in remove_repeated_text(docs.repartition(5), length=length).collect()}
        expected = brute_force(rows, length)
        assert {i: bytes(r.kept) for i, r in found.items()} == expected
        for doc_id, text in rows:
            body, spans = (text or "").encode(), found[doc_id].spans
            assert found[doc_id].n_bytes == len(body)
            assert b"".join(body[a:b] for a, b in zip([0, *(s.end for s in spans)], [*(s.start for s in spans), len(body)])) == expected[doc_id]
            assert all(a.end < b.start for a, b in zip(spans, spans[1:]))


def test_long_texts_are_named_in_blocks(spark):
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh", k=300_000))
    rows = [(1, text), (2, "x" + text[100_000:280_000] + "y"), (3, text[:50])]
    found = {r.doc_id: bytes(r.kept) for r in remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: text.encode(), 2: b"xy", 3: text[:50].encode()}


def test_rows_that_share_or_lack_an_id(spark):
    a, b = "0123456789" * 2, "abcdefghij" * 2
    rows = [(1, a), (1, a), (None, a + "!"), (None, b), (2, b), (2, "tail" + b), (None, None)]
    found = remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string"), length=20).collect()
    kept = sorted((r.doc_id is None, r.doc_id or 0, bytes(r.kept)) for r in found)
    ones = [k for k in kept if k[1] == 1]
    assert ones == [(False, 1, a.encode())] * 2
    assert [k[2] for k in kept if k[0]] == [b"", b"", b"!"]
    # Which of the two texts with id 2 keeps the passage is decided by their hashes.
    assert sorted(k[2] for k in kept if k[1] == 2) in ([b"", b"tail" + b.encode()], [b.encode(), b"tail"])


def test_empty_table(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
