"""Corpus operators against slow, plain versions of what they compute."""

from __future__ import annotations

import itertools
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogkit.llm import byte_pairs, cover_tree, quality, token_files, tool_calls, toxicity
from catalogkit.llm.fragments import tokenizer_text

MESSAGES = ("conv_id string, turn long, role string, text string, "
            "tool_calls array<struct<id:string,name:string,arguments:string,needs:string>>, tool_call_id string")
TOOLS = "tool string, parameter string, type string, required boolean"


def test_token_counts_of_random_files(spark, tmp_path):
    draw = random.Random(4)
    paths, expected = [], []
    for f in range(6):
        # Token 0 ends a document; some files end within one.
        tokens = draw.choices(range(5), [1, 2, 2, 2, 30] if f % 2 else [5, 1, 1, 1, 1], k=draw.randint(0, 300))
        path = f"file://{tmp_path}/{f}.bin"
        (tmp_path / f"{f}.bin").write_bytes(np.array(tokens, "<u2").tobytes())
        paths.append((path, 2 * len(tokens)))
        start = 0
        ends = [i for i, t in enumerate(tokens) if t == 0]
        for n, end in enumerate(ends):
            expected.append((path, n, start, end - start, True))
            start = end + 1
        if start < len(tokens):
            expected.append((path, len(ends), start, len(tokens) - start, False))
    files = spark.createDataFrame(paths, "path string, bytes long")
    for block in (1, 7, 64, 1000):
        found = token_files.document_token_counts(files, 0, block_tokens=block).collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_descent_finds_the_least_hinge_loss():
    # Made-up rows; the plain solver takes small steps along the whole dual gradient.
    draw = np.random.default_rng(6)
    labels = draw.integers(0, 2, 40)
    rows = [np.unique(np.append(draw.integers(0, 25, 8), 25 + label * (i % 3 > 0))) for i, label in enumerate(labels)]
    ratio = draw.normal(size=27)
    cost = 0.7
    weight = quality.dual_coordinate_descent(rows, labels, ratio, cost, epochs=3000)
    sign = np.where(labels == 1, 1.0, -1.0)
    x = np.zeros((40, 27))
    for i, held in enumerate(rows):
        x[i, held] = ratio[held] / np.linalg.norm(ratio[held])
    signed = x * sign[:, None]
    alpha = np.zeros(40)
    step = 1 / np.linalg.norm(signed @ signed.T, 2)
    for _ in range(60_000):
        alpha = np.clip(alpha + step * (1 - signed @ (signed.T @ alpha)), 0, cost)
    assert weight[:27] == pytest.approx(signed.T @ alpha, abs=1e-3)


def test_restored_words_are_the_likeliest_of_all_readings():
    draw = np.random.default_rng(8)
    chances = draw.random((toxicity.SYMBOLS,) * 3) ** 4 + 1e-6
    model = np.log(chances / chances.sum(2, keepdims=True)).tolist()

    def chance(letters: list[str]) -> float:
        a, b, total = 0, 0, 0.0
        for s in [*map(toxicity.symbol, letters), 0]:
            a, b, total = b, s, total + model[a][b][s]
        return total

    for _ in range(300):
        disguised = "".join(draw.choice(list("abtoo1!$3.- "), draw.integers(1, 7)))
        offered = [toxicity.readings(c, p) for c, p in zip(disguised, "\0" + disguised)]
        best: dict[str, float] = {}
        for reading in itertools.product(*offered):
            text = "".join(letter for letter, _ in reading)
            total = sum(c for _, c in reading) + chance([letter for letter, _ in reading if letter])
            best[text] = max(total, best.get(text, total))
        assert best[toxicity.restore(disguised, model)] == pytest.approx(max(best.values()))


def test_tool_calls_of_random_conversations(spark):
    # Invented conversations: turns are shuffled, and a call may need any call made before it.
    draw = random.Random(9)
    rows, needs = [], {}
    for conv in ["", None, *map(str, range(25))]:
        n = draw.randint(1, 12)
        turns = draw.sample(range(100), 2 * n)
        for i in range(n):
            needs[conv, f"c{i}"] = f"c{draw.randrange(i)}" if i and draw.random() < 0.7 else None
            rows.append((conv, turns[i], "assistant", None, [(f"c{i}", "add", "{}", needs[conv, f"c{i}"])], None))
            rows.append((conv, turns[n + i], "tool", str(i), None, f"c{i}"))
    draw.shuffle(rows)
    lines = tool_calls.link_tool_calls(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame([("add", "x", "integer", False)], TOOLS)).collect()
    place = {(r.conv_id, r.role, json.loads(r.line)["id"]): r.position for r in lines if r.role in ("call", "result")}
    assert len(place) == len(rows) and not any(r.problems for r in lines)
    for (conv, call), needed in needs.items():
        assert place[conv, "call", call] < place[conv, "result", call]
        assert needed is None or place[conv, "result", needed] < place[conv, "call", call]
    for conv in {r.conv_id for r in lines}:
        positions = sorted(r.position for r in lines if r.conv_id == conv)
        assert positions == list(range(1, len(positions) + 1))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    sample = spark.createDataFrame([], "body string, label int, part int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<long>")
    assert byte_pairs.encode_texts(docs, tokenizer_text("byte_bpe_50k.json")).count() == 0
    assert token_files.document_token_counts(spark.createDataFrame([], "path string, bytes long"), 0).count() == 0
    assert quality.score_quality(docs, quality.fit(sample)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, sample)).count() == 0
    assert cover_tree.nearest_by_product(vectors, F.col("vec_id") % 20 == 0).count() == 0
    assert tool_calls.link_tool_calls(spark.createDataFrame([], MESSAGES), spark.createDataFrame([], TOOLS)).count() == 0
