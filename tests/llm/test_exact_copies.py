"""Exact duplicates against a plain grouping, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from catalogkit.llm.exact_dedup import exact_duplicates


@pytest.mark.parametrize("most_mark_bits", [28, 6])  # with 6 bits nearly all groups share one
def test_same_groups_as_a_plain_grouping(spark, most_mark_bits):
    rng = random.Random(3)
    # Long equal beginnings leave some texts to the full hash; only A-Z are lower-cased.
    texts = ["x" * rng.choice([0, 199, 200, 201]) + "".join(rng.choices("aAbéÉ", k=rng.randint(0, 4))) for _ in range(1500)]
    texts[7] = None
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join(c.lower() if c.isascii() else c for c in t or "")].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates(docs, every_digest=True, most_mark_bits=most_mark_bits).collect()}
    assert got == want
    found = exact_duplicates(docs, most_mark_bits=most_mark_bits).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in found} == {i: w[:3] for i, w in want.items()}


def test_few_different_texts_are_hashed_whole(spark):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    assert exact_duplicates(docs).where("text_sha256 is not null").count() == 0
    copies = docs.union(docs.where("doc_id < 100").withColumn("doc_id", F.col("doc_id") + 50_000))
    hashed = exact_duplicates(copies).where("text_sha256 is not null").count()
    assert 200 <= hashed < 1000
