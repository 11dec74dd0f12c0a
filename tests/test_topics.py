"""Tag parsing and frequent topic sets against brute-force counts."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from catalogkit.functions.tags import tag_list
from catalogkit.operators import topics
from catalogkit.plans.topics import posts_ingest
from catalogkit.sources.tables import POSTS_SCHEMA


def test_tag_list(spark):
    df = spark.createDataFrame([("<a><b><a>",), ("",), (None,), ("<x-y><Z >",)], "tags string")
    assert [r.t for r in df.select(tag_list("tags").alias("t")).collect()] == [
        ["a", "b"], [], None, ["x-y", "Z "]]


def test_itemsets_and_rules_match_brute_force(spark):
    # Made-up baskets: {a, b}, {a, b, c}, {a}, {c}, and one empty.
    baskets = [["a", "b"], ["a", "b", "c"], ["a"], ["c"], []]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    sets = {tuple(r["items"]): (r["basket_count"], r["support"]) for r in topics.frequent_sets(df, 0.4).collect()}
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    assert sets == {s: (c, c / 5) for s, c in counts.items() if c >= 0.4 * 5}
    rules = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"])
             for r in topics.association_rules(df, 0.4, 0.2).collect()}
    assert rules[(("b",), "a")] == (1.0, 1.0 / (3 / 5))
    assert rules[(("a",), "b")][0] == 2 / 3


def test_itemsets_of_many_tasks(spark):
    # Made-up baskets: one item on a third of them, sets of up to six items, and many empty ones.
    draw = random.Random(5)
    baskets = [sorted(set(draw.choices("abcdefgh", [1, 2, 3, 4, 5, 6, 7, 8], k=draw.randint(0, 6))) | ({"hot"} if i % 3 == 0 else set()))
               for i in range(2000)]
    df = spark.createDataFrame([(draw.sample(b, len(b)),) for b in baskets], "items array<string>")
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(b, k))
    for pairs_per_task in (100, 1000, 1_000_000):
        found = topics.frequent_sets(df, 0.05, pairs_per_task).collect()
        assert {tuple(r["items"]): r.basket_count for r in found} == {s: c for s, c in counts.items() if c >= 0.05 * 2000}
        assert len(found) == len({tuple(r["items"]) for r in found})
    rules = {(*r.antecedent, "->", r.consequent): (r.support, r.confidence, r.lift) for r in topics.association_rules(df, 0.05, 0.3).collect()}
    expected = {}
    for items, n in counts.items():
        for c in items if len(items) > 1 and n >= 0.05 * 2000 else ():
            given = tuple(i for i in items if i != c)
            if n / counts[given] >= 0.3:
                expected[(*given, "->", c)] = (n / 2000, n / counts[given], n / counts[given] / (counts[(c,)] / 2000))
    assert rules.keys() == expected.keys()
    assert all(rules[r] == pytest.approx(expected[r]) for r in rules)


def test_no_baskets_have_no_itemsets(spark):
    for rows in ([], [([],), ([],)]):
        df = spark.createDataFrame(rows, "items array<string>")
        assert topics.frequent_sets(df).collect() == []
        assert topics.association_rules(df).collect() == []


def test_posts_are_taken_in_once(spark, tmp_path):
    # Made-up posts: one extracted twice, one changed between two extractions.
    def post(post_id, tags, title):
        return {"post_id": post_id, "tags": tags, "title": title, "post_type_id": 1, "body": "text"}

    rows = [post(1, "<b><a><b>", "x"), post(1, "<b><a><b>", "x"), post(2, "", None), post(2, "", "y"), post(3, None, "<a>")]
    spark.createDataFrame([tuple(r.get(c) for c in POSTS_SCHEMA.names) for r in rows], POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    found = posts_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert [(f.name, f.dataType.simpleString()) for f in found.schema] == [
        (f.name, "array<string>" if f.name == "tags" else f.dataType.simpleString()) for f in POSTS_SCHEMA]
    assert sorted(((r.post_id, r.tags, r.title) for r in found.collect()), key=str) == [
        (1, ["b", "a"], "x"), (2, [], "y"), (2, [], None), (3, None, "<a>")]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
