"""Trigram queries of secret rules, and texts with very many secrets. All secrets are made up."""

import hashlib
import time

from catalogkit.llm.secrets import RULES, SecretRule, find_secrets, mask_documents


def query(pattern):
    return SecretRule("x", pattern, 0, 1).trigram_query()


def test_trigrams_come_from_the_expression():
    assert query("AKIA[A-Z0-9]+") == [["aki", "kia"]]
    assert query("a(bc|de)f?g") == [["abc", "bcf", "cfg"], ["abc", "bcg"], ["ade", "def", "efg"], ["ade", "deg"]]
    assert query("(?:key){2,}x*yes") == [["key", "yes"]]
    # Something that may be absent, or a short alternative, demands nothing.
    assert query("[0-9a-f]{16,}") == query("(token)?") == query("token|id") == query("a.b.c") == []
    assert [["api", "ike", "key", "pik"]] == [c for c in RULES[0].trigram_query() if "pik" in c]


def test_a_new_rule_needs_only_its_pattern(spark):
    rules = (SecretRule("slack", "xox[abp]-[0-9a-z-]+", 0, 10), SecretRule("digits", "[0-9]{6}", 0, 6))
    docs = spark.createDataFrame([(1, "see XOXA- and xoxb-123456-abc ü 1234567"), (2, "nothing")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs, rules=rules).collect()}
    assert found == {1: [("slack", 14, 29), ("digits", 19, 25), ("digits", 32, 38)], 2: []}
    texts = {r.doc_id: r.text for r in mask_documents(docs, rules=rules).collect()}
    assert texts == {1: "see XOXA- and <slack> ü <digits>7", 2: "nothing"}


def test_a_long_list_of_hashes_takes_seconds(spark):
    hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(60_000)]
    docs = spark.createDataFrame([(1, "\ufeffé" + "  \ufefffile\n".join(hashes))], "doc_id long, found_secrets string").toDF("doc_id", "text")
    docs = docs.selectExpr("doc_id", "text", "'other' as found_secrets")
    started = time.time()
    row = mask_documents(docs).first()
    assert row.text == "\ufeffé" + "  \ufefffile\n".join(["<hex>"] * len(hashes)) and row.found_secrets == "other"
    assert time.time() - started < 60
