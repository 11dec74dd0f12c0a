"""Corpus operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from catalogkit.llm import byte_pairs, cover_tree, exact_dedup, packing, quality, secrets, simhash, token_files, tool_calls, toxicity
from catalogkit.llm.fragments import encoder, tokenizer_text
from catalogkit.llm.labelled import labelled_sample

ODD_PIECES = ["a", "Q", "'", "'s", "'re", " ", "  ", "\n", "\t", "7", "é", "中", "$", "%", "<|endoftext|>", "<|", "word.", "word,", "...", "\x0b", "́", "J", "̌", "İ", "\U0001f642"]
SCHEMA = "doc_id long, text string, id string, body string, count int"


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(ODD_PIECES, k=rng.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, long, repeated and equal texts; extra columns with names the operators use."""
    texts = [None, "", "Same text here", "same text here", "x" * 300_000, "one two three four five six", "one two three four five six"]
    rows = [(i, t, "x", None, i) for i, t in enumerate(texts)] + [(5, "one two three four five six", None, "y", 1), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates_on_odd_rows(odd_docs):
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(odd_docs).collect()}
    assert {i: r["keep_id"] for i, r in rows.items()} == {0: 1, 1: 1, 2: 3, 3: 3, 4: 4, 5: 6, 6: 6, None: None}
    assert rows[6]["group_size"] == 3 and rows[6]["kept"] and not rows[5]["kept"]


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (2 ** 64 - 1) for b in base for _ in range(12)})
    keys = np.array(prints, dtype=np.uint64)
    pairs = {(i, j) for a, b in simhash.Trie(keys).near_pairs(4, 0) for i, j in zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist())}
    assert pairs == {(j, i) for i in range(len(keys)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 4}

    table = spark.createDataFrame([(k - 2 ** 64 if k >> 63 else k, i) for i, k in enumerate(prints)], "print long, node long")
    whole = simhash.join_roots(np.arange(len(keys)), *np.array(sorted(pairs)).T)
    for block_rows in (250_000, 3):  # the second one splits subtrees into blocks
        links = np.array(simhash.near_links(table, 4, block_rows).collect())
        assert (simhash.join_roots(np.arange(len(keys)), *links.T) == whole).all()
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert rows[0]["fingerprint"] == "0" * 16 and rows[1]["component_id"] == 0 and rows[6]["component_id"] == 5


def test_near_links_in_a_subtree_larger_than_a_block(spark):
    # All fingerprints agree in their first 52 bits, so one subtree of the first slices holds them all.
    prints = [3 << 40 | i * 11 for i in range(60)]
    pairs = [(j, i) for i in range(60) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 2]
    table = spark.createDataFrame([(k, i) for i, k in enumerate(prints)], "print long, node long")
    rows_per_batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows_per_batch)
    spark.conf.set(rows_per_batch, "4")
    try:
        links = np.array(simhash.near_links(table, 2, block_rows=10).collect())
    finally:
        spark.conf.set(rows_per_batch, before)
    assert (simhash.join_roots(np.arange(60), *links.T) == simhash.join_roots(np.arange(60), *np.array(pairs).T)).all()


@pytest.mark.parametrize(("name", "split"), [("byte_bpe_50k.json", None), ("word_bpe_49k.json", packing.split_words)])
def test_fragments_encode_like_whole_texts(name, split):
    definition = tokenizer_text(name)
    cuts = byte_pairs.certain_cuts(definition) if split is None else None
    whole = Tokenizer.from_str(definition)
    for text in odd_texts(8_000):
        pieces = split(text) if split else byte_pairs.split_at_cuts(text.encode(), cuts)
        assert np.frombuffer(encoder(definition).encode(pieces), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoding_round_trip(odd_docs):
    definition = tokenizer_text("byte_bpe_50k.json")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(odd_docs, definition), definition).select("doc_id", "decoded").collect()
    assert sorted(r["decoded"] for r in rows) == sorted(r["text"] or "" for r in odd_docs.collect())


def test_packing_leaves_no_gap(odd_docs):
    rows = packing.pack_documents(odd_docs, tokenizer_text("word_bpe_49k.json"), capacity=16).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 16


def test_packing_in_long_sequences(spark):
    docs = spark.createDataFrame([(i, "a " * n) for i, n in enumerate([9_000, 12_000, 7_000, 4_000, 9_000, 300, 300, 16_000, 20_000, 8_191])], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_text("word_bpe_49k.json"), capacity=16_384).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(rows) == 11 and max(ends.values()) <= 16_384


def test_plan_packs_every_piece_once():
    plan = packing.best_fit_plan({5: 7, 3: 9, 10: 2, 1: 4}, 10)
    assert sum(r.count for r in plan) == 22 and sum(r.length * r.count for r in plan) == 86
    assert max(r.first_sequence + (r.count - 1) // r.each for r in plan) + 1 == 9


def test_token_counts_across_blocks(spark, tmp_path):
    tokens = [5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9, 8]
    (tmp_path / "a.bin").write_bytes(np.array(tokens, "<u2").tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    files = spark.createDataFrame([(f"file://{tmp_path}/a.bin", 26), (f"file://{tmp_path}/b.bin", 0)], "path string, bytes long")
    for block in (2, 3, 100):
        rows = token_files.document_token_counts(files, 9, block_tokens=block).orderBy("document").collect()
        assert [tuple(r)[1:] for r in rows] == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 7, True), (3, 12, 1, False)]


def test_secrets_match_plain_search(spark):
    # Invented credentials.
    texts = ["password=abcdefghijkl é token: token = abcdefghijklmnop", "AKIA" + "Z" * 20 + " 0123456789abcdef", None, "", "API_KEY: 'abcdefghijklmnop'", "token"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        expected = sorted((m.start(), n, m.end(), r.kind) for n, r in enumerate(secrets.RULES) for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.min_chars)
        assert found[i] == [(k, a, b) for a, _, b, k in expected]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_documents(docs).collect()}
    assert masked[1] == "<access> <hex>" and masked[2] is None and masked[5] == "token"


def test_classifiers_learn_made_up_labels(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" blorgish" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    sample = labelled_sample(docs.drop("mark"), docs.select("doc_id", "mark"), "mark", 300)
    assert sample.count() == 300
    model = toxicity.fit(docs, sample)
    tested = toxicity.score_toxicity(spark.createDataFrame([(1, words[0] + " bl0rgish"), (2, words[0]), (3, ""), (4, None)], "doc_id long, text string"), model)
    scores = {r["doc_id"]: r["toxicity"] for r in tested.collect()}
    assert scores[1] > 0.7 > 0.3 > max(scores[2], scores[3], scores[4])
    good = quality.score_quality(docs, quality.fit(sample)).join(docs, "doc_id").agg(F.avg(F.when((F.col("score") > 0.5) == (F.col("mark") == 1), 1).otherwise(0))).first()[0]
    assert good > 0.95


def test_disguised_insults_are_read(spark):
    # Invented texts and insults; the last five texts hold none.
    plain = "what an idiot he is, such an ass and full of shit, but the good letters will soon pass and all is well again"
    letters = toxicity.letter_model(spark.createDataFrame([(plain,)] * 50, "text string"))
    model = toxicity.Model(letters, {"idiot$": 3.0, "ass$": 3.0, "shit$": 3.0}, np.array([1.0, 0.0, 0.0, -1.5]))
    insults = ["you a$$", "you @$$!", "what sh!+", "sh!+, he said", "an a s s he is", "such an a s s.", "an iddiot", "an idiot$$$", "an idiot!", "an 1d10t"]
    others = ["all is well!", "soon it will pass", "it costs $455", "letters a b c", ""]
    docs = spark.createDataFrame(list(enumerate(insults + others)), "doc_id long, text string")
    found = {r["text"] for r in toxicity.score_toxicity(docs, model).where("toxicity > 0.5").collect()}
    assert found == set(insults)


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-3, 4, (300, 6)) + 40 * rng.integers(0, 2, (300, 1)), np.ones((30, 6), dtype=int)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "vec_id long, embedding array<long>")
    rows = cover_tree.nearest_by_product(table, F.col("vec_id") % 20 == 0, top=5, block_rows=100).collect()
    for q in range(0, 330, 20):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(330), -score)) if i != q][:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, score[i]) for i in best]


def test_tool_calls_follow_what_they_need(spark):
    # An invented conversation: the second call's turn comes before that of the call it needs.
    call = "array<struct<id:string,name:string,arguments:string,needs:string>>"
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, [("b", "add", '{"y": 1, "x": 2}', "a")], None),
            (1, 2, "assistant", None, [("a", "add", '{"x": "2"}', None)], None), (1, 3, "tool", "3", None, "b"), (1, 4, "tool", "4", None, "a"),
            (1, 5, "tool", "5", None, "zz")]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {call}, tool_call_id string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "tool string, parameter string, type string, required boolean")
    lines = tool_calls.link_tool_calls(messages, tools).orderBy("position").collect()
    order = [(r["role"], json.loads(r["line"]).get("id")) for r in lines if r["role"] in ("call", "result")]
    assert order == [("call", "a"), ("result", "a"), ("call", "b"), ("result", "b"), ("result", "zz")]
    assert [r["problems"] for r in lines if r["role"] == "call"] == [["missing y", "wrong type of x"], []]
    assert '"arguments":{"x":2,"y":1}' in next(r["line"] for r in lines if '"id":"b"' in r["line"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    words = tokenizer_text("word_bpe_49k.json")
    for result in (exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs), secrets.find_secrets(docs), packing.pack_documents(docs, words)):
        assert result.count() == 0


def test_pipeline_on_odd_rows(spark, tmp_path):
    # Invented texts; the fourth one holds an invented password, the last an invented insult.
    story = "the old harbour town sleeps while slow boats carry salt and timber past the quiet lighthouse every single night "
    texts = [None, "", story * 30, (story * 30).upper(), "my password=abcdefghijkl is here", story * 30 + "indeed", "you blorgish fool", "x" * 200_000]
    rows = [(i, t, None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
    labelled = [(100 + i, f"{w} people {'blorgish' if i % 3 == 0 else 'pleasant'} {i}", None, None, 1) for i, w in enumerate(["some", "many", "few"] * 100)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame(rows + labelled, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], None, int("blorgish" in r[1])) for r in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    found = {r["doc_id"]: r for r in kept.where("doc_id < 100").collect()}
    # Null and empty texts are copies of each other, as are the stories but for letter case and one word.
    assert sorted(found) == [1, 3, 4, 7]
    assert found[4]["text"] == "my <assign> is here" and found[4]["n_chars"] == 19
    assert not kept.where("text like '%blorgish%'").count()
    packed = corpus_pipeline.pack(spark, kept, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_pipeline_tells_rows_apart_that_share_or_lack_an_id(spark, tmp_path):
    # Invented texts; the second story is a near copy of the first one.
    story = "the old harbour town sleeps while slow boats carry salt and timber past the quiet lighthouse every single night " * 30
    near = story + "indeed"
    rows = [(5, "apples"), (9, "apples"), (5, "pears"), (7, "plums"), (7, "plums"), (None, "figs"), (None, "figs"), (None, "dates"), (3, "dates"),
            (5, story), (2, near), (2, "quinces"), (None, story)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def sorted_rows(found):
        return sorted(map(tuple, found.collect()), key=str)

    exact = corpus_pipeline.remove_exact_copies(spark, docs, str(tmp_path))
    left = [(9, "apples"), (5, "pears"), (7, "plums"), (None, "figs"), (3, "dates"), (5, story), (2, near), (2, "quinces")]
    assert sorted_rows(exact) == sorted(left, key=str)
    assert sorted_rows(corpus_pipeline.remove_near_copies(spark, exact, str(tmp_path))) == sorted([x for x in left if x != (5, story)], key=str)
    # Without exact dedup before it, this stage drops exact copies as well.
    left = [(5, "apples"), (5, "pears"), (7, "plums"), (None, "figs"), (3, "dates"), (2, near), (2, "quinces")]
    assert sorted_rows(corpus_pipeline.remove_near_copies(spark, docs, str(tmp_path))) == sorted(left, key=str)


def test_words_that_never_come_back_take_no_memory():
    # Made-up words: two in every text, the rest in one.
    reader = toxicity.Reader(np.log(np.full((28, 28, 28), 1 / 28)), {"gemein$": 2.0})
    for i in range(100):
        text = " ".join(f"rare{chr(97 + n % 26)}{i * 100 + n}" for n in range(100))
        assert reader.evidence(f"{text} gemein common")[1] == 2.0
    assert {"gemein", "common"} <= set(reader.known)
    assert len(reader.known) < 200


def test_pipeline_sends_long_texts_in_small_batches(spark, tmp_path):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 1000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    try:
        for stage in (corpus_pipeline.remove_near_copies, corpus_pipeline.pack):
            spark.conf.unset(limit)
            stage(spark, docs.limit(10), str(tmp_path))
            found = [r["bytes"] for r in docs.mapInArrow(sizes, "bytes long").collect()]
            assert sum(found) > 30_000_000 and max(found) < 5_000_000
        # A limit that the session already has stays.
        spark.conf.set(limit, "1000000")
        corpus_pipeline.pack(spark, docs.limit(10), str(tmp_path))
        assert spark.conf.get(limit) == "1000000"
    finally:
        spark.conf.unset(limit)
