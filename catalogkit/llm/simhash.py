"""Near-duplicate documents by SimHash fingerprints, joined as binary tries.

A fingerprint has a bit for each bit position that is set in over half of the
hashes of a text's word shingles; similar texts differ in few bits. To find all
pairs within ``max_bits`` differing bits, the fingerprints form a binary trie
that is joined with itself: pairs of nodes are followed down together, the bits
in which their prefixes differ are counted, and a pair is dropped as soon as
the count exceeds what is allowed.

Two fingerprints within k bits agree in at least one of k + 1 slices of their
bits. So the tries are built once for each slice, with that slice turned to the
front, and only subtrees with the same slice are joined; these are the units
that Spark deals out to tasks. A subtree too large for one task is dealt in
blocks, each joined with every other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from catalogkit.llm.components import connected_components
from catalogkit.llm.corpus import table
from catalogkit.operators.common import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints that are joined in memory at once, about 100 bytes each.
BLOCK_ROWS = 250_000
# Pairs of trie nodes that are looked at together.
PAIRS = 1 << 18

# Entry p keeps the first p bits.
FIRST_BITS = np.array([0] + [((1 << p) - 1) << (64 - p) for p in range(1, 65)], dtype=np.uint64)


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit number; 0 if it has no words.

    Words are separated by ASCII white space and A-Z count as lower case. A text
    of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    hashes = b"".join([xxh64_digest(whole[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:])]
                      or [xxh64_digest(whole, SEED)])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
    common = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(common).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Rows (id, print), one per row of ``docs``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])

    return rows.mapInArrow(run, "id long, print long")


class Trie:
    """A binary trie of sorted distinct keys; chains of single children are one node.

    Node i holds the keys that share the first ``bits[i]`` bits with ``key[i]``;
    a leaf has 64 bits and its key's place in ``place``.
    """

    def __init__(self, keys: np.ndarray):
        low, high = np.array([0]), np.array([len(keys)])
        bits, place, left = [], [], []
        known = 1
        while len(low):
            spread = keys[low] ^ keys[high - 1]
            for step in (1, 2, 4, 8, 16, 32):  # every bit below the highest one that differs
                spread |= spread >> np.uint64(step)
            shared = 64 - np.bitwise_count(spread).astype(np.int64)
            inner = shared < 64
            bits.append(shared)
            place.append(low)
            left.append(np.where(inner, known + 2 * (np.cumsum(inner) - 1), -1))
            known += 2 * int(inner.sum())
            low, high = low[inner], high[inner]
            middle = np.searchsorted(keys, keys[high - 1] & FIRST_BITS[shared[inner] + 1])
            low, high = np.stack([low, middle], 1).ravel(), np.stack([middle, high], 1).ravel()
        self.bits, self.place, self.left = (np.concatenate(x) for x in (bits, place, left))
        self.key = keys[self.place]

    def near_pairs(self, max_bits: int, same_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of all pairs of keys that differ in up to ``max_bits`` bits,
        none of them among the first ``same_bits``."""
        todo = [(np.array([0]), np.array([0]))]
        while todo:
            a, b = todo.pop()
            if len(a) > PAIRS:
                half = len(a) // 2
                todo += [(a[:half], b[:half]), (a[half:], b[half:])]
                continue
            differing = (self.key[a] ^ self.key[b]) & FIRST_BITS[np.minimum(self.bits[a], self.bits[b])]
            near = (np.bitwise_count(differing) <= max_bits) & (differing & FIRST_BITS[same_bits] == 0)
            a, b = a[near], b[near]
            leaves = (self.bits[a] == 64) & (self.bits[b] == 64)
            pair = leaves & (a != b)
            if pair.any():
                yield self.place[a[pair]], self.place[b[pair]]
            a, b = a[~leaves], b[~leaves]
            same = a == b
            own = self.left[a[same]]
            a, b = a[~same], b[~same]
            swap = self.bits[a] > self.bits[b]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            down = self.left[a]
            following = (np.concatenate([own, own + 1, own, down, down + 1]), np.concatenate([own, own + 1, own + 1, b, b]))
            if len(following[0]):
                todo.append(following)


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of ``a`` and ``b``; every entry of the result is its set's smallest place."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def block_links(turned: np.ndarray, nodes: np.ndarray, max_bits: int, same_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as all near pairs do, one per node at most."""
    keys, first = np.unique(turned.view(np.uint64), return_index=True)
    nodes = nodes[first]
    parent = np.arange(len(keys))
    for a, b in Trie(keys).near_pairs(max_bits, same_bits):
        parent = join_roots(parent, a, b)
    linked = np.flatnonzero(parent != np.arange(len(keys)))
    return nodes[linked], nodes[parent[linked]]


def near_links(prints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints (print, node) that
    connect whatever pairs within ``max_bits`` bits connect."""
    slices = max_bits + 1
    starts = [64 * i // slices for i in range(slices)]
    width = 64 // slices
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slice"), F.expr(f"shiftleft(print, {s}) | shiftrightunsigned(print, {(64 - s) % 64})").alias("turned"))
        for i, s in enumerate(starts)]))
    rows = prints.select("node", turned.alias("t")).select("node", "t.*")
    rows = rows.withColumn("lead", F.shiftrightunsigned("turned", 64 - width).cast("int"))
    # At most slices * 2**width subtrees, whatever the number of fingerprints.
    large = (rows.groupBy("slice", "lead").count().where(F.col("count") > block_rows)
             .select("slice", "lead", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("turned"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own))
    rows = (rows.join(F.broadcast(large), ["slice", "lead"], "left")
            .select("slice", "lead", "turned", "node", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("block"))
            .repartition("slice", "lead", "block").sortWithinPartitions("slice", "block", "lead"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Joins whole subtrees, as many at once as fit a block."""
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            trees = np.flatnonzero(np.diff(rows[:, 0], prepend=-1) | np.diff(rows[:, 4], prepend=-1))
            for own in np.split(rows, trees[1:]):
                a, b = block_links(np.ascontiguousarray(own[:, 2]), own[:, 3], max_bits, width)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1))
            if sum(map(len, held)) >= block_rows:
                rows = np.concatenate(held)
                last = rows[-1, [0, 1, 4]]
                whole = int(np.argmax((rows[:, [0, 1, 4]] == last).all(1)))
                if whole:  # otherwise a single subtree or pair of blocks fills all rows, and more of it may follow
                    yield from links(rows[:whole])
                held = [rows[whole:]]
        if held:
            yield from links(np.concatenate(held))

    return rows.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits), component_id.

    Texts whose fingerprints differ in up to ``max_bits`` bits are linked;
    ``component_id`` is the smallest integer id that links reach, a row's own
    included. Null and empty texts have the fingerprint zero and are linked like
    any other. Rows that share an id count as one document in the links. A row
    without an id gets the component of its fingerprint, or null if no row of it
    has an id. Other columns of ``docs`` are ignored, whatever their names.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).transform(materialize, "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("node")).transform(materialize, "distinct_fingerprints")
    components = connected_components(near_links(distinct.where("node is not null"), max_bits))
    classes = distinct.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(classes, "print")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and the group of near copies of every document."""
    return near_duplicates(table(spark, sf_dir, "documents"))
