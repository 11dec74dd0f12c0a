"""Removes passages that occur earlier in the corpus, found by distributed prefix doubling.

A window is a string of ``length`` bytes inside a document. Every window that
also starts earlier is removed. Comparing all windows at once would need a row
for each byte of the corpus, so strings get names that grow in rounds, and a
round looks only at what the one before could not decide:

1. The name of 2n bytes at a position is made from the names of n bytes there
   and n bytes further on. Equal strings have equal names.
2. Of the names inside a window, the smallest one stands for it. Neighbouring
   windows mostly share it and form a run, so one row stands for some 35 windows.
   Equal windows have the same smallest name wherever they occur.
3. Spark sorts the runs by name, content and position. A run whose name nobody
   shares is unique and leaves. A run with the same content as one before it is
   repeated. Only runs that share a name but differ in content stay open.
4. Open runs are cut out of their texts and take part in the next round with
   longer names. In the last round a name covers a whole window.

The sort is by position last, so a passage that a third of all documents share is
dealt over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from catalogkit.llm.corpus import table
from catalogkit.operators.common import materialize

LENGTH = 100
# Bytes that are named at once: their names fit a core's cache.
BLOCK_BYTES = 1 << 17
# Odd numbers that mix names. The second set gives independent names of whole windows.
MIXERS = ((0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9), (0xC2B2AE3D27D4EB4F, 0x94D049BB133111EB))
# Rows without an id come after all others.
LAST = (1 << 63) - 1
PLACE = ["doc", "version", "start"]


def names(text: np.ndarray, length: int, mixers: tuple[int, int] = MIXERS[0]) -> np.ndarray:
    """A 64-bit name for the ``length`` bytes that start at each position of ``text``."""
    first, second = map(np.uint64, mixers)
    found = (text.astype(np.uint64) + np.uint64(1)) * first
    known = 1
    while known < length:
        step = min(known, length - known)
        left, right = found[:-step], found[step:]
        found = left * first
        found ^= right
        found *= second
        found ^= found >> np.uint64(29)
        known += step
    return found


def smallest_ahead(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of the ``count`` values from each position on."""
    known = 1
    while known < count:
        step = min(known, count - known)
        values = np.minimum(values[:-step], values[step:])
        known += step
    return values


def window_runs(text: bytes, ends: np.ndarray, length: int, name_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest name in texts that stand one after the other.

    ``ends`` are the places where the texts end. Returns each run's first
    window, number of windows, name, content and whether it may hold the same
    window twice.
    """
    data = np.frombuffer(text, np.uint8)
    count = len(data) - length + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    name = names(data, name_bytes)
    least = smallest_ahead(name, length - name_bytes + 1)
    inside = np.ones(count + 1, bool)
    inside[count] = False
    for end in ends:
        inside[max(end - length + 1, 0):end] = False
    if name_bytes == length:
        first = np.flatnonzero(inside)
        return first, np.ones(len(first), np.int64), name[first], names(data, length, MIXERS[1])[first], np.zeros(len(first), bool)
    change = np.ones(count + 1, bool)
    change[1:count] = least[1:] != least[:-1]
    change[1:] |= ~inside[:-1]
    change |= ~inside
    borders = np.flatnonzero(change)
    starts = borders[:-1][inside[borders[:-1]]]
    stops = borders[1:][inside[borders[:-1]]]
    # The smallest name leaves the window, but the next window has the same one again.
    again = np.zeros(count + 1, np.int64)
    again[1:count] = (name[:count - 1] == least[:-1]) & ~change[1:count]
    again = np.cumsum(again)
    content = np.fromiter((xxh3_64_intdigest(text[a:b + length - 1]) for a, b in zip(starts.tolist(), stops.tolist())),
                          np.uint64, len(starts))
    return starts, stops - starts, least[starts], content, again[stops - 1] > again[starts]


def find_runs(pieces: DataFrame, length: int, name_bytes: int) -> DataFrame:
    """The window runs of ``pieces`` (doc, version, piece, body); ``piece`` is where a body starts in its text."""

    def rows_of(held: list[tuple], text: bytes) -> pa.RecordBatch:
        sizes = np.array([len(h[3]) for h in held])
        ends = np.cumsum(sizes)
        first, windows, name, content, twice = window_runs(text, ends, length, name_bytes)
        owner = np.searchsorted(ends, first, side="right")
        doc, version, piece, at = (np.array([h[i] for h in held], np.int64)[owner] for i in (0, 1, 2, 4))
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc, version, piece, piece + at + first - (ends - sizes)[owner], windows.astype(np.int32),
                                   name.view(np.int64), content.view(np.int64), twice)],
            names=["doc", "version", "piece", "start", "windows", "name", "content", "twice"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, version, piece, body in zip(*(c.to_pylist() for c in batch.columns)):
                # Long texts are named in blocks that overlap by a window less one byte.
                for at in range(0, max(len(body) - length + 1, 0), BLOCK_BYTES):
                    part = body[at:at + BLOCK_BYTES + length - 1]
                    held.append((doc, version, piece, part, at))
                    size += len(part)
                    if size >= BLOCK_BYTES:
                        yield rows_of(held, b"".join(h[3] for h in held))
                        held, size = [], 0
        if held:
            yield rows_of(held, b"".join(h[3] for h in held))

    return pieces.select("doc", "version", "piece", "body").mapInArrow(
        run, "doc long, version long, piece long, start long, windows int, name long, content long, twice boolean")


def compare_neighbours(runs: DataFrame) -> DataFrame:
    """Runs that are not unique: ``repeated`` ones occur earlier, the others are open.

    A task sees its part of the sorted runs. Where a group of equal names reaches
    beyond a batch, its first run stays open, which costs time but changes no result.
    """
    order = ["name", "content", *PLACE]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in (*order, "twice")}
            last = {c: columns[c][-1] for c in order}

            def same(names: list[str]) -> np.ndarray:
                """Whether each row agrees with the row before it."""
                return np.logical_and.reduce([
                    np.concatenate([[before is not None and columns[c][0] == before[c]], columns[c][1:] == columns[c][:-1]])
                    for c in names])

            name, content = same(["name"]), same(["name", "content"])
            group = np.cumsum(~name)
            ends = np.searchsorted(group, group, side="right") - 1
            mixed = columns["content"][ends] != columns["content"][np.searchsorted(group, group)]
            # The groups at either end of the batch may have more members.
            edge = (group == group[0]) | (group == group[-1])
            keep = (content | mixed | edge | columns["twice"]) & ~same(order)
            before = last
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).filter(pa.array(keep)) for c in ("doc", "version", "piece", "start", "windows")]
                + [pa.array(content[keep])], names=["doc", "version", "piece", "start", "windows", "repeated"])

    return runs.orderBy(*order).mapInArrow(run, "doc long, version long, piece long, start long, windows int, repeated boolean")


def cut_pieces(pieces: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The texts of ``open_runs``, cut out of the pieces that they lie in."""
    places = (open_runs.groupBy("doc", "version", "piece").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
              .transform(materialize, "open_runs"))
    run = F.explode("runs").alias("run")
    return (pieces.join(places, ["doc", "version", "piece"]).select("doc", "version", "piece", "body", run)
            .select("doc", "version", F.col("run.start").alias("piece"),
                    F.substring("body", (F.col("run.start") - F.col("piece") + 1).cast("int"),
                                F.col("run.windows") + F.lit(length - 1)).alias("body"))
            .transform(materialize, "open_pieces"))


def named_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, doc, version, piece, body). ``version`` tells texts apart that share or lack an id."""
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))
    shared = (docs.select(doc.alias("shared")).groupBy("shared").count().where(f"count > 1 or shared = {LAST}")
              .select("shared").transform(materialize, "shared_ids"))
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return (docs.select(F.col(id_col).alias("id"), doc.alias("doc"), body.alias("body"))
            .join(shared, F.col("doc") == F.col("shared"), "left")
            .select("id", "doc", F.when(F.col("shared").isNull(), 0).otherwise(F.xxhash64("body")).alias("version"),
                    F.lit(0).cast("long").alias("piece"), "body"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Rows (doc, version, spans): where each text of ``named_texts`` repeats earlier ones.

    ``spans`` are the repeated windows as (start, windows, which), in no order: of
    the ``windows`` from ``start`` on, those whose bit is set in ``which``, or all if
    it is -1. A text without any has no row.
    """
    found = []
    pieces = texts
    # The fewer bytes a name lacks of a window, the fewer windows share it.
    for name_bytes in sorted({length // 3, length * 4 // 5, length * 24 // 25} - {0, length}):
        runs = find_runs(pieces, length, name_bytes)
        if pieces is texts:
            # The sort reads its input twice; later rounds are small enough to name twice.
            runs = materialize(runs, "window_runs")
        compared = compare_neighbours(runs).transform(materialize, "compared_runs")
        found.append(compared.where("repeated").select("doc", "version", "start", "windows", F.lit(-1).cast("long").alias("which")))
        pieces = cut_pieces(pieces, compared.where("not repeated"), length)
    single = compare_neighbours(find_runs(pieces, length, length)).where("repeated")
    found.append(single.groupBy("doc", "version", F.expr("start div 64 * 64").alias("start"))
                 .agg(F.lit(64).alias("windows"), F.bit_or(F.expr("shiftleft(1L, int(start % 64))")).alias("which")))
    return (reduce(DataFrame.unionByName, found).groupBy("doc", "version")
            .agg(F.collect_list(F.struct("start", "windows", "which")).alias("spans")).transform(materialize, "repeated_spans"))


def removed_spans(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """The bytes (start, end) that the repeated windows of a text cover, as few spans as possible."""
    windows = []
    for r in runs:
        if r["which"] == -1:
            windows.append((r["start"], r["start"] + r["windows"]))
        else:
            windows += [(r["start"] + i, r["start"] + i + 1) for i in range(r["windows"]) if r["which"] >> i & 1]
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(windows):
        end = stop + length - 1
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, spans (start, end), kept (the remaining bytes).

    Every byte is removed that lies in a string of ``length`` bytes which also
    starts earlier: in a document with a smaller id, or before it in the same one.
    What counts is the text as it came in. ``spans`` are the removed runs of bytes,
    in order. The remaining bytes may cut a character in two.

    Null and empty texts have no bytes and lose none. Rows that repeat both id and
    text count as one document and get the same answer. Texts that share an id
    are ordered by a hash of their content; rows without an id come last. An empty table
    gives an empty result. Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = named_texts(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for body, runs in zip(batch.column("body").to_pylist(), batch.column("spans").to_pylist()):
                merged = removed_spans(runs or [], length)
                edges = [0, *(x for span in merged for x in span), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, batch.column("body").to_pylist()), pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=[id_col, "n_bytes", "spans", "kept"])

    found = repeated_spans(texts, length)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (texts.join(found, ["doc", "version"], "left").select("id", "body", "spans")
            .mapInArrow(run, f"`{id_col}` {id_type}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def repeated_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when passages of 100 bytes or more stay only where they first occur."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return (remove_repeated_text(table(spark, sf_dir, "documents"))
            .select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))
