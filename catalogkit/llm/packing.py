"""Best-fit packing of tokenised documents into sequences of a fixed length.

The plan is made over the histogram of lengths, not over documents: for each
length, longest first, the plan says how many pieces go into which run of
sequences, always those with the least room that suffices. The histogram has at
most ``capacity`` rows, so the plan is small whatever the size of the corpus.
Documents then take the planned places by their rank among pieces of the same
length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogkit.llm.corpus import table
from catalogkit.llm.fragments import encoder, tokenizer_text
from catalogkit.operators.common import materialize

CAPACITY = 2048
SEPARATOR = (0).to_bytes(4, "little")


# A full stop or comma between a letter and white space is a word of its own.
WORD_END = re.compile(rb"([.,])(?=\s)(?<=[a-z].)")
# The first bytes of the combining marks U+0300 to U+036F in UTF-8.
COMBINING = re.compile(rb"[\xcc\xcd]")


def split_words(text: str) -> list[bytes]:
    """Pieces of ``text`` that the tokenizer encodes alike one by one.

    It drops white space and capitals, so these can go first and leave fewer
    different pieces. A text that may name a special token keeps its capitals,
    and so does one with combining marks: some join small letters only.
    """
    whole = text.encode()
    return WORD_END.sub(rb" \1", whole if b"<|" in whole or COMBINING.search(whole) else whole.lower()).split()


class Run(NamedTuple):
    """``count`` pieces of ``length``, from rank ``first_rank`` on: ``each`` to a
    sequence, in sequences from ``first_sequence`` on, beginning at ``offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    offset: int


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over counts of equal lengths; ordered by length and rank."""
    plan: list[Run] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, sequences)
    rooms: list[int] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, available = open_runs[room].pop()
            else:
                room, first, available = capacity, sequences, left
            each = min(room // length, left)
            used = min(available, left // each)
            if room == capacity:
                sequences += used
            elif used < available:
                open_runs[room].append((first + used, available - used))
            if room < capacity and not open_runs[room]:
                rooms.remove(room)
            rest = room - each * length
            if rest:
                if not open_runs[rest]:
                    insort(rooms, rest)
                open_runs[rest].append((first, used))
            plan.append(Run(length, rank, each * used, first, each, capacity - room))
            rank += each * used
            left -= each * used
    return sorted(plan)


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int) -> DataFrame:
    """Rows (id, piece, start, length, ids_crc32, task, rank): each document cut at ``capacity`` ids.

    ``rank`` numbers the pieces of one length within one task. Words are
    encoded one by one, most of them from memory.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    id_type = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type)] + [
        T.StructField(n, t()) for n, t in (("piece", T.IntegerType), ("start", T.LongType), ("length", T.LongType),
                                           ("ids_crc32", T.LongType), ("task", T.IntegerType), ("rank", T.LongType))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        ranks: dict[int, int] = defaultdict(int)
        for batch in batches:
            out = []
            for i, text in enumerate(batch.column(1)):
                ids = encode(split_words(text.as_py())) + SEPARATOR
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    out.append((i, piece, at // 4, length, zlib.crc32(own), task, ranks[length]))
                    ranks[length] += 1
            of, *columns = np.array(out, dtype=np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)),
                 *(pa.array(c.astype(np.int32) if n in ("piece", "task") else c) for n, c in zip(schema.names[1:], columns))],
                names=schema.names)

    return rows.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document, with its sequence and its offset there.

    ``tokenizer`` is the content of a tokenizer file. A document is its ids and
    then id 0; only documents of more than ``capacity`` ids are cut. A null or
    empty text is the id 0 alone. Rows that repeat an id or lack one are packed
    like any other. Extra columns of ``docs`` are ignored, whatever their names.
    """
    pieces = token_pieces(docs, id_col, text_col, tokenizer, capacity).transform(materialize, "token_pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")).transform(materialize, "length_counts")
    plan = best_fit_plan({r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = (pieces.join(offsets, ["task", "length"])
              .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")))
    runs = np.array(plan, dtype=np.int64).reshape(-1, 6)
    schema = T.StructType(ranked.schema.fields[:-1] + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The runs are ordered by length and rank, so each begins where the pieces before it end.
        starts = np.cumsum(runs[:, 2]) - runs[:, 2]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in (3, 5))
            first = starts[np.searchsorted(runs[:, 0], length)]
            run = runs[np.searchsorted(starts, first + rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 3] + nth // run[:, 4]), pa.array(run[:, 5] + nth % run[:, 4] * length)],
                names=schema.names)

    return ranked.mapInArrow(place, schema)


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens go when the corpus is packed for training."""
    return pack_documents(table(spark, sf_dir, "documents"), tokenizer_text("word_bpe_49k.json"))
