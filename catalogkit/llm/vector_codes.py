"""Compresses vectors to one byte for each part, with codebooks found by exact k-means.

Components are scaled to integers, so all sums and distances are exact and the
codes don't depend on how Spark deals out the rows. A vector is cut into equal
parts, each with a codebook of its own. To assign parts to codebook entries without comparing
every part with every entry:

1. The parts are sorted along a Hilbert curve, which keeps near ones together,
   and stored in flat blocks with the smallest box around their members and the
   sum of their members.
2. In each round, the distances between a block's box and the entries leave a
   short list: an entry whose nearest possible distance exceeds another one's
   farthest can't win. If one entry is left, the stored sum is all that is needed.
3. Otherwise a small integer kernel compares the block's members with the list.

A round sends the codebooks, at most 256 entries for each part, to every task and
gets back one sum per entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm.corpus import table
from catalogkit.operators.common import materialize

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 512
# Larger scaled components could overflow the squared distances of whole vectors.
LARGEST = 1 << 26
# Up to this size products and their sums are exact in double precision, which has fast matrix products.
EXACT_IN_DOUBLES = 1 << 52


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with ``bits`` bits in each dimension (Skilling 2004).

    Bits are interleaved from the highest on; what does not fit 63 bits is cut off.
    """
    axes = points.astype(np.int64).T.copy()
    mask = 1 << (bits - 1)
    while mask > 1:
        low = mask - 1
        for axis in axes:
            high = (axis & mask) != 0
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swap)
            axis ^= swap
        mask >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    mask = 1 << (bits - 1)
    while mask > 1:
        turn ^= np.where(axes[-1] & mask, mask - 1, 0)
        mask >>= 1
    axes ^= turn
    key, used = np.zeros_like(turn), 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            if used < 63:
                key = key << 1 | (axis >> bit & 1)
                used += 1
    return key


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows (row, id, label, vector of whole numbers) without those that take no part; ``row`` is unique."""
    value = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), value.alias("vector"))
    length = (rows.groupBy(F.size("vector").alias("length")).count().where(f"length > 0 and length % {PARTS} = 0")
              .orderBy(F.desc("count"), F.desc("length")).first())
    return (rows.where(F.size("vector") == (length["length"] if length else -1))
            .withColumn("row", F.monotonically_increasing_id()).transform(materialize, "scaled_vectors"))


def sorted_blocks(rows: DataFrame, width: int, block_rows: int) -> DataFrame:
    """Flat blocks of parts: part, rows, members and the low corner, high corner and sum of the members."""
    parts = rows.select("row", F.posexplode(F.array(*[F.slice("vector", 1 + p * width, width) for p in range(PARTS)])).alias("part", "member"))
    low, high = rows.select(F.array_min("vector").alias("low"), F.array_max("vector").alias("high")).agg(F.min("low"), F.max("high")).first()
    bits = max(1, min(8, 63 // width)) if width < 63 else 1

    @F.pandas_udf("long")
    def place(member: pd.Series) -> pd.Series:
        cells = (np.stack(member.to_numpy()).astype(np.int64) - low) * (1 << bits) // (high - low + 1)
        return pd.Series(hilbert_keys(cells, bits))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").to_numpy()
            numbers = batch.column("row")
            members = batch.column("member").flatten().to_numpy().reshape(-1, width)
            borders = np.flatnonzero(np.diff(part)) + 1
            for a, b in zip([0, *borders], [*borders, len(part)]):
                for at in range(a, b, block_rows):
                    own = members[at:min(at + block_rows, b)]
                    corners = [pa.array([x.tolist()], pa.list_(pa.int64())) for x in (own.min(0), own.max(0), own.sum(0))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(part[at])], pa.int32()), pa.ListArray.from_arrays([0, len(own)], numbers.slice(at, len(own))),
                         pa.array([own.astype("<i4").tobytes()]), *corners],
                        names=["part", "rows", "members", "low", "high", "total"])

    return (parts.withColumn("place", place("member")).orderBy("part", "place", "row").select("part", "row", "member")
            .mapInArrow(pack, "part int, rows array<long>, members binary, low array<long>, high array<long>, total array<long>")
            .transform(materialize, "vector_blocks"))


def short_list(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Indexes of the entries that may be nearest to some point of a box, ascending."""
    outside = np.maximum(np.maximum(low - book, book - high), 0)
    farthest = np.maximum(np.abs(book - low), np.abs(book - high))
    return np.flatnonzero((outside * outside).sum(1) <= (farthest * farthest).sum(1).min())


def nearest_entries(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each member, the first one among ties, and its squared distance."""
    largest = int(max(np.abs(members).max(), np.abs(entries).max()))
    if 4 * members.shape[1] * largest * largest < EXACT_IN_DOUBLES:
        a, b = members.astype(float), entries.astype(float)
        distance = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    else:
        distance = np.stack([((members - e) ** 2).sum(1) for e in entries], 1)
    best = distance.argmin(1)
    return best, distance[np.arange(len(best)), best].astype(np.int64)


def read_block(row: dict, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A block's short list and its members."""
    book = books[row["part"]]
    members = np.frombuffer(row["members"], "<i4").astype(np.int64).reshape(-1, book.shape[1])
    return short_list(np.array(row["low"]), np.array(row["high"]), book), members


def entry_sums(blocks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Rows (part, entry, count, total): the parts nearest to each codebook entry, added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(b), np.int64) for b in books]
        totals = [np.zeros_like(b) for b in books]
        for batch in batches:
            for row in batch.to_pylist():
                listed, members = read_block(row, books)
                part = row["part"]
                if len(listed) == 1:
                    counts[part][listed] += len(members)
                    totals[part][listed] += np.array(row["total"])
                else:
                    best, _ = nearest_entries(members, books[part][listed])
                    np.add.at(counts[part], listed[best], 1)
                    np.add.at(totals[part], listed[best], members)
        for part, count in enumerate(counts):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), pa.array(count[used]),
                 pa.array(totals[part][used].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "count", "total"])

    width = books[0].shape[1]
    return (blocks.drop("rows").mapInArrow(run, "part int, entry int, count long, total array<long>")
            .groupBy("part", "entry").agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")))


def part_codes(blocks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Rows (row, part, entry, error): the codebook entry of every part and its squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("rows")
            for i, row in enumerate(batch.drop_columns("rows").to_pylist()):
                listed, members = read_block(row, books)
                best, error = nearest_entries(members, books[row["part"]][listed])
                yield pa.RecordBatch.from_arrays(
                    [numbers[i].values, pa.array(np.full(len(best), row["part"], np.int32)), pa.array(listed[best].astype(np.int32)), pa.array(error)],
                    names=["row", "part", "entry", "error"])

    return blocks.mapInArrow(run, "row long, part int, entry int, error long")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     rounds: int = ROUNDS, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, list[np.ndarray]]:
    """The code of every vector, and the codebook of each part.

    The table has one row per vector that takes part: id, code (two hex digits for
    each part), error (squared distance between the scaled vector and its code)
    and label_error (error added up over equal labels, nulls being one label).

    Components are scaled by 1024 and rounded down. The codebooks start as the
    parts of the vectors with the 256 smallest ids (fewer, if there are fewer
    vectors) and move to the mean of their parts, rounded down, in each round; an
    unused entry stays. Equal distances go to the entry that comes first.

    Vectors take no part if they are null or empty, hold a null, a non-finite or a
    huge component (beyond 65,535), or have another length than most vectors or one that
    four doesn't divide. Rows that share an id each get their own code; null ids are
    last in order. An empty table gives an empty result. Other columns are ignored,
    whatever their names.
    """
    spark = vectors.sparkSession
    rows = scaled_vectors(vectors, id_col, vector_col, label_col)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"`{id_col}` {id_type}, code string, error long, label_error long"), []
    start = np.array([r["vector"] for r in first], np.int64)
    width = start.shape[1] // PARTS
    books = [start[:, p * width:(p + 1) * width].copy() for p in range(PARTS)]
    blocks = sorted_blocks(rows, width, block_rows)
    for _ in range(rounds):
        for row in entry_sums(blocks, books).collect():  # at most one row for each codebook entry
            books[row["part"]][row["entry"]] = [t // row["count"] for t in row["total"]]
    digits = F.lower(F.lpad(F.hex("entry"), 2, "0"))
    codes = part_codes(blocks, books).groupBy("row").agg(
        *[F.max(F.when(F.col("part") == p, digits)).alias(f"code{p}") for p in range(PARTS)],
        *[F.max(F.when(F.col("part") == p, F.col("error"))).alias(f"error{p}") for p in range(PARTS)])
    codes = codes.select("row", F.concat(*[f"code{p}" for p in range(PARTS)]).alias("code"),
                         sum((F.col(f"error{p}") for p in range(1, PARTS)), F.col("error0")).alias("error"))
    labelled = rows.select("row", "id", "label").join(codes, "row").transform(materialize, "vector_codes")
    errors = labelled.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).transform(materialize, "label_errors")
    return (labelled.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), "code", "error", "label_error")), books


def vector_code_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, how much it loses, and a digest of the codebooks."""
    codes, books = compress_vectors(table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return codes.withColumn("codebooks_sha256", F.lit(digest))
