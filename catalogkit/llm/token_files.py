"""Token counts of the documents in flat token files.

Training jobs store tokens as plain files of unsigned integers, documents one
after another with a separator id at the end of each, and no index. The files
are read in blocks, many at a time, each by one task that searches it for the
separator. A document may begin blocks before the one that it ends in; running
totals over the blocks of a file tell where it began and which one it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.operators.common import materialize

BLOCK_TOKENS = 1 << 22
# Tasks that the blocks are dealt to at most; each task reads its blocks one by one.
MOST_TASKS = 20_000


def separator_places(files: DataFrame, separator: int, token_type: str, block_tokens: int) -> DataFrame:
    """Rows (path, block, nth, start, end): a document that ends in a block, by the place of
    its separator. ``start`` is null for the first one, which may have begun earlier."""
    width = np.dtype(token_type).itemsize
    blocks = files.where(F.col("bytes") >= width).select(
        "path", F.explode(F.sequence(F.lit(0), F.expr(f"(bytes div {width} - 1) div {block_tokens}"))).alias("block"))
    tasks = max(1, min(blocks.count(), MOST_TASKS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                first = row["block"] * block_tokens
                with store.open_input_file(path) as source:
                    source.seek(first * width)
                    content = source.read(block_tokens * width)
                tokens = np.frombuffer(content, dtype=token_type, count=len(content) // width)
                ends = np.flatnonzero(tokens == separator) + first
                starts = pa.array(np.append(0, ends[:-1] + 1)[:len(ends)], pa.int64(), mask=np.arange(len(ends)) == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * len(ends), pa.string()), pa.array(np.full(len(ends), row["block"]), pa.int64()),
                     pa.array(np.arange(len(ends)), pa.int64()), starts, pa.array(ends, pa.int64())],
                    names=["path", "block", "nth", "start", "end"])

    # A given number of partitions is kept: the rows are tiny, the blocks are not.
    return (blocks.repartition(tasks, "path", "block")
            .mapInArrow(scan, "path string, block long, nth long, start long, end long"))


def document_token_counts(files: DataFrame, separator: int, token_type: str = "<u2",
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Rows (path, document, start, n_tokens, complete), one per document.

    ``files`` has (path, bytes), each file once. ``document`` counts from 0 in
    each file; ``start`` is the place of its first token; the separator is not
    counted, so two separators in a row enclose a document of no tokens. Tokens
    after the last separator are a document with ``complete`` false. Part of a
    token at the end of a file is ignored. Empty files have no documents.
    """
    ends = separator_places(files, separator, token_type, block_tokens).transform(materialize, "separators")
    blocks = ends.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open"))
    begun = F.coalesce("start", "open")
    complete = ends.join(before, ["path", "block"]).select(
        "path", (F.col("before") + F.col("nth")).alias("document"), begun.alias("start"),
        (F.col("end") - begun).alias("n_tokens"), F.lit(True).alias("complete"))
    read = blocks.groupBy("path").agg(F.sum("n").alias("n"), (F.max("last") + 1).alias("next"))
    rest = files.join(read, "path", "left").withColumn("start", F.coalesce("next", F.lit(0).cast("long")))
    tokens = F.expr(f"bytes div {np.dtype(token_type).itemsize}")
    return complete.union(rest.where(tokens > F.col("start")).select(
        "path", F.coalesce("n", F.lit(0)).alias("document"), "start", (tokens - F.col("start")).alias("n_tokens"), F.lit(False).alias("complete")))
