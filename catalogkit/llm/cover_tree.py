"""Exact search for the largest inner products, with two cover trees searched together.

Queries and vectors are dealt into blocks, and every block of queries meets
every block of vectors in one task. There each side forms a tree whose nodes
know their centre and the largest distance from it to anything below. For a
pair of nodes these bound every inner product between them; a pair is dropped
if that bound is below the worst k-th best score of the queries in the node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogkit.llm.corpus import table
from catalogkit.operators.common import materialize

TOP = 20
BLOCK_ROWS = 8_192
LEAF_ROWS = 64
# Queries whose products with a leaf's vectors are held at once.
QUERIES_AT_ONCE = 1_024


class Node(NamedTuple):
    """Rows ``low`` to ``high`` in the tree's order, all within ``radius`` of ``centre``."""

    low: int
    high: int
    centre: np.ndarray
    size: float
    radius: float
    below: tuple[Node, ...]


def cover_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """A tree over the rows and their order in it.

    Each node's children cover its rows with balls of at most half its radius
    and stand more than that apart. Where such balls would hold fewer rows than a
    leaf on average, as in high dimensions, a node stays a leaf.
    """
    order: list[int] = []

    def node(rows: np.ndarray, centre: np.ndarray) -> Node:
        distance = np.linalg.norm(vectors[rows] - centre, axis=1)
        radius, low, below = float(distance.max()), len(order), ()
        if len(rows) > LEAF_ROWS and radius > 0:
            owner, nearest, centres = np.zeros(len(rows), dtype=int), distance, [centre]
            while nearest.max() > radius / 2 and len(centres) <= len(rows) // LEAF_ROWS:
                centres.append(vectors[rows[nearest.argmax()]])
                distance = np.linalg.norm(vectors[rows] - centres[-1], axis=1)
                owner = np.where(distance < nearest, len(centres) - 1, owner)
                nearest = np.minimum(nearest, distance)
            if nearest.max() <= radius / 2:
                below = tuple(node(rows[owner == i], c) for i, c in enumerate(centres) if (owner == i).any())
        if not below:
            order.extend(rows)
        return Node(low, len(order), centre, float(np.linalg.norm(centre)), radius, below)

    root = node(np.arange(len(vectors)), vectors[0])
    return root, np.array(order)


def top_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """(query id, id, score) of each query's best rows but those with its own id; ties go to smaller ids."""
    query_root, order = cover_tree(queries)
    queries, query_ids = queries[order], query_ids[order]
    root, order = cover_tree(vectors)
    vectors, ids = vectors[order], ids[order]
    scores = np.full((len(queries), top), -np.inf)
    found = np.full((len(queries), top), np.iinfo(np.int64).max)
    # Sums of whole numbers are exact in floating point below 2**53.
    exact = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] < 2 ** 53
    whole = None if exact else (queries.astype(np.int64), vectors.astype(np.int64))

    def bound(q: Node, v: Node) -> float:
        return (float(q.centre @ v.centre) + q.size * v.radius + v.size * q.radius + q.radius * v.radius) * (1 + 1e-9) + 1e-6

    def keep_best(own: slice, other: slice) -> None:
        products = queries[own] @ vectors[other].T if exact else whole[0][own] @ whole[1][other].T
        products = np.where(query_ids[own, None] == ids[other], -np.inf, products)
        least = scores[own, -1]
        if products.shape[1] > top:
            least = np.maximum(least, np.partition(products, -top, axis=1)[:, -top])
        query, column = np.nonzero(products >= least[:, None])
        if len(query):
            of = np.append(np.repeat(np.arange(len(products)), top), query)
            s = np.append(scores[own], products[query, column])
            n = np.append(found[own], ids[other][column])
            order = np.lexsort((n, -s, of))
            best = order[np.searchsorted(of[order], np.arange(len(products)))[:, None] + np.arange(top)]
            scores[own], found[own] = s[best], n[best]

    todo = [(bound(query_root, root), query_root, root)]
    while todo:
        most, q, v = todo.pop()
        if most < scores[q.low:q.high, -1].min():
            continue
        if not q.below and not v.below:
            for low in range(q.low, q.high, QUERIES_AT_ONCE):
                keep_best(slice(low, min(low + QUERIES_AT_ONCE, q.high)), slice(v.low, v.high))
        else:
            down_v = bool(v.below) and (not q.below or v.radius >= q.radius)
            pairs = [(q, x) for x in v.below] if down_v else [(x, v) for x in q.below]
            todo += sorted(((bound(*p), *p) for p in pairs), key=lambda x: x[0])  # the most promising pair is next
    kept = np.isfinite(scores)
    return np.repeat(query_ids, kept.sum(1)), found[kept], scores[kept]


def nearest_by_product(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       top: int = TOP, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows (query_id, rank, id, score): the ``top`` best other rows for each query row.

    ``vectors`` holds arrays of whole numbers; the score is their inner product.
    Ties go to the smaller id, and all rows are returned if there are fewer.
    Rows without an id, a vector or all of its components take no part, and
    vectors of unlike lengths aren't compared. Of rows that share an id, the one
    with the largest vector counts. Other columns are ignored.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("is_query"))
            .where("id is not null and size(v) > 0 and not exists(v, x -> x is null)")
            .groupBy("id").agg(F.max("v").alias("v"), F.first("is_query").alias("is_query")).transform(materialize, "vectors"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // block_rows) or 1, -(-asked // block_rows) or 1
    hashed = F.xxhash64("id")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    sides = (rows.select("id", "v", F.lit(False).alias("asks"), F.pmod(hashed, F.lit(blocks)).alias("block"),
                         every(query_blocks).alias("query_block"))
             .union(rows.where("is_query").select("id", "v", F.lit(True), every(blocks),
                                                  F.pmod(hashed, F.lit(query_blocks)))))

    def search(group: pa.Table) -> pa.Table:
        asks, ids = (group.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "id"))
        v = group.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.any() and not asks.all():
            query, found, score = top_products(v[asks], ids[asks], v[~asks], ids[~asks], top)
        else:
            query = found = score = np.empty(0)
        return pa.table({"query_id": pa.array(query.astype(np.int64)), "id": pa.array(found.astype(np.int64)), "score": pa.array(score.astype(np.int64))})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (sides.groupBy("block", "query_block", F.size("v").alias("length")).applyInArrow(search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_vector_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty closest other vectors for every twentieth one, by components in 64ths."""
    vectors = table(spark, sf_dir, "embeddings")
    usable = F.expr("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return nearest_by_product(vectors.where(usable).select("vec_id", whole.alias("embedding")), F.col("vec_id") % 20 == 0)
