"""Prepares a corpus for training: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the table that the stage
before it left, and returns the next one. All but the last return documents with
the columns that they came with. ``sf_dir`` holds the tables that a stage may
need besides, such as the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm import exact_dedup, packing, secrets, simhash, toxicity
from catalogkit.llm.corpus import send_small_batches, table, unused_name
from catalogkit.llm.fragments import tokenizer_text
from catalogkit.operators.common import materialize


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with unique row numbers, and the name of their column.

    Documents may share a doc_id or lack one. The rows are stored so that every
    reader sees the same numbers.
    """
    name = unused_name(docs, "row_number")
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered_documents"), name


def without(rows: DataFrame, dropped: DataFrame, number: str) -> DataFrame:
    """Numbered ``rows`` but those whose number stands in ``dropped``, without the numbers.

    The dropped numbers are stored first: Spark then knows how few they are and
    leaves the texts where they are.
    """
    dropped = materialize(dropped.select(number), "dropped_documents")
    return rows.join(dropped, number, "left_anti").select(*[F.col(f"`{c}`") for c in rows.columns if c != number])


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the toxicity classifier rejects."""
    send_small_batches(spark)
    model = toxicity.fit_on_tables(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, the one with the largest id."""
    rows, number = numbered(docs)
    copies = exact_dedup.exact_duplicates(rows.select(F.struct("doc_id", number).alias("place"), "text"), "place")
    return without(rows, copies.where("not kept").select(f"place.{number}"), number)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    send_small_batches(spark)
    rows, number = numbered(docs)
    groups = simhash.near_duplicates(rows.select(number, "text"), number).select(number, "component_id").transform(materialize, "near_copies")
    # Documents without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", number)
    kept = (groups.join(rows.select(number, "doc_id"), number)
            .groupBy("component_id").agg(F.min(place).alias("first")).select(f"first.{number}"))
    return without(rows, groups.join(kept, number, "left_anti"), number)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces keys, tokens and passwords by their kind, and counts the characters anew."""
    masked = secrets.mask_documents(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    send_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
