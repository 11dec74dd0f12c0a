"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths agree, then the hashes of their first
characters, then the hashes of all of their content. Each step costs more than
the one before and runs only for rows that the previous one left in a group:

1. rows whose length no other row has are told apart;
2. of the rest, those whose prefix hash no other row of that length has;
3. a second scan hashes the whole content of the rows still in a group, and
   rows with the same content hash are copies.

Reading a text costs more than hashing its first characters, so one scan stores
lengths and prefix hashes for the first two steps. The groups left after them are marked
in a bit table, so no text is ever shuffled. Two groups may share a bit; that
costs a full hash and changes no result. The table has 16 bits for each row, up to
2**28 bits: above some 100 million rows more and more texts are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm.corpus import ascii_lower, table
from catalogkit.operators.common import materialize

PREFIX_CHARS = 200
# 2**28 bits are at most 4 million rows of 64 bits, some 100 MB on each executor.
MOST_MARK_BITS = 28


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     every_digest: bool = False, most_mark_bits: int = MOST_MARK_BITS) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the largest id is kept. ``text_sha256`` is the
    digest of the normalised text; it is null where a text was told apart
    without it, unless ``every_digest`` asks for all of them.

    Rows that repeat both id and text count in ``group_size`` and get the same
    answer. A null id loses against any other; in a group of null ids only,
    all are kept. An empty table gives an empty result. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    content = ascii_lower(F.col("body"))
    length, prefix = F.octet_length("body"), F.xxhash64(ascii_lower(F.substring("body", 1, PREFIX_CHARS)))
    outlines = rows.select(length.alias("length"), prefix.alias("prefix")).transform(materialize, "text_outlines")
    mark_bits = min(most_mark_bits, 4 + outlines.count().bit_length())
    shared_lengths = outlines.groupBy("length").count().where("count > 1").select("length").transform(materialize, "shared_lengths")
    rows = rows.withColumn("bit", F.pmod(F.xxhash64(length, prefix), F.lit(1 << mark_bits)))
    marks = (outlines.join(shared_lengths, "length", "left_semi")
             .groupBy("length", "prefix").count().where("count > 1")
             .select(F.pmod(F.xxhash64("length", "prefix"), F.lit(1 << mark_bits)).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("marked")))
    crowded = F.expr("coalesce(shiftright(marked, int(bit & 63)) & 1, 0) = 1")
    digest = F.sha2(content.cast("binary"), 256)
    hashed = (rows.join(F.broadcast(marks), F.shiftright("bit", 6) == F.col("word"), "left")
              .select("id", crowded.alias("crowded"),
                      (digest if every_digest else F.when(crowded, digest)).alias("text_sha256"))
              .transform(materialize, "content_hashes"))
    groups = (hashed.where("crowded").groupBy("text_sha256")
              .agg(F.max("id").alias("largest"), F.count(F.lit(1)).alias("size"))
              .where("size > 1").withColumnRenamed("text_sha256", "group_sha256")
              # Stored, so that Spark can split a join task that a large group fills.
              .transform(materialize, "content_groups"))
    # Rows told apart early get a key of their own: as nulls they would all
    # meet in one task of the join.
    key = F.coalesce("text_sha256", F.concat(F.lit("id "), F.col("id").cast("string")), F.lit("no id"))
    keep_id = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("largest"))
    return (hashed.join(groups, key == F.col("group_sha256"), "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def exact_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_duplicates(table(spark, sf_dir, "documents"), every_digest=True)
