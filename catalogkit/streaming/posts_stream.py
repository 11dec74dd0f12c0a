"""Streaming count of new questions per topic per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.operators.topics import row_hash
from catalogkit.functions.tags import tag_list
from catalogkit.functions.timeconv import instant_to_ntz, ntz_to_instant
from catalogkit.sources.tables import POSTS_SCHEMA
from catalogkit.sources import store
from catalogkit.streaming.feed_stream import newest_rows, run


def stream_posts(spark: SparkSession, landing: str) -> DataFrame:
    """Posts arriving as Parquet files under ``landing`` (a path or glob)."""
    return spark.readStream.schema(POSTS_SCHEMA).parquet(landing)


def daily_tag_counts_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                            table: str = "daily_tag_counts", trigger: dict | None = None) -> None:
    """Questions per (day, tag); each batch adds the counts that changed.

    A post extracted twice is the same row twice; rows are dropped as repeats
    by a hash of the whole row within a one-day watermark on ``created_at``,
    which also lets Spark drop the state of days that can no longer change.
    """
    posts = stream_posts(spark, landing)
    questions = posts.where(F.col("post_type_id") == 1).withColumn(
        "_row_hash", row_hash(posts))
    counted = (questions.withColumn("_event", ntz_to_instant("created_at"))
               .withWatermark("_event", "1 day")
               .dropDuplicatesWithinWatermark(["_row_hash"])
               .select(F.window("_event", "1 day").alias("w"), F.explode(tag_list("tags")).alias("tag"))
               .groupBy("w", "tag").agg(F.count(F.lit(1)).alias("questions"))
               .select(F.to_date(instant_to_ntz(F.col("w.start"))).alias("day"), "tag", "questions"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.add_part(batch, root, table, batch_id)

    run(counted.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, trigger)


def read_daily_tag_counts(spark: SparkSession, root: str, table: str = "daily_tag_counts") -> DataFrame:
    """Questions per (day, tag) as of the last batch."""
    return newest_rows(spark, root, table, ["day", "tag"])
