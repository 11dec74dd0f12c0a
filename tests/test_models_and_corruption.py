"""Dirty-catalog generation and held-out quality of the models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from catalogkit.plans import models
from catalogkit.sources.tables import POSTS_SCHEMA


def test_price_model_beats_the_mean(spark, data_root):
    out = models.price_regression_model(spark, f"{data_root}/sf0.01")
    held = out.where("held_out")
    mean = out.where(~F.col("held_out")).agg(F.avg("price")).first()[0]
    err = held.agg(F.avg(F.abs(F.col("predicted_price") - F.col("price"))).alias("model"),
                   F.avg(F.abs(F.lit(mean) - F.col("price"))).alias("mean")).first()
    assert err["model"] < err["mean"]


def test_tag_suggestions_beat_chance(spark, data_root):
    out = models.tag_recommendation(spark, f"{data_root}/sf0.01")
    hit_rate = out.agg(F.avg((F.col("hits") > 0).cast("double"))).first()[0]
    assert hit_rate > 0.4
    assert out.where(F.size("suggested_tags") > 3).count() == 0


def test_segments_and_types_are_complete(spark, data_root):
    base = f"{data_root}/sf0.01"
    seg = models.price_kmeans_segments(spark, base, k=4)
    assert seg.select("segment").distinct().count() == 4
    assert seg.count() == spark.read.parquet(f"{base}/laptop_current.parquet").count()
    typed = models.laptop_type_classifier(spark, base)
    assert typed.where(F.col("predicted_type").isNull()).count() == 0
    held = typed.where("held_out")
    accuracy = held.agg(F.avg((F.col("type_name") == F.col("predicted_type")).cast("double"))).first()[0]
    majority = held.groupBy("type_name").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy > majority


def test_tag_recommender_reads_telling_words(spark, tmp_path):
    # Made-up questions: one word of each tells its tag, the rest are common to all.
    tags = ["r", "c#", "go", "ai", "sql", "pandas", "keras", "spark", "nlp", "plots", "trees", "stats"]
    rows = [(i, 1, None, datetime(2026, 1, 1), 0, 1, 0, None, f"<{tags[i % 12]}>", "How do I start", f"<p>A question on {tags[i % 12]} please</p>")
            for i in range(1200)]
    spark.createDataFrame(rows, POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    out = models.tag_recommendation(spark, str(tmp_path)).toPandas()
    common = max(sum(tags[i % 12] in chosen for i in out["post_id"]) for chosen in (tags[:3], tags[3:6], tags[6:9], tags[9:]))
    assert out["hits"].sum() > 0.95 * len(out) > 2 * common
