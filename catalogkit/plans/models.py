"""Models over the warehouse and the posts: price, type, segments and tags.

Every model trains on a repeatable part of the rows (chosen by a keyed hash)
and reports on the held-out rest, so its quality can be checked on data it
did not see. Training is Spark ML (distributed over the partitions); the tag
recommender is plain Spark aggregates and joins.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogkit.operators import reports, topics
from catalogkit.operators.common import materialize
from catalogkit.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, holdout_flag, laptop_features
from catalogkit.sources.tables import read_table


def _detail(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = [read_table(spark, base_dir, t) for t in
              ("laptop_current", "cpu_current", "gpu_current", "screen_current")]
    return laptop_features(reports.star_detail(*tables))


def _encoders(categoricals: list[str]) -> list:
    stages = []
    for c in categoricals:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categoricals],
                                outputCols=[f"{c}_oh" for c in categoricals], handleInvalid="keep"))
    return stages


def price_regression_model(spark: SparkSession, base_dir: str, holdout: float = 0.2,
                           seed: int = 42) -> DataFrame:
    """Predict laptop price from its specification (gradient-boosted trees on log price).

    Returns every catalog laptop with its price, the predicted price and
    whether it was held out of training.
    """
    data = _detail(spark, base_dir).withColumns({
        "held_out": holdout_flag("laptop_id", holdout, seed), "label": F.log1p("price")})
    cats = CATEGORICAL_FEATURES + ["type_name"]
    pipeline = Pipeline(stages=_encoders(cats) + [
        VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_oh" for c in cats], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=seed)])
    model = pipeline.fit(data.where(~F.col("held_out")))
    return model.transform(data).select(
        "laptop_id", "company", "type_name", "price",
        F.expm1("prediction").alias("predicted_price"), "held_out")


def laptop_type_classifier(spark: SparkSession, base_dir: str, holdout: float = 0.2,
                           seed: int = 42) -> DataFrame:
    """Assign a laptop type from its specification and price (random forest).

    Trained on the typed rows outside the held-out share; returns every
    laptop with its recorded type, the predicted type and the split.
    """
    data = _detail(spark, base_dir).withColumns({
        "held_out": holdout_flag("laptop_id", holdout, seed), "log_price": F.log1p("price")})
    label = StringIndexer(inputCol="type_name", outputCol="label", handleInvalid="skip").fit(
        data.where(~F.col("held_out")))
    pipeline = Pipeline(stages=_encoders(CATEGORICAL_FEATURES) + [
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["log_price"] + [f"{c}_oh" for c in CATEGORICAL_FEATURES],
                        outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=10,
                               seed=seed)])
    model = pipeline.fit(label.transform(data.where(~F.col("held_out"))))
    scored = model.transform(data)
    names = F.array(*[F.lit(v) for v in label.labels])
    return scored.select("laptop_id", "type_name",
                         F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_type"),
                         "held_out")


def price_kmeans_segments(spark: SparkSession, base_dir: str, k: int = 6, seed: int = 42) -> DataFrame:
    """Segment laptops by price and specification with k-means on scaled features.

    Returns each laptop with its segment and the segment's mean price.
    """
    data = _detail(spark, base_dir).withColumn("log_price", F.log1p("price"))
    cols = ["log_price", "ram_gb", "inches", "weight_kg", "cpu_ghz", "storage_gb", "pixels_m"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40)])
    scored = pipeline.fit(data).transform(data)
    means = scored.groupBy("segment").agg(F.avg("price").alias("segment_mean_price"),
                                          F.count(F.lit(1)).alias("segment_size"))
    return (scored.join(means, "segment")
            .select("laptop_id", "company", "type_name", "price", F.col("segment").cast("int"),
                    "segment_mean_price", "segment_size"))


def question_words(q: DataFrame) -> DataFrame:
    """Distinct lower-case words of each question's title and body (markup removed)."""
    text = F.lower(F.concat_ws(" ", F.col("title"), F.regexp_replace("body", "<[^>]*>", " ")))
    words = F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{N}+#.-]+"),
                                      lambda w: w != ""))
    return q.select("post_id", F.explode(words).alias("word"))


def tag_recommendation(spark: SparkSession, base_dir: str, top: int = 3, holdout: float = 0.2,
                       shrinkage: float = 50.0, min_lift: float = 1.5,
                       min_z: float = 3.0, seed: int = 42) -> DataFrame:
    """Suggest tags for held-out questions from their title and body.

    Training counts, over the other questions, how often each tag occurs and
    how often each word appears with it. A question's score for a tag is the
    tag's log prior plus, for each of its words, the log lift of the tag
    among questions with that word (positive lifts only). The tag's rate
    among a word's questions is shrunk toward the prior by ``shrinkage``
    pseudo-questions, and only lifts of at least ``min_lift`` that are also
    significant (a binomial z-score of at least ``min_z`` against the prior)
    count, so words spread evenly over the tags add nothing. The ``top``
    most common tags are always candidates, so a question without telling
    words still gets the likeliest tags. Returns the held-out questions with
    their real tags, the suggestions and the hits.
    """
    q = topics.questions(read_table(spark, base_dir, "posts")).where(F.col("tags").isNotNull())
    q = q.withColumn("held_out", holdout_flag("post_id", holdout, seed))
    train, test = q.where(~F.col("held_out")), q.where(F.col("held_out"))
    n_train = float(max(train.count(), 1))
    train_tags = train.select("post_id", F.explode("tag_list").alias("tag")).distinct()
    tag_prior = train_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_n")).withColumn(
        "prior", F.log(F.col("tag_n") / F.lit(n_train))).transform(materialize)
    common = [r["tag"] for r in tag_prior.orderBy(F.col("tag_n").desc(), "tag").limit(top).collect()]
    words = question_words(train)
    word_n = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_n"))
    pairs = words.join(train_tags, "post_id").groupBy("word", "tag").agg(F.count(F.lit(1)).alias("pair_n"))
    weights = (pairs.join(word_n, "word").join(tag_prior, "tag")
               .withColumn("_p", F.col("tag_n") / F.lit(n_train))
               .where((F.col("pair_n") - F.col("word_n") * F.col("_p"))
                      >= F.lit(min_z) * F.sqrt(F.col("word_n") * F.col("_p") * (1 - F.col("_p"))))
               .select("word", "tag", F.log((F.col("pair_n") + F.lit(shrinkage) * F.col("_p"))
                                            / (F.col("word_n") + F.lit(shrinkage)) / F.col("_p")).alias("w"))
               .where(F.col("w") >= F.lit(math.log(min_lift))))
    # Common words are on almost every question: the weights are stored, so that
    # Spark broadcasts them if small and else splits the rows of such a word.
    evidence = (question_words(test).join(materialize(weights, "join_side"), "word")
                .select("post_id", "tag", "w"))
    defaults = test.select("post_id", F.explode(F.array(*[F.lit(t) for t in common])).alias("tag"),
                           F.lit(0.0).alias("w"))
    scores = (evidence.unionByName(defaults).groupBy("post_id", "tag").agg(F.sum("w").alias("evidence"))
              .join(tag_prior.select("tag", "prior"), "tag")
              .withColumn("score", F.col("evidence") + F.col("prior")))
    ranked = scores.withColumn("_rank", F.row_number().over(
        Window.partitionBy("post_id").orderBy(F.col("score").desc(), F.col("tag")))).where(F.col("_rank") <= top)
    suggested = ranked.groupBy("post_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rank", "tag"))), lambda s: s["tag"]).alias(
            "suggested_tags"))
    return (test.select("post_id", F.col("tag_list").alias("tags")).join(suggested, "post_id", "left")
            .withColumn("suggested_tags", F.coalesce("suggested_tags", F.array().cast("array<string>")))
            .withColumn("hits", F.size(F.array_intersect("tags", "suggested_tags"))))
