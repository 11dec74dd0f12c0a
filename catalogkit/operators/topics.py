"""Topic analysis of Q&A posts: tag lists, popularity, co-occurring topic sets.

Questions are posts with ``post_type_id`` 1 and answers those with 2; a post
extracted twice appears as an exact repeated row and counts once. Tags come
from the ``<a><b>`` text of a question, each name once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.functions.tags import tag_list
from catalogkit.functions.timeconv import ntz_diff_micros
from catalogkit.operators.common import attach_summary, materialize
from catalogkit.operators.reports import top_n_per_group

QUESTION, ANSWER = 1, 2


def row_hash(df: DataFrame) -> Column:
    """SHA-256 of a whole row: equal rows, and only those, share it."""
    # By default JSON cuts times to milliseconds.
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    row = F.struct(*[F.col(c) for c in df.columns])
    return F.sha2(F.to_json(row, {"timestampFormat": exact, "timestampNTZFormat": exact}), 256)


def distinct_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Posts with exact repeated rows collapsed (rows that differ all stay).

    Rows are compared by a hash of the whole row, so the shuffle carries only
    the hash and the ``columns`` a job needs, not long bodies it never reads.
    """
    cols = columns or posts.columns
    return posts.select(*cols, row_hash(posts).alias("_row_hash")).distinct().drop("_row_hash")


def questions(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct question rows (``columns`` of them) with their ``tag_list``."""
    cols = columns if columns is None or "tags" in columns else [*columns, "tags"]
    q = distinct_posts(posts.where(F.col("post_type_id") == QUESTION), cols)
    return q.withColumn("tag_list", tag_list("tags"))


def answers(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return distinct_posts(posts.where(F.col("post_type_id") == ANSWER), columns)


def question_tags(q: DataFrame, *cols: str) -> DataFrame:
    """One row per (question, tag), carrying ``cols`` of the question."""
    return q.select(*cols, F.explode("tag_list").alias("tag"))


def rank_by_count(df: DataFrame, count: str, name: str) -> DataFrame:
    """``rank()`` by ``count`` descending: 1 + rows with a strictly greater count.

    The window runs over the distinct count values only, then joins back.
    """
    per_value = df.groupBy(count).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.col(count).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(count, (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1)
                             .cast("int").alias(name))
    return df.join(materialize(ranks, "join_side"), count)


def popularity(q: DataFrame) -> DataFrame:
    """Per tag: questions, summed views, scores and answers, and the rank."""
    per_tag = question_tags(q, "view_count", "score", "answer_count").groupBy("tag").agg(
        F.count(F.lit(1)).alias("question_count"),
        F.sum(F.coalesce("view_count", F.lit(0))).cast("bigint").alias("view_sum"),
        F.sum(F.coalesce("score", F.lit(0))).cast("bigint").alias("score_sum"),
        F.sum(F.coalesce("answer_count", F.lit(0))).cast("bigint").alias("answer_sum"))
    return rank_by_count(per_tag, "question_count", "popularity_rank").select(
        "tag", "question_count", "view_sum", "score_sum", "answer_sum", "popularity_rank")


def baskets(q: DataFrame) -> DataFrame:
    """Tag sets of questions whose tags are present (an empty set is a basket)."""
    return q.where(F.col("tags").isNotNull()).select(F.col("tag_list").alias("items"))


# Most (basket, item) pairs that one task mines.
PAIRS_PER_TASK = 500_000


def frequent_in_task(batches: Iterator[pd.DataFrame], min_support: float) -> Iterator[pd.DataFrame]:
    """The sets on at least ``min_support`` of a task's baskets, each with its rarest item there.

    ``batches`` have a row (basket, basket_count, item) for each item of a basket.
    """
    frames = list(batches)
    if not frames:
        return
    pairs = pd.concat(frames)
    baskets, first = np.unique(pairs["basket"], return_index=True)
    weights = pairs["basket_count"].to_numpy()[first].astype(float)
    # Slightly lower, so that rounding loses no set that just reaches the share.
    least = min_support * weights.sum() * (1 - 1e-9)
    codes, names = pd.factorize(pairs["item"])
    rarest_first = np.argsort(np.bincount(codes, pairs["basket_count"]), kind="stable")
    names, codes = names[rarest_first], np.argsort(rarest_first)[codes]
    found = []

    def extend(chosen: list[str], rows: np.ndarray, codes: np.ndarray) -> None:
        """Adds each frequent item to ``chosen``; ``rows`` and ``codes`` are the pairs that its baskets still offer."""
        counts = np.bincount(codes, weights[rows])
        offered = counts[codes] >= least
        rows, codes = rows[offered], codes[offered]
        for code in np.unique(codes):
            found.append([*chosen, names[code]])
            holds = np.zeros(len(weights), dtype=bool)
            holds[rows[codes == code]] = True
            rest = holds[rows] & (codes > code)
            if rest.any():
                extend(found[-1], rows[rest], codes[rest])

    extend([], np.searchsorted(baskets, pairs["basket"]), codes)
    yield pd.DataFrame({"items": found, "rarest": [items[0] for items in found]})


def frequent_sets(basket_df: DataFrame, min_support: float = 0.005, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every tag set on at least ``min_support`` of the baskets, with its support.

    Equal baskets are stored as one row with their number. A set that reaches the
    share overall reaches it in some task's part of them, so each task lists the sets
    frequent in its part, and a second pass counts the listed sets over all
    baskets. A set is looked up by its rarest item, so an item on a third of the
    baskets meets few sets. Empty baskets count in the shares; without any basket
    there is no set. The parts should hold many times ``1 / min_support`` baskets, or
    rare sets are listed, too.
    """
    counted = (basket_df.groupBy(F.array_sort("items").alias("items")).agg(F.count(F.lit(1)).alias("basket_count"))
               .transform(materialize, "baskets"))
    total, pairs = counted.agg(F.coalesce(F.sum("basket_count"), F.lit(0)), F.coalesce(F.sum(F.size("items")), F.lit(0))).first()
    parts = counted.repartition(pairs // pairs_per_task + 1, "items").withColumn("basket", F.monotonically_increasing_id())
    listed = (parts.select("basket", "basket_count", F.explode("items").alias("item"))
              .mapInPandas(lambda batches: frequent_in_task(batches, min_support), "items array<string>, rarest string")
              .groupBy(F.array_sort("items").alias("set")).agg(F.min("rarest").alias("item"))
              .transform(materialize, "listed_sets"))
    held = (counted.select("items", "basket_count", F.explode("items").alias("item")).join(listed, "item")
            .where(F.size(F.array_except("set", "items")) == 0))
    return (held.groupBy(F.col("set").alias("items")).agg(F.sum("basket_count").alias("basket_count"))
            .where(F.col("basket_count") >= F.lit(min_support * total))
            .select("items", F.size("items").cast("int").alias("item_count"), "basket_count",
                    (F.col("basket_count") / F.lit(float(total))).alias("support")))


def association_rules(basket_df: DataFrame, min_support: float = 0.005,
                      min_confidence: float = 0.2) -> DataFrame:
    """Rules 'A implies c' with support, confidence and lift from the frequent sets.

    Every part of a frequent set is frequent, so the counts of A and c stand in the same table.
    """
    sets = frequent_sets(basket_df, min_support).transform(materialize, "frequent_sets")
    rules = (sets.where("item_count > 1").select("items", "basket_count", "support", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_except("items", F.array("consequent"))))
    given = sets.select(F.col("items").alias("antecedent"), F.col("basket_count").alias("given_count"))
    single = sets.where("item_count = 1").select(F.col("items")[0].alias("consequent"), F.col("support").alias("usual"))
    return (rules.join(given, "antecedent").join(single, "consequent")
            .withColumn("confidence", F.col("basket_count") / F.col("given_count"))
            .where(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", "support", "confidence", (F.col("confidence") / F.col("usual")).alias("lift")))


def month_trend(q: DataFrame) -> DataFrame:
    """Questions per (month, tag) and the share of the month's questions."""
    month = F.to_date(F.date_trunc("month", "created_at"))
    dated = q.withColumn("month", month)
    per_month = dated.groupBy("month").agg(F.count(F.lit(1)).alias("_month_total"))
    per_tag = question_tags(dated, "month").groupBy("month", "tag").agg(
        F.count(F.lit(1)).alias("question_count"))
    return (per_tag.join(materialize(per_month, "join_side"), "month")
            .select("month", "tag", "question_count",
                    (F.col("question_count") / F.col("_month_total")).alias("month_share")))


def unanswered(q: DataFrame, a: DataFrame) -> DataFrame:
    """Per tag: questions, those with answer_count 0, and answers in the extract."""
    per_tag = question_tags(q, "answer_count").groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("answer_count") == 0).alias("unanswered"))
    pairs = question_tags(q, "post_id").distinct()
    # Answers are counted per question first, so a question with very many
    # answers is one row in the join.
    per_question = a.groupBy(F.col("parent_id").alias("post_id")).agg(F.count(F.lit(1)).alias("_answers"))
    answer_rows = (per_question.join(pairs, "post_id").groupBy("tag")
                   .agg(F.sum("_answers").alias("answer_rows")))
    return (per_tag.join(answer_rows, "tag", "left")
            .select("tag", "questions", "unanswered",
                    F.coalesce("answer_rows", F.lit(0)).cast("bigint").alias("answer_rows")))


def answer_latency(q: DataFrame, a: DataFrame) -> DataFrame:
    """Per tag: questions, answered questions and mean hours to the first answer."""
    first = a.groupBy(F.col("parent_id").alias("post_id")).agg(F.min("created_at").alias("_first"))
    timed = q.join(first, "post_id", "left").withColumn(
        "_hours", ntz_diff_micros("created_at", "_first") / F.lit(3_600_000_000.0))
    return question_tags(timed, "_first", "_hours").groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"), F.count("_first").alias("answered"),
        F.avg("_hours").alias("mean_hours"))


def heavy_hitters(q: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags on at least ``share`` of the questions, with their counts.

    The counts are exact (partial aggregation per task keeps one counter per
    tag per task), which is within any allowed error of an approximate count.
    """
    n = q.count()
    per_tag = question_tags(q).groupBy("tag").agg(F.count(F.lit(1)).alias("approx_count"))
    return per_tag.where(F.col("approx_count") >= F.lit(share * n))


def popular_questions(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per tag, the ``n`` most viewed questions with their best answer.

    Extracts of the same post may differ: it has all their tags and parents,
    their greatest numbers and the first of their titles.
    """
    q = (posts.where(F.col("post_type_id") == QUESTION).groupBy("post_id")
         .agg(F.max("view_count").alias("view_count"), F.max("score").alias("score"), F.min("title").alias("title"),
              F.array_distinct(F.flatten(F.collect_set(tag_list("tags")))).alias("tag_list")))
    order = [F.desc_nulls_last("view_count"), F.desc_nulls_last("score"), F.col("post_id")]
    top = top_n_per_group(question_tags(q, "post_id", "title", "view_count", "score"), "tag", order, n)
    a = (posts.where(F.col("post_type_id") == ANSWER).groupBy("post_id")
         .agg(F.max("score").alias("score"), F.collect_set("parent_id").alias("parents")))
    best = (a.select(F.explode("parents").alias("post_id"), F.struct("score", (-F.col("post_id")).alias("id")).alias("answer"))
            .groupBy("post_id").agg(F.max("answer").alias("best")))
    return top.join(best, "post_id", "left").select(
        "tag", "position", "post_id", "title", "view_count", "score",
        (-F.col("best.id")).alias("best_answer_id"), F.col("best.score").alias("best_answer_score"))


# Longest runs of letters and decimal digits of any script.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def question_words() -> Column:
    """The lower-cased words of a post's title and body, each once; HTML tags in the body are no words."""
    text = F.concat_ws(" ", "title", F.regexp_replace("body", "<[^>]*>", " "))
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower))


def typical_words(posts: DataFrame, n: int = 10) -> DataFrame:
    """Each tag's ``n`` most typical words: tag, position, word, questions, score.

    A word is typical of a tag when its share of the tag's questions is greater than
    its share of all questions; ``score`` is the chi-squared statistic of the two.
    Only tags and words are shuffled, not the texts, and pairs are counted within tasks first.
    """
    # Repeated rows are dropped by their hash, as in ``distinct_posts``.
    q = (posts.where(F.col("post_type_id") == QUESTION)
         .select(tag_list("tags").alias("tag_list"), question_words().alias("words"), row_hash(posts).alias("_row_hash"))
         .distinct().transform(materialize, "question_words"))
    count = F.count(F.lit(1))
    # Doubles, as products of such counts can exceed 64 bits.
    total = F.lit(float(q.count()))
    tags = question_tags(q).groupBy("tag").agg(count.cast("double").alias("tagged"))
    words = q.select(F.explode("words").alias("word")).groupBy("word").agg(count.cast("double").alias("with_word"))
    pairs = question_tags(q, "words").select("tag", F.explode("words").alias("word")).groupBy("tag", "word").agg(count.alias("questions"))
    excess = total * F.col("questions") - F.col("tagged") * F.col("with_word")
    score = total * excess * excess / (F.col("tagged") * F.col("with_word") * (total - F.col("tagged")) * (total - F.col("with_word")))
    scored = (attach_summary(attach_summary(pairs, tags, ["tag"]), words, ["word"])
              .where(excess > 0).withColumn("score", score))
    best = Window.partitionBy("tag").orderBy(F.col("score").desc(), "word")
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
            .select("tag", "position", "word", "questions", "score"))
