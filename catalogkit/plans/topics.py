"""Jobs over the Q&A posts: ingest, topic popularity, co-occurrence, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.functions.tags import tag_list
from catalogkit.operators import topics
from catalogkit.session import scratch_path
from catalogkit.sources.tables import POSTS_SCHEMA, table_path

# Distinct questions and their distinct tags, in DuckDB SQL.
QUESTION_TAGS_SQL = """
WITH q AS (SELECT DISTINCT * FROM posts WHERE post_type_id = 1),
qt AS (
  SELECT DISTINCT q.*, t.tag
  FROM q, LATERAL (SELECT unnest(regexp_extract_all(q.tags, '<([^<>]*)>', 1)) AS tag) t
)
"""


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(POSTS_SCHEMA).parquet(table_path(base_dir, "posts"))


def posts_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts with a declared schema, repeated extractions collapsed, tags as a list.

    Writes the posts table and returns it read back.
    """
    posts = topics.distinct_posts(_posts(spark, base_dir)).withColumn("tags", tag_list("tags"))
    out_dir = out_dir or scratch_path(spark, "posts")
    posts.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


TOPIC_POPULARITY_SQL = QUESTION_TAGS_SQL + """
SELECT tag, count(*) AS question_count, CAST(sum(coalesce(view_count, 0)) AS BIGINT) AS view_sum,
       CAST(sum(coalesce(score, 0)) AS BIGINT) AS score_sum,
       CAST(sum(coalesce(answer_count, 0)) AS BIGINT) AS answer_sum,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS popularity_rank
FROM qt GROUP BY tag
"""


def topic_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topics ranked by questions carrying them, with summed views, scores, answers."""
    return topics.popularity(topics.questions(_posts(spark, base_dir),
                                              ["view_count", "score", "answer_count"]))


def frequent_topic_sets(spark: SparkSession, base_dir: str, min_support: float = 0.005) -> DataFrame:
    """All topic sets on at least ``min_support`` of the tagged questions."""
    return topics.frequent_sets(topics.baskets(topics.questions(_posts(spark, base_dir), ["tags"])),
                                min_support)


def topic_association_rules(spark: SparkSession, base_dir: str, min_support: float = 0.005,
                            min_confidence: float = 0.2) -> DataFrame:
    """Rules 'topics A imply topic c' with support, confidence and lift."""
    return topics.association_rules(topics.baskets(topics.questions(_posts(spark, base_dir), ["tags"])),
                                    min_support, min_confidence)


POSTS_MONTHLY_TOPIC_TREND_SQL = QUESTION_TAGS_SQL + """,
m AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS total FROM q GROUP BY 1)
SELECT CAST(date_trunc('month', qt.created_at) AS DATE) AS month, tag, count(*) AS question_count,
       count(*) / any_value(m.total) AS month_share
FROM qt JOIN m ON CAST(date_trunc('month', qt.created_at) AS DATE) = m.month
GROUP BY 1, 2
"""


def posts_monthly_topic_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions per topic per month and the topic's share of that month."""
    return topics.month_trend(topics.questions(_posts(spark, base_dir), ["created_at"]))


UNANSWERED_TOPIC_REPORT_SQL = QUESTION_TAGS_SQL + """,
a AS (SELECT DISTINCT * FROM posts WHERE post_type_id = 2),
pairs AS (SELECT DISTINCT post_id, tag FROM qt),
ans AS (SELECT pairs.tag, count(*) AS answer_rows FROM a JOIN pairs ON a.parent_id = pairs.post_id GROUP BY 1)
SELECT qt.tag, count(*) AS questions, count(*) FILTER (WHERE answer_count = 0) AS unanswered,
       CAST(coalesce(any_value(ans.answer_rows), 0) AS BIGINT) AS answer_rows
FROM qt LEFT JOIN ans ON qt.tag = ans.tag GROUP BY qt.tag
"""


def unanswered_topic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: questions, unanswered questions and answers present."""
    posts = _posts(spark, base_dir)
    return topics.unanswered(topics.questions(posts, ["post_id", "answer_count"]),
                             topics.answers(posts, ["parent_id"]))


ANSWER_LATENCY_BY_TOPIC_SQL = QUESTION_TAGS_SQL + """,
a AS (SELECT DISTINCT * FROM posts WHERE post_type_id = 2),
f AS (SELECT parent_id, min(created_at) AS first_at FROM a GROUP BY parent_id)
SELECT tag, count(*) AS questions, count(f.first_at) AS answered,
       avg((epoch_us(f.first_at) - epoch_us(qt.created_at)) / 3600000000.0) AS mean_hours
FROM qt LEFT JOIN f ON f.parent_id = qt.post_id GROUP BY tag
"""


def answer_latency_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: answered questions and the mean hours to the first answer."""
    posts = _posts(spark, base_dir)
    return topics.answer_latency(topics.questions(posts, ["post_id", "created_at"]),
                                 topics.answers(posts, ["parent_id", "created_at"]))


APPROX_TOP_TAGS_SQL = QUESTION_TAGS_SQL + """
SELECT tag, count(*) AS approx_count FROM qt GROUP BY tag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM q)
"""


def approx_top_tags(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter topics: those on at least ``share`` of the questions."""
    return topics.heavy_hitters(topics.questions(_posts(spark, base_dir), ["tags"]), share)


POPULAR_QUESTIONS_BY_TOPIC_SQL = """
WITH q AS (SELECT post_id, max(view_count) AS view_count, max(score) AS score, min(title) AS title
           FROM posts WHERE post_type_id = 1 GROUP BY post_id),
t AS (SELECT DISTINCT post_id, unnest(regexp_extract_all(tags, '<([^<>]*)>', 1)) AS tag FROM posts WHERE post_type_id = 1),
top AS (SELECT tag, q.*, row_number() OVER (PARTITION BY tag ORDER BY view_count DESC NULLS LAST, score DESC NULLS LAST, post_id) AS position
        FROM t JOIN q USING (post_id) QUALIFY position <= 10),
s AS (SELECT post_id, max(score) AS score FROM posts WHERE post_type_id = 2 GROUP BY post_id),
a AS (SELECT DISTINCT p.parent_id, s.post_id, s.score FROM posts p JOIN s USING (post_id) WHERE p.post_type_id = 2
      QUALIFY row_number() OVER (PARTITION BY p.parent_id ORDER BY s.score DESC NULLS LAST, s.post_id) = 1)
SELECT tag, CAST(position AS INTEGER) AS position, top.post_id, title, view_count, top.score,
       a.post_id AS best_answer_id, a.score AS best_answer_score
FROM top LEFT JOIN a ON a.parent_id = top.post_id
"""


def popular_questions_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most viewed questions of each topic with their best answer."""
    return topics.popular_questions(_posts(spark, base_dir))


TOPIC_KEYWORDS_SQL = """
WITH q AS (SELECT DISTINCT * FROM posts WHERE post_type_id = 1),
n AS (SELECT row_number() OVER () AS id, tags, concat_ws(' ', title, regexp_replace(body, '<[^>]*>', ' ', 'g')) AS text FROM q),
w AS (SELECT DISTINCT id, lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{Nd}]+'))) AS word FROM n),
t AS (SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^<>]*)>', 1)) AS tag FROM n),
nw AS (SELECT word, CAST(count(*) AS DOUBLE) AS w FROM w GROUP BY word),
nt AS (SELECT tag, CAST(count(*) AS DOUBLE) AS t FROM t GROUP BY tag),
b AS (SELECT tag, word, count(*) AS questions FROM t JOIN w USING (id) GROUP BY tag, word),
s AS (
  SELECT tag, word, questions, n * (questions * n - t * w) * (questions * n - t * w) / (t * w * (n - t) * (n - w)) AS score
  FROM b JOIN nt USING (tag) JOIN nw USING (word), (SELECT CAST(count(*) AS DOUBLE) AS n FROM q) WHERE questions * n > t * w
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY score DESC, word) AS INTEGER) AS position, word, questions, score
FROM s QUALIFY position <= 10
"""


def topic_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words most typical of each topic's questions, compared with all questions."""
    return topics.typical_words(_posts(spark, base_dir))
