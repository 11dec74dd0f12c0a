"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import numpy as np
import pandas as pd

from catalogkit.operators import topics as topic_ops
from catalogkit.plans import feed, topics, warehouse


def test_distinct_products_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.TypeName: r.approx_products for r in feed.approx_distinct_products(spark, folder).collect()}
    rows = pd.read_parquet(f"{folder}/laptop_feed.parquet", columns=["TypeName", "Product"])
    exact = rows.dropna(subset=["Product"]).groupby("TypeName", dropna=False)["Product"].nunique()
    for type_name, n in exact.items():
        key = None if pd.isna(type_name) else type_name
        assert abs(got[key] - n) <= 0.05 * n


def test_price_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.type_name: (r.p50, r.p90) for r in warehouse.approx_price_quantiles(spark, folder).collect()}
    prices = pd.read_parquet(f"{folder}/laptop_current.parquet", columns=["type_name", "price"])
    for type_name, group in prices.groupby("type_name"):
        ordered = np.sort(group.price.to_numpy())
        n = len(ordered)
        for q, estimate in zip((0.5, 0.9), got[type_name]):
            ranks = np.nonzero(ordered == estimate)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n


def test_heavy_hitter_tags_cover_the_threshold(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.tag: r.approx_count for r in topics.approx_top_tags(spark, folder).collect()}
    questions = topic_ops.questions(spark.read.parquet(f"{folder}/posts.parquet"), ["tags"])
    n = questions.count()
    exact = {r.tag: r["count"] for r in topic_ops.question_tags(questions).groupBy("tag").count().collect()}
    assert {t for t, c in exact.items() if c >= 0.011 * n} <= set(got)
    assert all(exact[t] >= 0.009 * n and abs(c - exact[t]) <= 0.001 * n for t, c in got.items())
