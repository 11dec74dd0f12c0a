"""Results hold when no side may be broadcast, and when one key holds a third of the rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from catalogkit.operators import reports
from catalogkit.plans import feed, lookups, topics, warehouse
from tests.conftest import duck_for
from tests.frames import assert_same_rows

SHUFFLE_ONLY = [
    (feed, "pending_changes_report"), (feed, "feed_quality_by_source"), (warehouse, "company_price_rank"),
    (warehouse, "company_price_leaders"), (warehouse, "star_constraint_check"),
    (warehouse, "laptop_price_vs_type_average"), (lookups, "id_lookup_batch"),
    (lookups, "probe_batch_hit_rates"), (lookups, "exact_price_find"), (lookups, "first_more_expensive"),
    (lookups, "budget_range_extremes"), (topics, "topic_popularity"), (topics, "posts_monthly_topic_trend"),
]


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("module,name", SHUFFLE_ONLY, ids=[c[1] for c in SHUFFLE_ONLY])
def test_shuffle_joins_give_the_same_rows(spark, data_root, no_broadcast, module, name):
    folder = f"{data_root}/sf0.001"
    actual = getattr(module, name)(spark, folder).toPandas()
    expected = duck_for(folder).sql(getattr(module, name.upper() + "_SQL")).df()
    assert_same_rows(actual, expected[list(actual.columns)], rel=1e-9)


def test_ranks_of_a_group_that_spans_partitions(spark):
    # Made-up prices: one company with thousands of them, next to small ones.
    draw = random.Random(3)
    rows = [(i, "Wide" if i % 2 else f"C{i % 5}", draw.randint(1, 9000) / 4) for i in range(12000)]
    df = spark.createDataFrame(rows, "laptop_id long, company string, price double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = {r.laptop_id: r.price_rank for r in reports.price_rank(df).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    pdf = pd.DataFrame(rows, columns=["laptop_id", "company", "price"])
    expected = pdf.groupby("company")["price"].rank(method="min", ascending=False).astype(int)
    assert ranked == dict(zip(pdf.laptop_id, expected))


def test_rows_without_a_group_are_kept(spark):
    df = spark.createDataFrame([("A", 1.0), (None, 3.0), (None, 5.0)], "company string, price double")
    averages = reports.with_group_average(df, "company", "price", "mean").collect()
    assert sorted((r.price, r["mean"]) for r in averages) == [(1.0, 1.0), (3.0, 4.0), (5.0, 4.0)]
    assert sorted((r.price, r.price_rank) for r in reports.price_rank(df).collect()) == [(1.0, 1), (3.0, 2), (5.0, 1)]
    assert sorted(r.price for r in reports.group_top_rows(df, "company", "price").collect()) == [1.0, 5.0]
