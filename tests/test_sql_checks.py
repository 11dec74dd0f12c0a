"""Every job with a SQL statement of its result is compared with DuckDB.

Runs on the sf0.01 tables and on the small odd set (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from catalogkit.plans import feed, lookups, prices, topics, warehouse
from tests.conftest import duck_for
from tests.frames import assert_same_rows

CASES = [
    (feed, "feed_profile"), (feed, "remove_outliers"), (feed, "parse_failure_report"),
    (feed, "conflicting_versions_report"), (feed, "feed_arrival_lateness"),
    (feed, "describe_numeric_columns"), (feed, "value_counts_top"), (feed, "drop_incomplete_rows"),
    (feed, "fill_missing_defaults"), (feed, "feed_quality_by_source"), (feed, "pending_changes_report"),
    (warehouse, "star_detail_rejoin"), (warehouse, "star_constraint_check"),
    (warehouse, "avg_price_by_company"), (warehouse, "avg_price_by_type"),
    (warehouse, "top10_expensive_detailed"), (warehouse, "top10_cheapest_detailed"),
    (warehouse, "company_price_rank"), (warehouse, "company_rank_top10_selected"),
    (warehouse, "company_price_leaders"), (warehouse, "company_price_summary"),
    (warehouse, "cpu_model_price_report"), (warehouse, "price_histogram"),
    (warehouse, "group_price_extremes"), (warehouse, "keyed_sample_n"), (warehouse, "keyed_sample_fraction"),
    (warehouse, "product_text_search"), (warehouse, "sorted_catalog_export"), (warehouse, "price_page"),
    (lookups, "inventory_load_latest"), (lookups, "id_lookup_batch"), (lookups, "laptop_by_id"), (lookups, "probe_batch_hit_rates"),
    (lookups, "promotion_check"), (lookups, "promotion_pair_counts"), (lookups, "exact_price_find"),
    (lookups, "first_more_expensive"), (lookups, "budget_range_extremes"),
    (topics, "topic_popularity"), (topics, "posts_monthly_topic_trend"), (topics, "unanswered_topic_report"),
    (topics, "answer_latency_by_topic"), (topics, "approx_top_tags"),
    (feed, "feed_null_counts"), (feed, "feed_duplicate_report"), (warehouse, "laptop_price_vs_type_average"),
    (feed, "outlier_limits_comparison"), (feed, "laptop_price_history"), (warehouse, "best_value_laptops"),
    (topics, "popular_questions_by_topic"), (topics, "topic_keywords"),
    (prices, "laptop_price_index"), (prices, "peer_price_outliers"),
]

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, table_set, module, name):
    folder = f"{data_root}/{table_set}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {table_set} tables")
    actual = getattr(module, name)(spark, folder).toPandas()
    expected = duck_for(folder).sql(getattr(module, name.upper() + "_SQL")).df()
    assert sorted(expected.columns) == sorted(actual.columns)
    assert_same_rows(actual, expected[list(actual.columns)], rel=1e-9)


TIME_CASES = [(feed, "feed_arrival_lateness"), (topics, "answer_latency_by_topic"),
              (topics, "posts_monthly_topic_trend"), (feed, "conflicting_versions_report")]


@pytest.mark.parametrize("module,name", TIME_CASES, ids=[c[1] for c in TIME_CASES])
def test_time_results_do_not_depend_on_the_session_zone(spark, data_root, module, name):
    folder = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        actual = getattr(module, name)(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = duck_for(folder).sql(getattr(module, name.upper() + "_SQL")).df()
    assert_same_rows(actual, expected[list(actual.columns)], rel=1e-9)
