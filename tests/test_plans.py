"""Plan checks: no cross products, no per-row Python, filters and columns pushed to scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from catalogkit.operators import lookup
from catalogkit.plans import feed, lookups, models, topics, warehouse

JOBS = [
    (feed, ["feed_profile", "company_correction_map", "nearest_valid_names", "name_correction_ratio",
            "remove_outliers", "parse_failure_report", "pending_changes_report", "conflicting_versions_report",
            "feed_arrival_lateness", "describe_numeric_columns", "value_counts_top", "drop_incomplete_rows",
            "fill_missing_defaults", "feed_quality_by_source", "maker_typo_rates", "approx_distinct_products",
            "feed_null_counts", "feed_duplicate_report"]),
    (warehouse, ["star_detail_rejoin", "star_constraint_check", "avg_price_by_company", "avg_price_by_type",
                 "top10_expensive_detailed", "top10_cheapest_detailed", "company_price_rank",
                 "company_rank_top10_selected", "company_price_leaders", "company_price_summary",
                 "cpu_model_price_report", "price_histogram", "group_price_extremes", "keyed_sample_n",
                 "keyed_sample_fraction", "product_text_search", "price_page", "approx_price_quantiles",
                 "laptop_price_vs_type_average"]),
    (lookups, ["id_lookup_batch", "probe_batch_hit_rates", "exact_price_find", "first_more_expensive",
               "budget_range_extremes"]),
    (topics, ["topic_popularity", "posts_monthly_topic_trend", "unanswered_topic_report",
              "answer_latency_by_topic", "approx_top_tags"]),
    (models, ["tag_recommendation"]),
]
CASES = [(m, n) for m, names in JOBS for n in names]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_no_cross_products_or_row_udfs(spark, data_root, module, name):
    text = plan_text(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in text]


def test_filters_and_columns_reach_the_scan(spark, data_root):
    base = f"{data_root}/sf0.001"
    text = plan_text(warehouse.product_text_search(spark, base))
    assert "StringContains(product,Pro)" in text
    assert "ReadSchema: struct<laptop_id:bigint,company:string,product:string,price:double>" in text
    text = plan_text(warehouse.avg_price_by_company(spark, base))
    assert "ReadSchema: struct<company:string,price:double>" in text
    text = plan_text(lookups.exact_price_find(spark, base))
    assert "EqualTo(kind,exact)" in text


def test_latest_line_limits_before_the_shuffle(spark, data_root):
    inventory = spark.read.parquet(f"{data_root}/sf0.001/inventory.parquet")
    tree = plan_text(lookup.latest_catalog(inventory)).split("\n\n")[0]
    below_exchange = tree[tree.index("Exchange"):]
    assert "WindowGroupLimit" in below_exchange
