"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from catalogkit.plans import feed, lookups, topics, warehouse
from tests.frames import assert_same_rows

JOBS = [(feed, "feed_profile"), (feed, "unknown_maker_clusters"), (warehouse, "company_price_rank"),
        (warehouse, "sorted_catalog_export"), (lookups, "budget_range_extremes"),
        (topics, "frequent_topic_sets")]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_same_rows_for_any_partition_count(spark, data_root, module, name):
    folder = f"{data_root}/sf0.001"
    results = []
    for partitions in ("1", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(getattr(module, name)(spark, folder).toPandas())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(results[0], results[1])
