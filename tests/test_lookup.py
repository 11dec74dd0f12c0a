"""Lookups on small catalogs against brute-force answers."""

from __future__ import annotations

import itertools
import random

import pytest

from catalogkit.operators import lookup
from catalogkit.plans import lookups

# A made-up catalog: ids with repeated prices, and one id sent twice (the
# later line wins).
INVENTORY = [("101", 900, 1), ("102", 2000, 2), ("103", 400, 3), ("104", 900, 4), ("105", 2000, 5),
             ("106", 650, 6), ("106", 700, 7)]


def catalog(spark, rows=INVENTORY):
    return lookup.latest_catalog(spark.createDataFrame(rows, "Id string, Price long, line_no long"))


def brute_latest(rows):
    best = {}
    for i, p, line in rows:
        if i not in best or line > best[i][1]:
            best[i] = (p, line)
    return {i: p for i, (p, _) in best.items()}


def test_latest_catalog(spark):
    assert {r.Id: r.Price for r in catalog(spark).collect()} == brute_latest(INVENTORY)


def probes(spark, amounts):
    return spark.createDataFrame(list(enumerate(amounts)), "probe_id long, amount long")


def test_exact_first_above(spark):
    idx = lookup.price_index(catalog(spark))
    amounts = [900, 901, None, 0, 2000, 399, 400, 699]
    exact = {r.probe_id: r.match_key for r in lookup.exact_price(probes(spark, amounts), idx).collect()}
    above = {r.probe_id: (r.above_key, r.above_price) for r in lookup.first_above(probes(spark, amounts), idx).collect()}
    assert exact == {0: "101", 1: None, 2: None, 3: None, 4: "102", 5: None, 6: "103", 7: None}
    assert above[0] == ("102", 2000) and above[1] == ("102", 2000) and above[2] == (None, None)
    assert above[3] == ("103", 400) and above[4] == (None, None) and above[6] == ("106", 700)
    assert above[7] == ("106", 700)


def test_range_extremes(spark):
    idx = lookup.price_index(catalog(spark))
    ranges = [(500, 2000), (1000, 1500), (2000, 500), (None, 900), (900, 900), (0, 10_000), (400, None)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(ranges)],
                               "probe_id long, min_price long, max_price long")
    got = {r.probe_id: (r.cheapest_key, r.dearest_key) for r in lookup.range_extremes(df, idx).collect()}
    assert got == {0: ("106", "105"), 1: (None, None), 2: (None, None), 3: (None, None),
                   4: ("101", "104"), 5: ("103", "105"), 6: (None, None)}


def brute_promotion(prices, a):
    if a is None:
        return None, None, None
    single = sum(p == a for p in prices)
    pairs = sum(1 for x, y in itertools.combinations(range(len(prices)), 2) if prices[x] + prices[y] == a)
    any_pair = any(p + q == a for p in prices for q in prices)
    return single, pairs, single > 0 or any_pair


@pytest.mark.parametrize("seed", [1, 2])
def test_promotion_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(str(1000 + i), rnd.randint(5, 60), i) for i in range(40)]
    prices = list(brute_latest(rows).values())
    amounts = [rnd.randint(0, 130) for _ in range(60)] + [None, 10, 120]
    idx = lookup.price_index(catalog(spark, rows))
    got = {r.probe_id: (r.single_count, r.pair_count, r.has_match)
           for r in lookup.promotion_matches(probes(spark, amounts), idx).collect()}
    assert got == {i: brute_promotion(prices, a) for i, a in enumerate(amounts)}


@pytest.mark.parametrize("seed", [3, 4])
def test_asof_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"{rnd.randint(0, 99):03d}", rnd.randint(0, 50) * 10, i) for i in range(60)]
    latest = brute_latest(rows)
    amounts = [rnd.randint(-20, 520) for _ in range(80)]
    idx = lookup.price_index(catalog(spark, rows))
    got = {r.probe_id: (r.above_key, r.above_price) for r in lookup.first_above(probes(spark, amounts), idx).collect()}
    for i, a in enumerate(amounts):
        dearer = sorted((p, k) for k, p in latest.items() if p > a)
        assert got[i] == ((dearer[0][1], dearer[0][0]) if dearer else (None, None))


def test_uneven_prices(spark):
    # Made-up prices: 5,000 ordinary ones and one item at a billion.
    rows = [(f"{i:05d}", 100 + i, i) for i in range(5000)] + [("99999", 1_000_000_000, 5000)]
    idx = lookup.price_index(catalog(spark, rows))
    amounts = [0, 99, 100, 2500, 5098, 5099, 999_999_999, 1_000_000_000]
    above = {r.amount: r.above_price for r in lookup.first_above(probes(spark, amounts), idx).collect()}
    assert above == {0: 100, 99: 100, 100: 101, 2500: 2501, 5098: 5099, 5099: 1_000_000_000,
                     999_999_999: 1_000_000_000, 1_000_000_000: None}


@pytest.mark.parametrize("seed", [1, 2])
def test_sweep_over_many_partitions_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"{i:04d}", rnd.choice([5, 10_000, rnd.randint(0, 20_000)]), i) for i in range(400)]
    prices = sorted({p for _, p, _ in rows})
    amounts = spark.createDataFrame([(a,) for a in [*range(-10, 20_010, 7), 5, None, 5]], "x long")
    index = lookup.price_index(catalog(spark, rows))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        swept = lookup.price_sweep(amounts, index).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(swept) == len({*range(-10, 20_010, 7), 5, *prices})
    for row in swept:
        expected = (max((p for p in prices if p <= row.amount), default=None), min((p for p in prices if p >= row.amount), default=None),
                    min((p for p in prices if p > row.amount), default=None))
        assert tuple(entry and entry.price for entry in (row.below, row.at_or_above, row.above)) == expected


def test_pair_sums_over_many_blocks(spark):
    rnd = random.Random(8)
    rows = [(str(i), rnd.choice([rnd.randint(0, 9000), 1024, 2047, 2048]), i) for i in range(300)]
    amounts = [2048, 3071, 3072, 4094, 4096, *(rnd.randint(0, 18_000) for _ in range(60))]
    got = {r.amount: (r.single_count, r.pair_count, r.has_match) for r in lookup.promotion_matches(
        probes(spark, amounts), lookup.price_index(catalog(spark, rows))).collect()}
    assert got == {a: brute_promotion([p for _, p, _ in rows], a) for a in amounts}


def test_pair_sums_over_a_wide_price_range(spark):
    rows = [("1", 5, 1), ("2", 3_000_000_000, 2), ("3", 5, 3), ("4", 7, 4)]
    got = {r.amount: (r.single_count, r.pair_count, r.has_match) for r in lookup.promotion_matches(
        probes(spark, [3_000_000_005, 10, 14, 7, 1]), lookup.price_index(catalog(spark, rows))).collect()}
    assert got == {3_000_000_005: (0, 2, True), 10: (0, 1, True), 14: (0, 0, True), 7: (1, 0, True), 1: (0, 0, False)}


def test_single_ids_agree_with_the_batch_lookup(spark, tmp_path):
    rows = [(f"{i * 37 % 5000:04}", f"maker {i}", i) for i in range(5000)]
    catalog = lookups.write_id_table(spark.createDataFrame(rows, "Id string, Company string, Price long"), f"{tmp_path}/by_id")
    asked = ["0037", "37", "4999", " 0037", "", "x"]
    single = [lookups.lookup_by_id(catalog, i) for i in asked]
    assert "EqualTo(Id,0037)" in single[0]._jdf.queryExecution().toString()
    batch = lookup.lookup_ids(spark.createDataFrame([(i,) for i in asked], "requested_id string"), catalog, columns=["Company", "Price"])
    expected = {r.requested_id: (r.found, r.Company, r.Price) for r in batch.collect()}
    assert {r.requested_id: (r.found, r.Company, r.Price) for df in single for r in df.collect()} == expected
    assert sum(found for found, *_ in expected.values()) == 2
