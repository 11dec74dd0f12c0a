"""Global positions, keyed hashes and zone-free time conversions."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from catalogkit.functions.timeconv import instant_to_ntz, ntz_micros, ntz_to_instant
from catalogkit.operators.common import first_rows_with_position, with_position


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_position_independent_of_partitioning(spark, partitions):
    rows = [(i, float((i * 7919) % 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, price double").repartition(partitions)
    got = {r.id: r.position for r in with_position(df, [F.col("price").desc(), F.col("id")]).collect()}
    expected = {row[0]: n + 1 for n, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_page_of_positions(spark):
    rows = [(i, float(i % 17)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, price double")
    page = first_rows_with_position(df, [F.col("price").desc(), F.col("id")], 10, skip=30).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[30:40]
    assert [(r.id, r.position) for r in page] == [(e[0], 31 + n) for n, e in enumerate(expected)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_zone_free_times_round_trip(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00.25' AS t UNION ALL "
                       "SELECT timestamp_ntz'2026-11-01 01:30:00' UNION ALL SELECT timestamp_ntz'1969-12-31 23:00:00'")
        out = df.select("t", ntz_micros("t").alias("m"), instant_to_ntz(ntz_to_instant("t")).alias("back")).collect()
        assert [r.m for r in out] == [1772937000250000, 1793496600000000, -3600000000]
        assert all(r.back == r.t for r in out)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
