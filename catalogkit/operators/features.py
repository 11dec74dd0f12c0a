"""Numeric features of a laptop parsed from its specification text.

Used by the price, type and segment models. Every feature is a built-in
Spark expression over the detail columns (fact plus dimensions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.functions import parsing
from catalogkit.functions.keys import TWO_POW_32, key_hash

NUMERIC_FEATURES = ["ram_gb", "inches", "weight_kg", "cpu_ghz", "storage_gb", "ssd", "pixels_m"]
CATEGORICAL_FEATURES = ["company", "opsys", "cpu_brand", "cpu_family", "gpu_brand", "screen_type"]


def _storage_gb(memory: Column) -> Column:
    """Total storage in GB from text such as ``'256GB SSD +  1TB HDD'``."""
    parts = F.regexp_extract_all(memory, F.lit(r"([0-9.]+)\s*(GB|TB)"), 0)
    sizes = F.transform(parts, lambda p: F.when(
        p.endswith("TB"), F.regexp_extract(p, r"([0-9.]+)", 1).try_cast("double") * 1000)
        .otherwise(F.regexp_extract(p, r"([0-9.]+)", 1).try_cast("double")))
    return F.aggregate(sizes, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def laptop_features(detail: DataFrame) -> DataFrame:
    """Add the numeric and categorical model features to laptop detail rows."""
    pixels = F.split(F.col("screen_size"), "x")
    return detail.withColumns({
        "ram_gb": parsing.unit_whole_number("ram", "GB", null_as=None).cast("double"),
        "cpu_ghz": F.regexp_extract("cpu_speed", r"([0-9]+\.?[0-9]*)", 1).try_cast("double"),
        "storage_gb": _storage_gb(F.col("memory")),
        "ssd": F.col("memory").contains("SSD").cast("double"),
        "pixels_m": (F.element_at(pixels, 1).try_cast("double")
                     * F.element_at(pixels, 2).try_cast("double") / 1e6),
        "cpu_family": F.element_at(F.split(F.col("cpu_model"), " "), 1),
    }).na.fill(0.0, NUMERIC_FEATURES).na.fill("unknown", CATEGORICAL_FEATURES)


def holdout_flag(key: str, share: float = 0.2, seed: int = 42) -> Column:
    """True for a repeatable ``share`` of keys, used as the held-out set."""
    return key_hash(key, "holdout", seed) < F.lit(share * TWO_POW_32)
