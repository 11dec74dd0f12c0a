"""Declared schemas of the catalog's tables and a reader for table folders.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs, so the scan prunes the rest and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw catalog rows as the shops send them (CSV header names), plus the drop
# file, line and capture times recorded on arrival.
FEED_SCHEMA = _schema(
    ("laptop_ID", LongType()), ("Company", StringType()), ("Product", StringType()),
    ("TypeName", StringType()), ("Inches", DoubleType()), ("ScreenResolution", StringType()),
    ("Cpu", StringType()), ("Ram", StringType()), ("Memory", StringType()), ("Gpu", StringType()),
    ("OpSys", StringType()), ("Weight", StringType()), ("Price_euros", DoubleType()),
    ("feed_file", StringType()), ("feed_line", LongType()),
    ("listed_at", TimestampNTZType()), ("received_at", TimestampNTZType()),
)

FEED_CATALOG_COLUMNS = [f.name for f in FEED_SCHEMA.fields[:13]]

# The clean lookup catalog file: every field is text except the price.
INVENTORY_SCHEMA = _schema(
    ("Id", StringType()), ("Company", StringType()), ("Product", StringType()),
    ("TypeName", StringType()), ("Inches", StringType()), ("ScreenResolution", StringType()),
    ("Cpu", StringType()), ("Ram", StringType()), ("Memory", StringType()), ("Gpu", StringType()),
    ("OpSys", StringType()), ("Weight", StringType()), ("Price", LongType()), ("line_no", LongType()),
)

MAKER_NAMES_SCHEMA = _schema(("Valid_Company", StringType()))

CPU_SCHEMA = _schema(("cpu_id", LongType()), ("cpu_brand", StringType()),
                     ("cpu_model", StringType()), ("cpu_speed", StringType()))
GPU_SCHEMA = _schema(("gpu_id", LongType()), ("gpu_brand", StringType()), ("gpu_model", StringType()))
SCREEN_SCHEMA = _schema(("screen_id", LongType()), ("screen_size", StringType()),
                        ("screen_type", StringType()))
LAPTOP_SCHEMA = _schema(
    ("laptop_id", LongType()), ("cpu_id", LongType()), ("gpu_id", LongType()),
    ("screen_id", LongType()), ("company", StringType()), ("product", StringType()),
    ("type_name", StringType()), ("ram", StringType()), ("memory", StringType()),
    ("inches", DoubleType()), ("opsys", StringType()), ("weight_kg", DoubleType()),
    ("price", DoubleType()),
)

POSTS_SCHEMA = _schema(
    ("post_id", LongType()), ("post_type_id", IntegerType()), ("parent_id", LongType()),
    ("created_at", TimestampNTZType()), ("score", IntegerType()), ("view_count", LongType()),
    ("answer_count", IntegerType()), ("favorite_count", IntegerType()), ("tags", StringType()),
    ("title", StringType()), ("body", StringType()),
)

ID_PROBES_SCHEMA = _schema(("probe_id", LongType()), ("batch_id", LongType()),
                           ("requested_id", StringType()), ("asked_at", TimestampNTZType()))
PRICE_PROBES_SCHEMA = _schema(("probe_id", LongType()), ("kind", StringType()),
                              ("amount", LongType()), ("min_price", LongType()),
                              ("max_price", LongType()))

SCHEMAS = {
    "laptop_feed": FEED_SCHEMA,
    "inventory": INVENTORY_SCHEMA,
    "maker_names": MAKER_NAMES_SCHEMA,
    "cpu_current": CPU_SCHEMA,
    "gpu_current": GPU_SCHEMA,
    "screen_current": SCREEN_SCHEMA,
    "laptop_current": LAPTOP_SCHEMA,
    "posts": POSTS_SCHEMA,
    "id_probes": ID_PROBES_SCHEMA,
    "price_probes": PRICE_PROBES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))
