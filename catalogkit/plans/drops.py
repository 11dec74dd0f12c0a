"""Jobs over the shops' raw CSV files as they landed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.operators import matching, raw_drops, reports, star
from catalogkit.operators.common import materialize
from catalogkit.plans import etl
from catalogkit.session import scratch_path
from catalogkit.sources import store
from catalogkit.sources.tables import read_table


def raw_drop_quarantine(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Take in raw CSV files and list every record that can't be read, with the reason.

    Writes ``raw_catalog``, the records taken in, and ``quarantine``, the others
    with their header and fields, under ``out_root``.
    """
    out_root = (out_root or scratch_path(spark, "raw_drops")).rstrip("/")
    records = (raw_drops.drop_records(read_table(spark, base_dir, "csv_drops")).where("record_no > 0")
               .withColumn("reason", raw_drops.reject_reason()).transform(materialize, "drop_records"))
    raw_drops.catalog_rows(records.where("reason is null")).write.mode("errorifexists").parquet(f"{out_root}/raw_catalog")
    records.where("reason is not null").drop("undecodable").write.mode("errorifexists").parquet(f"{out_root}/quarantine")
    return spark.read.parquet(f"{out_root}/quarantine").select("drop_id", "record_no", "feed_file", "reason")


def catalog_schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that each source's files add, lack or fill with another type than declared."""
    records = raw_drops.drop_records(read_table(spark, base_dir, "csv_drops"))
    return raw_drops.schema_drift(records.transform(materialize, "drop_records"))


def csv_load_inferred(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw CSV files without a declared schema: one typed table of all their records.

    Each column gets the narrowest type that fits its values in every file. The
    table is written to ``out_dir``; the result lists its columns and types.
    """
    records = raw_drops.drop_records(read_table(spark, base_dir, "csv_drops")).transform(materialize, "drop_records")
    columns = raw_drops.inferred_columns(records).transform(materialize, "inferred_columns")
    schema = [(r["column_name"], r["inferred_type"]) for r in columns.orderBy("column_name").select("column_name", "inferred_type").collect()]
    (raw_drops.typed_records(records, schema).write.mode("errorifexists")
     .parquet(out_dir or scratch_path(spark, "inferred_catalog")))
    return columns


def monthly_drop_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the month's raw CSV files into the warehouse and list every laptop inserted or changed.

    Unreadable records and rejected laptops are set aside under ``root`` with their
    reasons, and the warehouse stands there too. Loading the same files again
    lists nothing.
    """
    root = (root or scratch_path(spark, "monthly_load")).rstrip("/")
    run = f"{root}/drops-{uuid.uuid4().hex}"
    raw_drop_quarantine(spark, base_dir, run)
    arrived = read_table(spark, base_dir, "csv_drops").select("drop_id", "received_at").distinct()
    rows = spark.read.parquet(f"{run}/raw_catalog").join(materialize(arrived, "join_side"), "drop_id")
    etl.ensure_warehouse(spark, base_dir, root)
    before = store.read_table(spark, root, "laptop")
    order = (*star.VERSION_ORDER, "drop_id")
    names = matching.vocabulary(read_table(spark, base_dir, "maker_names"))
    tables = etl.load_star(spark, base_dir, root, etl.atomized_catalog(rows, names, keep=list(order)), order)
    known = before.select("laptop_id", F.struct(*star.FACT_COLUMNS).alias("old"))
    loaded = (tables["laptop"].join(known, "laptop_id", "left")
              .where(~F.struct(*star.FACT_COLUMNS).eqNullSafe(F.col("old")))
              .withColumns({"action": F.when(F.col("old").isNull(), "inserted").otherwise("changed"),
                            "previous_price": F.col("old.price")}))
    detail = reports.star_detail(loaded, tables["cpu"], tables["gpu"], tables["screen_resolution"], ["action", "previous_price"])
    return detail.select("laptop_id", "action", "previous_price", "company", "product", "type_name", "inches", "opsys", "ram", "memory",
                         "weight_kg", "price", *reports.DIMENSION_DETAIL_COLUMNS)
