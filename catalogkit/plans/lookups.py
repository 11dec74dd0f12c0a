"""Lookups against the clean catalog file: by id, by exact price, as-of price, range, pair sums.

The catalog is the latest line of every ``Id``. Probes come in batches (a
table of questions), and every job returns one row per probe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.operators import lookup
from catalogkit.operators.common import materialize
from catalogkit.session import scratch_path
from catalogkit.sources.csv_files import read_inventory_csv
from catalogkit.sources.tables import INVENTORY_SCHEMA, read_table, table_path

LATEST_CATALOG_SQL = """
SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY Id ORDER BY line_no DESC) = 1
"""


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.latest_catalog(read_table(spark, base_dir, "inventory"))


def _price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-price summary of the catalog, written once for the lookups that reuse it."""
    return materialize(lookup.price_index(_catalog(spark, base_dir)), "price_index")


def _probes(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    return read_table(spark, base_dir, "price_probes").where(F.col("kind") == kind)


INVENTORY_LOAD_LATEST_SQL = LATEST_CATALOG_SQL


def inventory_load_latest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalog file with its declared schema, the later line winning per id.

    The result is written for lookups of single ids, see ``write_id_table``.
    Returns the written table.
    """
    raw = spark.read.schema(INVENTORY_SCHEMA).parquet(table_path(base_dir, "inventory"))
    latest = lookup.latest_catalog(raw)
    return write_id_table(latest, out_dir or scratch_path(spark, "inventory_latest"))


def write_id_table(catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write ``catalog`` for lookups of single ids, and return the written table.

    Rows are range-partitioned and sorted by ``Id``, so at most a few row groups
    have an id within their bounds, and each row group has a Bloom filter of
    its ids, which tells nearly all of these that lack the id.
    """
    (catalog.repartitionByRange("Id").sortWithinPartitions("Id").write.mode("errorifexists")
     .option("parquet.bloom.filter.enabled#Id", "true").parquet(out_dir))
    return catalog.sparkSession.read.parquet(out_dir)


def lookup_by_id(catalog: DataFrame, requested_id: str) -> DataFrame:
    """One row: the id asked for, whether the catalog has it, and its other columns, NULL on a miss.

    The id is compared as exact text in the scan itself, so of a table written
    by ``write_id_table`` only the row groups are read that may hold it.
    """
    columns = [c for c in catalog.columns if c != "Id"]
    hit = catalog.where(F.col("Id") == requested_id).agg(F.first(F.struct(F.lit(True).alias("found"), *columns)).alias("hit"))
    return hit.select(F.lit(requested_id).alias("requested_id"), F.coalesce("hit.found", F.lit(False)).alias("found"),
                      *[f"hit.{c}" for c in columns])


# A popular id, and numbers from older catalogs with fewer digits.
SAMPLE_IDS = ("1000000007", "9722156", "213131", "7931331")

LAPTOP_BY_ID_SQL = f"""
WITH cat AS ({LATEST_CATALOG_SQL})
SELECT a.id AS requested_id, c.Id IS NOT NULL AS found, c.* EXCLUDE (Id, line_no)
FROM (VALUES {", ".join(f"('{i}')" for i in SAMPLE_IDS)}) a(id) LEFT JOIN cat c ON a.id = c.Id
"""


def laptop_by_id(spark: SparkSession, base_dir: str, ids: tuple[str, ...] = SAMPLE_IDS) -> DataFrame:
    """Single laptops from the catalog by id, each found without reading the whole catalog."""
    table = write_id_table(_catalog(spark, base_dir).drop("line_no"), scratch_path(spark, "catalog_by_id"))
    return reduce(DataFrame.unionByName, [lookup_by_id(table, i) for i in ids])


ID_LOOKUP_BATCH_SQL = f"""
WITH cat AS ({LATEST_CATALOG_SQL})
SELECT p.probe_id, p.batch_id, p.requested_id, c.Id IS NOT NULL AS found, c.Company, c.Product, c.Price
FROM id_probes p LEFT JOIN cat c ON p.requested_id = c.Id
"""


def id_lookup_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One answer per id probe; misses keep the probe with NULL fields."""
    probes = read_table(spark, base_dir, "id_probes").select("probe_id", "batch_id", "requested_id")
    found = lookup.lookup_ids(probes, _catalog(spark, base_dir), "requested_id", "Id",
                              ["Company", "Product", "Price"])
    return found.select("probe_id", "batch_id", "requested_id", "found", "Company", "Product", "Price")


CSV_CATALOG_LOOKUP_SQL = f"""
WITH cat AS ({LATEST_CATALOG_SQL})
SELECT p.probe_id, p.requested_id, c.Id IS NOT NULL AS found, c.* EXCLUDE (Id, line_no)
FROM id_probes p LEFT JOIN cat c ON p.requested_id = c.Id
"""


def csv_catalog_lookup(spark: SparkSession, csv_path: str, probes: DataFrame) -> DataFrame:
    """One answer per id probe from the catalog's CSV files: the whole row, NULL on a miss.

    The files are read with their declared schema; a price that is no whole
    number fails the job. A later line of the same id wins.
    """
    catalog = lookup.latest_catalog(read_inventory_csv(spark, csv_path))
    columns = [c for c in INVENTORY_SCHEMA.names if c not in ("Id", "line_no")]
    found = lookup.lookup_ids(probes.select("probe_id", "requested_id"), catalog, columns=columns)
    return found.select("probe_id", "requested_id", "found", *columns)


PROBE_BATCH_HIT_RATES_SQL = """
WITH ids AS (SELECT DISTINCT Id FROM inventory),
hits AS (
  SELECT p.batch_id, p.requested_id, i.Id IS NOT NULL AS hit
  FROM id_probes p LEFT JOIN ids i ON p.requested_id = i.Id
)
SELECT batch_id, count(*) AS probes, count(*) FILTER (WHERE requested_id IS NULL) AS null_probes,
       count(*) FILTER (WHERE hit) AS hits,
       count(*) - count(*) FILTER (WHERE requested_id IS NULL) - count(*) FILTER (WHERE hit) AS misses
FROM hits GROUP BY batch_id
"""


def probe_batch_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per probe batch: probes, empty probes, hits and misses (any catalog line)."""
    probes = read_table(spark, base_dir, "id_probes").select("batch_id", "requested_id")
    ids = read_table(spark, base_dir, "inventory").select("Id").distinct()
    flagged = lookup.lookup_ids(probes, ids, "requested_id", "Id")
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(F.col("requested_id").isNull()).alias("null_probes"),
        F.count_if(F.col("found")).alias("hits"))
    return per_batch.withColumn("misses", F.col("probes") - F.col("null_probes") - F.col("hits"))


PROMOTION_CHECK_SQL = f"""
WITH cat AS ({LATEST_CATALOG_SQL}), prices AS (SELECT DISTINCT Price FROM cat)
SELECT p.probe_id, p.amount,
       CASE WHEN p.amount IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM prices a JOIN prices b ON a.Price + b.Price = p.amount)
              OR EXISTS (SELECT 1 FROM prices a WHERE a.Price = p.amount) END AS has_match
FROM price_probes p WHERE p.kind = 'promotion'
"""


def promotion_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one item, or two items (possibly the same one twice), cost exactly the amount."""
    index = _price_index(spark, base_dir)
    probes = _probes(spark, base_dir, "promotion").select("probe_id", "amount")
    return lookup.promotion_matches(probes, index).select("probe_id", "amount", "has_match")


PROMOTION_PAIR_COUNTS_SQL = f"""
WITH cat AS ({LATEST_CATALOG_SQL})
SELECT p.probe_id, p.amount,
       CASE WHEN p.amount IS NULL THEN NULL
            ELSE (SELECT count(*) FROM cat WHERE Price = p.amount) END AS single_count,
       CASE WHEN p.amount IS NULL THEN NULL
            ELSE (SELECT count(*) FROM cat a JOIN cat b ON b.Price = p.amount - a.Price AND a.Id < b.Id)
       END AS pair_count
FROM price_probes p WHERE p.kind = 'promotion'
"""


def promotion_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items priced exactly at the amount, and pairs of different items summing to it."""
    index = _price_index(spark, base_dir)
    probes = _probes(spark, base_dir, "promotion").select("probe_id", "amount")
    return lookup.promotion_matches(probes, index).select("probe_id", "amount", "single_count",
                                                          "pair_count")


EXACT_PRICE_FIND_SQL = f"""
WITH cat AS ({LATEST_CATALOG_SQL})
SELECT p.probe_id, p.amount, (SELECT min(Id) FROM cat WHERE cat.Price = p.amount) AS Id
FROM price_probes p WHERE p.kind = 'exact'
"""


def exact_price_find(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest id priced exactly at each asked amount."""
    index = _price_index(spark, base_dir)
    probes = _probes(spark, base_dir, "exact").select("probe_id", "amount")
    return lookup.exact_price(probes, index).select("probe_id", "amount", F.col("match_key").alias("Id"))


FIRST_MORE_EXPENSIVE_SQL = f"""
WITH cat AS ({LATEST_CATALOG_SQL}),
nxt AS (
  SELECT p.probe_id, p.amount, (SELECT min(Price) FROM cat WHERE cat.Price > p.amount) AS Price
  FROM price_probes p WHERE p.kind = 'above'
)
SELECT probe_id, amount, (SELECT min(Id) FROM cat WHERE cat.Price = nxt.Price) AS Id, Price FROM nxt
"""


def first_more_expensive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cheapest item strictly dearer than each amount, smallest id on ties."""
    index = _price_index(spark, base_dir)
    probes = _probes(spark, base_dir, "above").select("probe_id", "amount")
    return lookup.first_above(probes, index).select(
        "probe_id", "amount", F.col("above_key").alias("Id"), F.col("above_price").cast("bigint").alias("Price"))


BUDGET_RANGE_EXTREMES_SQL = f"""
WITH cat AS ({LATEST_CATALOG_SQL}),
b AS (
  SELECT p.probe_id, p.min_price, p.max_price,
         (SELECT min(Price) FROM cat WHERE Price BETWEEN p.min_price AND p.max_price) AS lo,
         (SELECT max(Price) FROM cat WHERE Price BETWEEN p.min_price AND p.max_price) AS hi
  FROM price_probes p WHERE p.kind = 'budget'
)
SELECT probe_id, min_price, max_price,
       (SELECT min(Id) FROM cat WHERE cat.Price = b.lo) AS cheapest_id,
       (SELECT max(Id) FROM cat WHERE cat.Price = b.hi) AS dearest_id
FROM b
"""


def budget_range_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest and dearest item inside each inclusive budget range."""
    index = _price_index(spark, base_dir)
    probes = _probes(spark, base_dir, "budget").select("probe_id", "min_price", "max_price")
    return lookup.range_extremes(probes, index).select(
        "probe_id", "min_price", "max_price", F.col("cheapest_key").alias("cheapest_id"),
        F.col("dearest_key").alias("dearest_id"))
