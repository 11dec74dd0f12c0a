"""Reports over the laptop warehouse (the star schema's current tables).

Each job takes the session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables named as in the folder; the test suite runs them on DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.functions import parsing
from catalogkit.functions.keys import TWO_POW_32, key_hash
from catalogkit.operators import reports, star
from catalogkit.operators.common import first_rows_with_position, with_position
from catalogkit.session import scratch_path
from catalogkit.sources.csv_files import write_csv
from catalogkit.sources.tables import read_table

DETAIL_SQL = """
SELECT l.laptop_id, l.company, l.product, l.type_name, l.inches, l.opsys, l.ram, l.memory,
       l.weight_kg, l.price, c.cpu_brand, c.cpu_model, c.cpu_speed, g.gpu_brand, g.gpu_model,
       s.screen_size, s.screen_type
FROM laptop_current l
JOIN cpu_current c ON l.cpu_id = c.cpu_id
JOIN gpu_current g ON l.gpu_id = g.gpu_id
JOIN screen_current s ON l.screen_id = s.screen_id
"""


def _warehouse(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "laptop_current"), read_table(spark, base_dir, "cpu_current"),
            read_table(spark, base_dir, "gpu_current"), read_table(spark, base_dir, "screen_current"))


def _detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.star_detail(*_warehouse(spark, base_dir))


STAR_DETAIL_REJOIN_SQL = DETAIL_SQL


def star_detail_rejoin(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full laptop detail rebuilt from the fact and its three dimensions."""
    return _detail(spark, base_dir)


STAR_CONSTRAINT_CHECK_SQL = """
WITH pk AS (
  SELECT 'cpu_current' AS table_name, 'primary_key' AS rule,
         (SELECT count(*) FROM cpu_current WHERE cpu_id IS NULL
             OR cpu_id IN (SELECT cpu_id FROM cpu_current GROUP BY cpu_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'gpu_current', 'primary_key',
         (SELECT count(*) FROM gpu_current WHERE gpu_id IS NULL
             OR gpu_id IN (SELECT gpu_id FROM gpu_current GROUP BY gpu_id HAVING count(*) > 1))
  UNION ALL SELECT 'screen_current', 'primary_key',
         (SELECT count(*) FROM screen_current WHERE screen_id IS NULL
             OR screen_id IN (SELECT screen_id FROM screen_current GROUP BY screen_id HAVING count(*) > 1))
  UNION ALL SELECT 'laptop_current', 'primary_key',
         (SELECT count(*) FROM laptop_current WHERE laptop_id IS NULL
             OR laptop_id IN (SELECT laptop_id FROM laptop_current GROUP BY laptop_id HAVING count(*) > 1))
  UNION ALL SELECT 'cpu_current', 'not_null',
         (SELECT count(*) FROM cpu_current WHERE cpu_id IS NULL OR cpu_brand IS NULL
             OR cpu_model IS NULL OR cpu_speed IS NULL)
  UNION ALL SELECT 'gpu_current', 'not_null',
         (SELECT count(*) FROM gpu_current WHERE gpu_id IS NULL OR gpu_brand IS NULL OR gpu_model IS NULL)
  UNION ALL SELECT 'screen_current', 'not_null',
         (SELECT count(*) FROM screen_current WHERE screen_id IS NULL OR screen_size IS NULL
             OR screen_type IS NULL)
  UNION ALL SELECT 'laptop_current', 'not_null',
         (SELECT count(*) FROM laptop_current WHERE laptop_id IS NULL OR cpu_id IS NULL OR gpu_id IS NULL
             OR screen_id IS NULL OR company IS NULL OR product IS NULL OR type_name IS NULL
             OR ram IS NULL OR memory IS NULL OR inches IS NULL OR opsys IS NULL
             OR weight_kg IS NULL OR price IS NULL)
  UNION ALL SELECT 'laptop_current', 'fk_cpu',
         (SELECT count(*) FROM laptop_current l WHERE l.cpu_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM cpu_current c WHERE c.cpu_id = l.cpu_id))
  UNION ALL SELECT 'laptop_current', 'fk_gpu',
         (SELECT count(*) FROM laptop_current l WHERE l.gpu_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM gpu_current g WHERE g.gpu_id = l.gpu_id))
  UNION ALL SELECT 'laptop_current', 'fk_screen',
         (SELECT count(*) FROM laptop_current l WHERE l.screen_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM screen_current s WHERE s.screen_id = l.screen_id))
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM pk
"""


def star_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key, not-null and foreign-key violations per table and rule."""
    laptop, cpu, gpu, screen = _warehouse(spark, base_dir)
    return star.constraint_violations(laptop, cpu, gpu, screen)


AVG_PRICE_BY_COMPANY_SQL = """
SELECT company, avg(price) AS avg_price_by_company FROM laptop_current GROUP BY company
"""


def avg_price_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average laptop price per company, highest first."""
    laptop = read_table(spark, base_dir, "laptop_current")
    return (reports.average_by_group(laptop, "company", "price", "avg_price_by_company")
            .orderBy(F.col("avg_price_by_company").desc(), "company"))


AVG_PRICE_BY_TYPE_SQL = """
SELECT type_name, avg(price) AS avg_price_by_type FROM laptop_current GROUP BY type_name
"""


def avg_price_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average laptop price per laptop type, highest first."""
    laptop = read_table(spark, base_dir, "laptop_current")
    return (reports.average_by_group(laptop, "type_name", "price", "avg_price_by_type")
            .orderBy(F.col("avg_price_by_type").desc(), "type_name"))


TOP10_EXPENSIVE_DETAILED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price DESC, laptop_id) AS INTEGER) AS position, *
FROM ({DETAIL_SQL}) d ORDER BY price DESC, laptop_id LIMIT 10
"""

TOP10_CHEAPEST_DETAILED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price, laptop_id) AS INTEGER) AS position, *
FROM ({DETAIL_SQL}) d ORDER BY price, laptop_id LIMIT 10
"""


def top10_expensive_detailed(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive laptops with CPU, GPU and screen detail."""
    top = reports.top_k(_detail(spark, base_dir), [F.col("price").desc(), F.col("laptop_id")], k)
    return top.select("position", *reports.DETAIL_COLUMNS)


def top10_cheapest_detailed(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cheapest laptops with CPU, GPU and screen detail."""
    top = reports.top_k(_detail(spark, base_dir), [F.col("price").asc(), F.col("laptop_id")], k)
    return top.select("position", *reports.DETAIL_COLUMNS)


COMPANY_PRICE_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY company ORDER BY price DESC) AS INTEGER) AS price_rank
FROM ({DETAIL_SQL}) d
"""


def company_price_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every laptop's price rank within its company, dearest first (ties share)."""
    ranked = reports.price_rank(_detail(spark, base_dir), "company", "price", "price_rank")
    return ranked.select(*reports.DETAIL_COLUMNS, "price_rank")


# The five companies the selected-ranking report shows by default.
SELECTED_COMPANIES = ("Norvell", "Altura", "QT", "Lumo", "Ombrix")

COMPANY_RANK_TOP10_SELECTED_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY company ORDER BY price DESC) AS INTEGER) AS price_rank,
         CAST(row_number() OVER (PARTITION BY company ORDER BY price DESC, laptop_id) AS INTEGER) AS position
  FROM ({DETAIL_SQL}) d
  WHERE company IN ('Norvell', 'Altura', 'QT', 'Lumo', 'Ombrix')
) t WHERE position <= 10
"""


def company_rank_top10_selected(spark: SparkSession, base_dir: str,
                                companies: tuple[str, ...] = SELECTED_COMPANIES,
                                n: int = 10) -> DataFrame:
    """The first ``n`` price-ranked laptops of each chosen company.

    Only ``n`` rows per company survive each task before the shuffle; their
    rank equals the rank over the whole company, because every dearer row of
    the company is among the rows kept before them.
    """
    detail = _detail(spark, base_dir).where(F.col("company").isin(list(companies)))
    order = [F.col("price").desc(), F.col("laptop_id")]
    top = reports.top_n_per_group(detail, "company", order, n, "position")
    ranked = reports.price_rank(top, "company", "price", "price_rank")
    return ranked.select(*reports.DETAIL_COLUMNS, "price_rank", "position")


COMPANY_PRICE_LEADERS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY price DESC, laptop_id) AS INTEGER) AS position FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY company ORDER BY price DESC) AS INTEGER) AS price_rank
  FROM ({DETAIL_SQL}) d
) t WHERE price_rank = 1 ORDER BY price DESC, laptop_id LIMIT 15
"""


def company_price_leaders(spark: SparkSession, base_dir: str, limit: int = 15) -> DataFrame:
    """Each company's dearest laptops (ties kept), dearest first, at most ``limit``."""
    detail = _detail(spark, base_dir)
    leaders = reports.group_top_rows(detail, "company", "price").withColumn(
        "price_rank", F.lit(1).cast("int"))
    top = reports.top_k(leaders, [F.col("price").desc(), F.col("laptop_id")], limit)
    return top.select(*reports.DETAIL_COLUMNS, "price_rank", "position")


COMPANY_PRICE_SUMMARY_SQL = """
SELECT company, count(*) AS laptops, avg(price) AS avg_price, stddev_samp(price) AS stddev_price,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT product) AS distinct_products
FROM laptop_current GROUP BY company
"""


def company_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: laptops and the count, mean, deviation and range of price."""
    laptop = read_table(spark, base_dir, "laptop_current")
    return laptop.groupBy("company").agg(
        F.count(F.lit(1)).alias("laptops"), F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("stddev_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.count_distinct("product").alias("distinct_products"))


CPU_MODEL_PRICE_REPORT_SQL = """
SELECT c.cpu_brand, c.cpu_model, count(*) AS laptops, avg(l.price) AS avg_price,
       count(DISTINCT c.cpu_speed) AS speeds
FROM laptop_current l JOIN cpu_current c ON l.cpu_id = c.cpu_id
GROUP BY c.cpu_brand, c.cpu_model
"""


def cpu_model_price_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Laptops and average price per CPU brand and model."""
    laptop, cpu, _, _ = _warehouse(spark, base_dir)
    joined = laptop.select("cpu_id", "price").join(
        cpu.select("cpu_id", "cpu_brand", "cpu_model", "cpu_speed"), "cpu_id")
    return joined.groupBy("cpu_brand", "cpu_model").agg(
        F.count(F.lit(1)).alias("laptops"), F.avg("price").alias("avg_price"),
        F.count_distinct("cpu_speed").alias("speeds"))


PRICE_HISTOGRAM_SQL = """
SELECT type_name, CAST(100 * floor(price / 100) AS BIGINT) AS band_low, count(*) AS laptops
FROM laptop_current GROUP BY 1, 2
"""


def price_histogram(spark: SparkSession, base_dir: str, width: int = 100) -> DataFrame:
    """Laptops per type in ``width``-euro price bands."""
    laptop = read_table(spark, base_dir, "laptop_current")
    return reports.price_bands(laptop, "type_name", "price", width)


GROUP_PRICE_EXTREMES_SQL = """
SELECT company, type_name, min(price) AS min_price, max(price) AS max_price, count(*) AS laptops
FROM laptop_current GROUP BY company, type_name
"""


def group_price_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest and dearest price per company and type."""
    laptop = read_table(spark, base_dir, "laptop_current")
    return laptop.groupBy("company", "type_name").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("laptops"))


def _hash_sql(purpose: str, seed: int = 42) -> str:
    return (f"CAST(('0x' || substr(md5('{seed}:' || CAST(laptop_id AS VARCHAR) || ':{purpose}'), 1, 8))"
            f" AS BIGINT)")


KEYED_SAMPLE_N_SQL = f"""
SELECT * FROM laptop_current ORDER BY {_hash_sql('sample')}, laptop_id LIMIT 100
"""

KEYED_SAMPLE_FRACTION_SQL = f"""
SELECT * FROM laptop_current WHERE {_hash_sql('fraction')} < 0.01 * 4294967296
"""


def keyed_sample_n(spark: SparkSession, base_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``n`` laptops chosen by a keyed hash, the same on any cluster."""
    laptop = read_table(spark, base_dir, "laptop_current")
    h = key_hash("laptop_id", "sample", seed)
    return laptop.orderBy(h, F.col("laptop_id")).limit(n)


def keyed_sample_fraction(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """About ``fraction`` of the laptops, chosen by a keyed hash (a filter, no shuffle)."""
    laptop = read_table(spark, base_dir, "laptop_current")
    return laptop.where(key_hash("laptop_id", "fraction", seed) < F.lit(fraction * TWO_POW_32))


PRODUCT_TEXT_SEARCH_SQL = """
SELECT laptop_id, company, product, price FROM laptop_current WHERE contains(product, 'Pro')
"""


def product_text_search(spark: SparkSession, base_dir: str, needle: str = "Pro") -> DataFrame:
    """Laptops whose product name contains ``needle`` (case and accents count)."""
    laptop = read_table(spark, base_dir, "laptop_current")
    return laptop.where(F.col("product").contains(needle)).select("laptop_id", "company", "product", "price")


SORTED_CATALOG_EXPORT_SQL = """
SELECT *, row_number() OVER (ORDER BY price DESC, laptop_id) AS position FROM laptop_current
"""


def sorted_catalog_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole laptop table by price, dearest first, with its position, as CSV.

    The CSV files are written in position order (part files follow the range
    partitions of the sort). Returns the exported rows.
    """
    laptop = read_table(spark, base_dir, "laptop_current")
    numbered = with_position(laptop, [F.col("price").desc(), F.col("laptop_id")], "position")
    out_dir = out_dir or scratch_path(spark, "sorted_catalog_export")
    write_csv(numbered.orderBy("position"), out_dir)
    return numbered


PRICE_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY price DESC, laptop_id) AS position, laptop_id, company, product, price
  FROM laptop_current
) t WHERE position > 1000 AND position <= 1050
"""


def price_page(spark: SparkSession, base_dir: str, offset: int = 1000, size: int = 50) -> DataFrame:
    """One page of the price-sorted laptops after skipping ``offset`` rows."""
    laptop = read_table(spark, base_dir, "laptop_current").select(
        "laptop_id", "company", "product", "price")
    page = first_rows_with_position(laptop, [F.col("price").desc(), F.col("laptop_id")], size,
                                    "position", skip=offset)
    return page.select(F.col("position").cast("bigint"), "laptop_id", "company", "product", "price")


def approx_price_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of price per laptop type.

    ``percentile_approx`` keeps a small mergeable sketch per group, so no
    group's prices are ever sorted together.
    """
    laptop = read_table(spark, base_dir, "laptop_current")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return laptop.groupBy("type_name").agg(q.alias("_q")).select(
        "type_name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


LAPTOP_PRICE_VS_TYPE_AVERAGE_SQL = """
SELECT laptop_id, type_name, price, avg(price) OVER (PARTITION BY type_name) AS avg_price_by_type,
       price - avg(price) OVER (PARTITION BY type_name) AS price_minus_type_avg
FROM laptop_current
"""


def laptop_price_vs_type_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every laptop with its type's average price and its distance from it."""
    laptop = read_table(spark, base_dir, "laptop_current").select("laptop_id", "type_name", "price")
    with_avg = reports.with_group_average(laptop, "type_name", "price", "avg_price_by_type")
    return with_avg.select("laptop_id", "type_name", "price", "avg_price_by_type",
                           (F.col("price") - F.col("avg_price_by_type")).alias("price_minus_type_avg"))


BEST_VALUE_LAPTOPS_SQL = """
WITH l AS (
  SELECT *, TRY_CAST(trim(replace(ram, 'GB', ''), ' ') AS BIGINT) AS gb FROM laptop_current
  WHERE regexp_matches(trim(replace(ram, 'GB', ''), ' '), '^[0-9]+$') AND NOT isnan(price) AND NOT isnan(weight_kg)
)
SELECT laptop_id, type_name, company, product, price, ram, weight_kg FROM l a
WHERE NOT EXISTS (SELECT 1 FROM l b WHERE b.type_name = a.type_name AND b.price <= a.price AND b.weight_kg <= a.weight_kg AND b.gb >= a.gb
                  AND (b.price < a.price OR b.weight_kg < a.weight_kg OR b.gb > a.gb))
"""


def best_value_laptops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Laptops that no other one of their type beats on price, memory and weight together."""
    columns = ["laptop_id", "type_name", "company", "product", "price", "ram", "weight_kg"]
    laptops = (read_table(spark, base_dir, "laptop_current").select(*columns)
               .withColumn("ram_gb", parsing.unit_whole_number("ram", "GB", null_as=None))
               .where("ram_gb is not null and not isnan(price) and not isnan(weight_kg)"))
    return reports.unbeaten(laptops, "type_name", ("price", "weight_kg"), "ram_gb").select(*columns)
