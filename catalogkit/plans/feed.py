"""Jobs over the raw catalog feed: profiles, name correction, cleaning, monitoring.

The feed holds one row per CSV data line as the shops sent it, with the drop
file, line number and capture times. A drop taken in twice shows up as exact
repeated rows; jobs that count versions or arrivals collapse those first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogkit.functions import parsing
from catalogkit.functions.timeconv import ntz_diff_micros
from catalogkit.operators import cleaning, matching, profiling
from catalogkit.operators.common import materialize
from catalogkit.operators.lookup import latest_by_key
from catalogkit.sources.tables import FEED_SCHEMA, read_table

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def newest_first() -> list:
    """Version order, newest first: received_at, then feed_file, then feed_line."""
    return [F.col("received_at").desc(), F.col("feed_file").desc(), F.col("feed_line").desc()]


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "laptop_feed")


def _maker_names(spark: SparkSession, base_dir: str) -> list[str] | DataFrame:
    return matching.vocabulary(read_table(spark, base_dir, "maker_names"), "Valid_Company")


def versions(feed: DataFrame) -> DataFrame:
    """One row per (feed_file, feed_line): a drop taken in twice counts once."""
    return feed.dropDuplicates(["feed_file", "feed_line"])


def _profile_sql() -> str:
    parts = []
    for i, f in enumerate(FEED_SCHEMA.fields, start=1):
        name, dtype = f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        miss = f"{name} IS NULL OR isnan({name})" if dtype == "double" else f"{name} IS NULL"
        parts.append(f"""
SELECT '{name}' AS column_name, {i} AS position, '{dtype}' AS data_type,
       (SELECT count(*) FROM laptop_feed) AS row_count,
       (SELECT count(*) FROM laptop_feed WHERE {miss}) AS missing_count,
       (SELECT count(*) FROM laptop_feed WHERE NOT ({miss})) AS non_missing_count,
       (SELECT count(DISTINCT {name}) FROM laptop_feed WHERE NOT ({miss})) AS distinct_count,
       (SELECT count(*) FROM (SELECT {name} FROM laptop_feed WHERE NOT ({miss})
                              GROUP BY {name} HAVING count(*) >= 2)) AS repeated_value_count""")
    return "\nUNION ALL".join(parts)


FEED_PROFILE_SQL = _profile_sql()


def feed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: type, missing, distinct and repeated values of the raw feed."""
    prof = profiling.column_profile(_feed(spark, base_dir))
    return prof.withColumn("data_type", F.regexp_replace("data_type", "^timestamp_ntz$", "timestamp"))


def company_correction_map(spark: SparkSession, base_dir: str, max_distance: int = 50) -> DataFrame:
    """Each misspelled maker with the valid maker it becomes and its edit distance."""
    return matching.correction_map(_feed(spark, base_dir), _maker_names(spark, base_dir), "Company",
                                   max_distance)


def nearest_valid_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid maker at the minimum edit distance of each unknown spelling."""
    return matching.nearest_candidates(_feed(spark, base_dir), _maker_names(spark, base_dir), "Company")


def name_correction_ratio(spark: SparkSession, base_dir: str, min_score: float = 50.0) -> DataFrame:
    """Maker names corrected by a 0-100 similarity score, every row kept."""
    feed = _feed(spark, base_dir).select("laptop_ID", "feed_file", "feed_line", "Company")
    out = matching.correct_names_by_ratio(feed, matching.vocabulary_names(read_table(spark, base_dir, "maker_names")), "Company", min_score)
    return out.select("laptop_ID", "feed_file", "feed_line", "Company", "corrected_company", "score")


# The plausibility rule in SQL, over laptop_feed's columns.
RAM_GB_SQL = ("CASE WHEN Ram IS NULL THEN 0 WHEN regexp_matches(trim(replace(Ram, 'GB', ''), ' '), '^[0-9]+$') "
              "THEN TRY_CAST(trim(replace(Ram, 'GB', ''), ' ') AS BIGINT) END")
WEIGHT_KG_SQL = ("CASE WHEN Weight IS NULL THEN 0.0 WHEN regexp_matches(trim(replace(Weight, 'kg', ''), ' '), "
                 "'^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(trim(replace(Weight, 'kg', ''), ' ') AS DOUBLE) END")
PLAUSIBLE_SQL = (f"coalesce(Inches <= 20 AND NOT isnan(Inches) AND ({RAM_GB_SQL}) <= 128 "
                 f"AND ({RAM_GB_SQL}) % 4 = 0 AND ({WEIGHT_KG_SQL}) <= 8 AND NOT isnan(Price_euros) "
                 f"AND Price_euros >= 50 AND Price_euros <= 150000, false)")

REMOVE_OUTLIERS_SQL = f"""
SELECT laptop_ID, Company, Product, TypeName, Inches, ScreenResolution, Cpu,
       CAST({RAM_GB_SQL} AS VARCHAR) || 'GB' AS Ram, Memory, Gpu, OpSys,
       CAST({WEIGHT_KG_SQL} AS VARCHAR) || 'kg' AS Weight, Price_euros,
       feed_file, feed_line, listed_at, received_at
FROM laptop_feed WHERE {PLAUSIBLE_SQL}
"""


def remove_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plausible feed rows, with RAM and weight rewritten as clean unit text."""
    return cleaning.remove_outliers(_feed(spark, base_dir))


PARSE_FAILURE_REPORT_SQL = """
SELECT 'Ram' AS field, count(*) AS total_rows, count(*) FILTER (WHERE Ram IS NULL) AS null_rows,
       count(*) FILTER (WHERE Ram IS NOT NULL
                        AND NOT regexp_matches(trim(replace(Ram, 'GB', ''), ' '), '^[0-9]+$')) AS unparseable_rows
FROM laptop_feed
UNION ALL
SELECT 'Weight', count(*), count(*) FILTER (WHERE Weight IS NULL),
       count(*) FILTER (WHERE Weight IS NOT NULL
                        AND NOT regexp_matches(trim(replace(Weight, 'kg', ''), ' '), '^[0-9]+(\\.[0-9]+)?$'))
FROM laptop_feed
UNION ALL
SELECT 'Cpu', count(*), count(*) FILTER (WHERE Cpu IS NULL),
       count(*) FILTER (WHERE Cpu IS NOT NULL AND NOT regexp_matches(Cpu, '[0-9]+\\.?[0-9]*\\s*[gG][hH][zZ]'))
FROM laptop_feed
UNION ALL
SELECT 'ScreenResolution', count(*), count(*) FILTER (WHERE ScreenResolution IS NULL),
       count(*) FILTER (WHERE ScreenResolution IS NOT NULL
                        AND NOT regexp_matches(string_split(ScreenResolution, ' ')[-1], '^[0-9]+x[0-9]+$'))
FROM laptop_feed
UNION ALL
SELECT 'Gpu', count(*), count(*) FILTER (WHERE Gpu IS NULL),
       count(*) FILTER (WHERE Gpu IS NOT NULL AND NOT regexp_matches(Gpu, '^\\w'))
FROM laptop_feed
"""


def parse_failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and unparseable rows per unit or composite text field, in one pass."""
    feed = _feed(spark, base_dir)
    checks = {
        "Ram": ~parsing.strip_unit_text("Ram", "GB").rlike(parsing.WHOLE_NUMBER_PATTERN),
        "Weight": ~parsing.strip_unit_text("Weight", "kg").rlike(parsing.DECIMAL_NUMBER_PATTERN),
        "Cpu": ~F.col("Cpu").rlike(parsing.CPU_SPEED_PATTERN),
        "ScreenResolution": ~parsing.screen_size("ScreenResolution").rlike(parsing.PIXELS_PATTERN),
        "Gpu": ~F.col("Gpu").rlike(r"^\w"),
    }
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name, bad in checks.items():
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(F.col(name).isNotNull() & bad).alias(f"{name}__bad"))
    row = feed.agg(*aggs)
    per_field = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"{n}__null").alias("null_rows"),
                                   F.col(f"{n}__bad").alias("unparseable_rows")) for n in checks])
    return row.select("total_rows", F.explode(per_field).alias("f")).select(
        "f.field", "total_rows", "f.null_rows", "f.unparseable_rows")


CONFLICTING_VERSIONS_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM laptop_feed),
o AS (
  SELECT laptop_ID, Price_euros, received_at,
         row_number() OVER (PARTITION BY laptop_ID ORDER BY received_at, feed_file, feed_line) AS rn,
         count(*) OVER (PARTITION BY laptop_ID) AS n
  FROM v
)
SELECT laptop_ID, max(n) AS versions, count(DISTINCT Price_euros) AS distinct_prices,
       max(CASE WHEN rn = 1 THEN Price_euros END) AS first_price,
       max(CASE WHEN rn = n THEN Price_euros END) AS last_price,
       max(CASE WHEN rn = 1 THEN received_at END) AS first_received,
       max(CASE WHEN rn = n THEN received_at END) AS last_received
FROM o WHERE n >= 2 GROUP BY laptop_ID
"""


def conflicting_versions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys sent more than once: versions, distinct prices, first and last price.

    The first and last versions are the minimum and maximum of a struct led by
    the version order, so one aggregate (partial per task) finds both.
    """
    v = versions(_feed(spark, base_dir)).select("laptop_ID", "Price_euros", "received_at", "feed_file",
                                                 "feed_line")
    order = F.struct("received_at", "feed_file", "feed_line", "Price_euros")
    per_key = v.groupBy("laptop_ID").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("Price_euros").alias("distinct_prices"),
        F.min(order).alias("_first"), F.max(order).alias("_last"))
    return per_key.where(F.col("versions") >= 2).select(
        "laptop_ID", "versions", "distinct_prices",
        F.col("_first.Price_euros").alias("first_price"), F.col("_last.Price_euros").alias("last_price"),
        F.col("_first.received_at").alias("first_received"),
        F.col("_last.received_at").alias("last_received"))


FEED_ARRIVAL_LATENESS_SQL = """
WITH v AS (SELECT DISTINCT * FROM laptop_feed)
SELECT CAST(received_at AS DATE) AS received_date, count(DISTINCT feed_file) AS files, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(listed_at) > 86400000000) AS late_rows,
       max(CAST(trunc((epoch_us(received_at) - epoch_us(listed_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM v GROUP BY 1
"""

DAY_MICROS = 86_400_000_000


def delay_micros() -> "F.Column":
    """received_at - listed_at in microseconds, independent of the session time zone."""
    return ntz_diff_micros("listed_at", "received_at")


def feed_arrival_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: files, rows, rows over a day late and the largest delay."""
    v = versions(_feed(spark, base_dir)).select("feed_file", "listed_at", "received_at")
    delay = delay_micros()
    return v.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count_distinct("feed_file").alias("files"), F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > DAY_MICROS).alias("late_rows"),
        F.max((delay / F.lit(1_000_000)).cast("bigint")).alias("max_delay_seconds"))


DESCRIBE_NUMERIC_COLUMNS_SQL = """
SELECT 'Inches' AS column_name, count(Inches) FILTER (WHERE NOT isnan(Inches)) AS count,
       avg(Inches) FILTER (WHERE NOT isnan(Inches)) AS mean,
       stddev_samp(Inches) FILTER (WHERE NOT isnan(Inches)) AS stddev,
       min(Inches) FILTER (WHERE NOT isnan(Inches)) AS min, max(Inches) FILTER (WHERE NOT isnan(Inches)) AS max
FROM laptop_feed
UNION ALL
SELECT 'Price_euros', count(Price_euros) FILTER (WHERE NOT isnan(Price_euros)),
       avg(Price_euros) FILTER (WHERE NOT isnan(Price_euros)),
       stddev_samp(Price_euros) FILTER (WHERE NOT isnan(Price_euros)),
       min(Price_euros) FILTER (WHERE NOT isnan(Price_euros)), max(Price_euros) FILTER (WHERE NOT isnan(Price_euros))
FROM laptop_feed
"""


def describe_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the feed's numeric columns."""
    return profiling.describe_columns(_feed(spark, base_dir), ["Inches", "Price_euros"])


VALUE_COUNTS_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, value ASC NULLS FIRST) AS INTEGER) AS position,
       value, row_count
FROM (SELECT Company AS value, count(*) AS row_count FROM laptop_feed GROUP BY Company)
ORDER BY position LIMIT 20
"""


def value_counts_top(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent raw maker spellings, NULL included."""
    return profiling.value_counts(_feed(spark, base_dir), "Company", n)


DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM laptop_feed WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in FEED_COLUMNS] + ["NOT isnan(Inches)", "NOT isnan(Price_euros)"])


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with every field present (no NULL, no NaN)."""
    return cleaning.drop_incomplete(_feed(spark, base_dir))


FILL_MISSING_DEFAULTS_SQL = """
SELECT laptop_ID, coalesce(Company, 'Unknown') AS Company, Product, TypeName, Inches,
       coalesce(ScreenResolution, 'Unknown') AS ScreenResolution, coalesce(Cpu, 'Unknown') AS Cpu,
       coalesce(Ram, '0GB') AS Ram, Memory, coalesce(Gpu, 'Unknown') AS Gpu, OpSys,
       coalesce(Weight, '0kg') AS Weight, Price_euros, feed_file, feed_line, listed_at, received_at
FROM laptop_feed
"""


def fill_missing_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing text fields filled with their defaults; every row kept."""
    return cleaning.fill_missing(_feed(spark, base_dir))


def unknown_maker_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown maker spellings grouped into clusters linked by single edits."""
    feed = _feed(spark, base_dir)
    names = _maker_names(spark, base_dir)
    counts = (matching.unknown(matching.spelling_counts(feed, "Company"), names)
              .withColumnRenamed("company", "spelling"))
    counts = counts.transform(materialize)
    nodes = counts.select("spelling")
    labels = matching.connected_components(nodes, matching.single_edit_links(nodes), "spelling")
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (counts.join(labels.withColumnRenamed("node", "spelling"), "spelling")
            .join(sized, "label")
            .select("spelling", F.col("label").alias("cluster"), "cluster_size", "row_count"))


FEED_QUALITY_BY_SOURCE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM laptop_feed)
SELECT split_part(feed_file, '/', 1) AS source, count(*) AS rows, count(DISTINCT feed_file) AS files,
       count(*) FILTER (WHERE Company IS NOT NULL
                        AND Company NOT IN (SELECT Valid_Company FROM maker_names)) AS misspelled,
       count(*) FILTER (WHERE Company IS NULL OR Inches IS NULL OR ScreenResolution IS NULL OR Cpu IS NULL
                        OR Ram IS NULL OR Gpu IS NULL OR Weight IS NULL OR Price_euros IS NULL) AS missing_any,
       count(*) FILTER (WHERE NOT {PLAUSIBLE_SQL}) AS outliers
FROM v GROUP BY 1
"""


def feed_quality_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shop source: rows, files, misspelled makers, missing fields, outliers."""
    v = versions(_feed(spark, base_dir))
    vocab = read_table(spark, base_dir, "maker_names").select(F.col("Valid_Company").alias("_valid")).distinct()
    flagged = v.join(vocab, F.col("Company") == F.col("_valid"), "left")
    missing_any = F.lit(False)
    for c in ("Company", "Inches", "ScreenResolution", "Cpu", "Ram", "Gpu", "Weight", "Price_euros"):
        missing_any = missing_any | F.col(c).isNull()
    return flagged.groupBy(F.substring_index("feed_file", "/", 1).alias("source")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("feed_file").alias("files"),
        F.count_if(F.col("Company").isNotNull() & F.col("_valid").isNull()).alias("misspelled"),
        F.count_if(missing_any).alias("missing_any"),
        F.count_if(~cleaning.plausible()).alias("outliers"))


def maker_typo_rates(spark: SparkSession, base_dir: str, max_distance: int = 50) -> DataFrame:
    """Per valid maker: rows spelled exactly, rows corrected to it, typo share."""
    feed = _feed(spark, base_dir)
    names = _maker_names(spark, base_dir)
    corrections = matching.correction_map(feed, names, "Company", max_distance)
    corrected = corrections.groupBy(F.col("corrected").alias("maker")).agg(
        F.sum("row_count").alias("corrected_rows"))
    exact = feed.groupBy(F.col("Company").alias("maker")).agg(F.count(F.lit(1)).alias("exact_rows"))
    vocab = read_table(spark, base_dir, "maker_names").select(F.col("Valid_Company").alias("maker")).where("maker is not null").distinct()
    out = (vocab.join(exact, "maker", "left").join(corrected, "maker", "left")
           .select("maker", F.coalesce("exact_rows", F.lit(0)).cast("bigint").alias("exact_rows"),
                   F.coalesce("corrected_rows", F.lit(0)).cast("bigint").alias("corrected_rows")))
    total = F.col("exact_rows") + F.col("corrected_rows")
    return out.withColumn("typo_share", F.when(total > 0, F.col("corrected_rows") / total))


def approx_distinct_products(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct product names per laptop type (HyperLogLog++ sketches)."""
    feed = _feed(spark, base_dir)
    return feed.groupBy("TypeName").agg(
        F.approx_count_distinct("Product", rsd).cast("double").alias("approx_products"))


PENDING_CHANGES_REPORT_SQL = """
WITH f AS (
  SELECT * FROM laptop_feed
  QUALIFY row_number() OVER (PARTITION BY laptop_ID ORDER BY received_at DESC, feed_file DESC, feed_line DESC) = 1
)
SELECT coalesce(f.laptop_ID, c.laptop_id) AS laptop_id,
       CASE WHEN c.laptop_id IS NULL THEN 'new'
            WHEN f.laptop_ID IS NULL THEN 'absent_from_feed'
            WHEN round(f.Price_euros, 2) = c.price THEN 'same_price'
            ELSE 'price_changed' END AS change,
       f.Price_euros AS feed_price, c.price AS current_price
FROM f FULL OUTER JOIN laptop_current c ON f.laptop_ID = c.laptop_id
"""


def pending_changes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest feed version of each key against the warehouse: new, changed, same, absent."""
    feed = latest_by_key(_feed(spark, base_dir).select("laptop_ID", "Price_euros", "received_at",
                                                       "feed_file", "feed_line"),
                         "laptop_ID", newest_first())
    current = read_table(spark, base_dir, "laptop_current").select("laptop_id", "price")
    joined = feed.join(current, feed.laptop_ID == current.laptop_id, "full_outer")
    change = (F.when(current.laptop_id.isNull(), F.lit("new"))
              .when(feed.laptop_ID.isNull(), F.lit("absent_from_feed"))
              .when(F.round(feed.Price_euros, 2) == current.price, F.lit("same_price"))
              .otherwise(F.lit("price_changed")))
    return joined.select(F.coalesce(feed.laptop_ID, current.laptop_id).alias("laptop_id"),
                         change.alias("change"), feed.Price_euros.alias("feed_price"),
                         current.price.alias("current_price"))


FEED_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + ") AS missing_count FROM laptop_feed"
    for f in FEED_SCHEMA.fields)


def feed_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw feed column (NULL, or NaN in a double column), one pass."""
    return profiling.null_counts(_feed(spark, base_dir))


# Columns whose repeats the cleaning report checks: the key (repeats are
# resent versions) and the names (repeats are legitimate).
DUPLICATE_CHECK_COLUMNS = ("laptop_ID", "Company", "Product")

FEED_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) > 0 AS has_duplicates, count(*) AS repeated_values "
    f"FROM (SELECT {c} FROM laptop_feed GROUP BY {c} HAVING count(*) > 1)"
    for c in DUPLICATE_CHECK_COLUMNS)


def feed_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the key and name columns repeat, and how many values repeat (NULL is a value)."""
    feed = _feed(spark, base_dir)
    parts = [profiling.duplicate_report(feed, c) for c in DUPLICATE_CHECK_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _limit_drops_sql() -> str:
    ram, weight = f"({RAM_GB_SQL})", f"({WEIGHT_KG_SQL})"
    parts = []
    for name, inches, price in (("final", 20, "Price_euros BETWEEN 50 AND 150000"), ("prototype", 17, "Price_euros BETWEEN 50 AND 5000"),
                                ("stated", 20, "Price_euros <= 10000 AND NOT isnan(Price_euros)")):
        checks = {"inches": f"Inches <= {inches} AND NOT isnan(Inches)", "ram": f"{ram} <= 128",
                  "ram_multiple": f"{ram} IS NULL OR {ram} % 4 = 0", "weight": f"{weight} <= 8", "price": price}
        fails = {c: f"CAST(NOT coalesce({ok}, false) AS INTEGER)" for c, ok in checks.items()}
        failed = " + ".join(fails.values())
        parts += [f"SELECT '{name}' AS limit_set, '{c}' AS \"check\", count(*) FILTER ({f} > 0) AS dropped, "
                  f"count(*) FILTER ({f} > 0 AND {failed} = 1) AS dropped_alone FROM laptop_feed"
                  for c, f in {**fails, "any": f"({failed})"}.items()]
    return "\nUNION ALL\n".join(parts)


OUTLIER_LIMITS_COMPARISON_SQL = _limit_drops_sql()


def outlier_limits_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many feed rows each limit of the three sets of outlier limits drops, and drops alone."""
    return cleaning.limit_drops(_feed(spark, base_dir), {
        "final": cleaning.DEFAULT_LIMITS, "prototype": cleaning.PROTOTYPE_LIMITS, "stated": cleaning.STATED_LIMITS})


LAPTOP_PRICE_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT laptop_ID, Price_euros, received_at, feed_file, feed_line FROM laptop_feed WHERE {PLAUSIBLE_SQL}),
s AS (SELECT *, lag(Price_euros) OVER w IS DISTINCT FROM Price_euros AS starts FROM v
      WINDOW w AS (PARTITION BY laptop_ID ORDER BY received_at, feed_file, feed_line)),
n AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY laptop_ID ORDER BY received_at, feed_file, feed_line) AS period FROM s)
SELECT laptop_ID, CAST(period AS INTEGER) AS period_no, min(Price_euros) AS price, count(*) AS versions, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY laptop_ID ORDER BY period) AS valid_to
FROM n GROUP BY laptop_ID, period
"""


def laptop_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each price of every catalog laptop with the period in which it was valid.

    All windows and the aggregate share the key, so versions are shuffled by it once.
    """
    kept = _feed(spark, base_dir).where(cleaning.plausible())
    rows = versions(kept.select("laptop_ID", "Price_euros", "received_at", "feed_file", "feed_line"))
    in_order = Window.partitionBy("laptop_ID").orderBy("received_at", "feed_file", "feed_line")
    starts = ~F.lag("Price_euros").over(in_order).eqNullSafe(F.col("Price_euros"))
    periods = (rows.withColumn("starts", starts.cast("int")).withColumn("period_no", F.sum("starts").over(in_order).cast("int"))
               .groupBy("laptop_ID", "period_no")
               .agg(F.min("Price_euros").alias("price"), F.count(F.lit(1)).alias("versions"), F.min("received_at").alias("valid_from")))
    return periods.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("laptop_ID").orderBy("period_no")))
