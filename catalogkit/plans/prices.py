"""Jobs on the prices in the catalog feed: their trend, and implausible ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.operators import cleaning, prices
from catalogkit.plans.feed import PLAUSIBLE_SQL, RAM_GB_SQL, versions
from catalogkit.sources.tables import read_table

LAPTOP_PRICE_INDEX_SQL = f"""
WITH v AS (SELECT DISTINCT laptop_ID, Price_euros, received_at, feed_file, feed_line FROM laptop_feed WHERE {PLAUSIBLE_SQL}),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH)) AS DATE) AS month FROM v),
p AS (
  SELECT month, laptop_ID, Price_euros AS price FROM m JOIN v ON received_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, laptop_ID ORDER BY received_at DESC, feed_file DESC, feed_line DESC) = 1
),
c AS (
  SELECT p.month, count(*) AS laptops, count(*) FILTER (WHERE p.price <> b.price) AS changed, exp(avg(ln(p.price / b.price))) AS monthly_change
  FROM p LEFT JOIN p b ON b.laptop_ID IS NOT DISTINCT FROM p.laptop_ID AND b.month + INTERVAL 1 MONTH = p.month GROUP BY p.month
)
SELECT *, 100 * exp(sum(ln(coalesce(monthly_change, 1))) OVER (ORDER BY month)) AS price_index FROM c
"""


def laptop_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How prices move from month to month, each laptop compared only with itself."""
    return prices.monthly_price_index(read_table(spark, base_dir, "laptop_feed").where(cleaning.plausible()))


PEER_PRICE_OUTLIERS_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (feed_file, feed_line) feed_file, feed_line, laptop_ID, TypeName, CAST({RAM_GB_SQL} AS VARCHAR) || 'GB' AS Ram,
         CAST(Price_euros AS DECIMAL(12, 2)) AS price FROM laptop_feed WHERE {PLAUSIBLE_SQL}
),
q AS (SELECT TypeName, Ram, count(*) AS peers, quantile_disc(price, 0.25) AS q1, quantile_disc(price, 0.75) AS q3 FROM v GROUP BY ALL),
l AS (SELECT TypeName, Ram, peers, q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit FROM q)
SELECT feed_file, feed_line, laptop_ID, v.TypeName, v.Ram, CAST(price AS DOUBLE) AS price, CAST(lower_limit AS DOUBLE) AS lower_limit,
       CAST(upper_limit AS DOUBLE) AS upper_limit, peers
FROM v JOIN l ON v.TypeName IS NOT DISTINCT FROM l.TypeName AND v.Ram = l.Ram WHERE price < lower_limit OR price > upper_limit
"""


def peer_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plausible feed rows whose price is far from that of laptops of the same type and RAM."""
    rows = (cleaning.remove_outliers(read_table(spark, base_dir, "laptop_feed"))
            .select("feed_file", "feed_line", "laptop_ID", "TypeName", "Ram", F.col("Price_euros").cast("decimal(12,2)").alias("price")))
    found = prices.peer_outliers(versions(rows), ["TypeName", "Ram"])
    return found.withColumns({c: F.col(c).cast("double") for c in ("price", "lower_limit", "upper_limit")})
