"""Price statistics that compare a laptop with itself over time, or with its peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.operators.common import attach_summary


def monthly_price_index(versions: DataFrame) -> DataFrame:
    """A chained price index by month: month, laptops, changed, monthly_change, price_index.

    A price stays valid until a later version replaces it, but prices aren't
    repeated for the months between: an unchanged price adds nothing to the sum
    of logarithms, only to the number of laptops. So the work grows with the
    versions, however many months they span. Repeated versions change nothing.
    """
    month = F.trunc("received_at", "month").alias("month")
    last = F.max_by("Price_euros", F.struct("received_at", "feed_file", "feed_line")).alias("price")
    by_time = Window.partitionBy("laptop_ID").orderBy("month")
    steps = (versions.groupBy("laptop_ID", month).agg(last)
             .withColumn("before", F.lag("price").over(by_time)).groupBy("month")
             .agg(F.count_if(F.col("before").isNull()).alias("joined"),
                  F.count_if(F.col("price") != F.col("before")).alias("changed"),
                  F.sum(F.log(F.col("price") / F.col("before"))).alias("log_change")))
    months = steps.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    # From here on there is one row for each month.
    so_far = Window.orderBy("month")
    known = F.coalesce(F.sum("joined").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    change = F.when(F.col("known") > 0, F.coalesce("log_change", F.lit(0.0)) / F.col("known"))
    return (months.join(steps, "month", "left").withColumn("known", known)
            .withColumn("log_mean", change)
            .select("month", (F.col("known") + F.coalesce("joined", F.lit(0))).alias("laptops"),
                    F.coalesce("changed", F.lit(0)).alias("changed"), F.exp("log_mean").alias("monthly_change"),
                    (100 * F.exp(F.sum(F.coalesce("log_mean", F.lit(0.0))).over(so_far))).alias("price_index")))


def peer_outliers(rows: DataFrame, peers: list[str], price: str = "price") -> DataFrame:
    """Rows priced far outside the middle half of their peers, with the limits and the number of peers.

    ``price`` is a decimal. Peers agree in all columns of ``peers``, where NULL is a value like any
    other. The quartiles come from the number of rows at each price, so a group
    with most of the rows is no larger than its distinct prices.
    """
    per_price = rows.groupBy(*peers, price).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*peers)
    up_to = F.sum("n").over(group.orderBy(price))
    placed = per_price.withColumns({"up_to": up_to, "peers": F.sum("n").over(group)})
    quartiles = placed.groupBy(*peers).agg(
        F.max("peers").alias("peers"),
        F.min(F.when(F.col("up_to") * 4 >= F.col("peers"), F.col(price))).alias("q1"),
        F.min(F.when(F.col("up_to") * 4 >= F.col("peers") * 3, F.col(price))).alias("q3"))
    reach = F.lit(1.5).cast("decimal(2,1)") * (F.col("q3") - F.col("q1"))
    limits = quartiles.select(*peers, (F.col("q1") - reach).alias("lower_limit"), (F.col("q3") + reach).alias("upper_limit"), "peers")
    return attach_summary(rows, limits, peers).where(~F.col(price).between(F.col("lower_limit"), F.col("upper_limit")))
