"""Price reports over the star schema: detail rebuild, group averages, ranks, top-k.

The dimensions are small, fixed-size tables, so the detail join broadcasts
them after a size check and never shuffles the fact table. Ranks inside a
company are computed from per-(company, price) counts instead of sorting all
rows of a company in one task: a company holding a third of the catalog
costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.operators.common import attach_summary, first_rows_with_position, materialize

FACT_DETAIL_COLUMNS = ["laptop_id", "company", "product", "type_name", "inches", "opsys", "ram",
                       "memory", "weight_kg", "price"]
DIMENSION_DETAIL_COLUMNS = ["cpu_brand", "cpu_model", "cpu_speed", "gpu_brand", "gpu_model",
                            "screen_size", "screen_type"]
DETAIL_COLUMNS = FACT_DETAIL_COLUMNS + DIMENSION_DETAIL_COLUMNS


def star_detail(laptop: DataFrame, cpu: DataFrame, gpu: DataFrame, screen: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The laptop detail: the fact, with its columns ``keep`` too, inner-joined to its three dimensions on ids."""
    cpu_side = cpu.select("cpu_id", "cpu_brand", "cpu_model", "cpu_speed")
    gpu_side = gpu.select("gpu_id", "gpu_brand", "gpu_model")
    screen_side = screen.select("screen_id", "screen_size", "screen_type")
    return (laptop.join(cpu_side, "cpu_id").join(gpu_side, "gpu_id").join(screen_side, "screen_id")
            .select(*DETAIL_COLUMNS, *(keep or [])))


def average_by_group(df: DataFrame, group: list[str] | str, value: str, name: str) -> DataFrame:
    """Mean of ``value`` per group (one partial and one final aggregate)."""
    groups = [group] if isinstance(group, str) else group
    return df.groupBy(*groups).agg(F.avg(value).alias(name))


def with_group_average(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Every row with the mean of ``value`` over its group.

    The same numbers as ``avg(value) OVER (PARTITION BY group)``, computed as
    an aggregate joined back, so a large group is never held in one task.
    """
    means = df.groupBy(group).agg(F.avg(value).alias(name))
    return attach_summary(df, means, [group])


def price_rank(df: DataFrame, group: str = "company", price: str = "price",
               name: str = "price_rank") -> DataFrame:
    """``rank()`` of price, dearest first, within each group, on every row.

    rank = 1 + rows of the same group with a strictly higher price. The rows are
    counted per (group, price) and these counts are range-partitioned, so a group
    with very many prices lies in several partitions. Each partition adds up the
    rows above a price, and a sum over one row per group and partition adds those
    of the partitions before it.
    """
    per_price = (df.groupBy(group, price).agg(F.count(F.lit(1)).alias("_at_price"))
                 .repartitionByRange(F.col(group), F.col(price).desc())
                 .withColumn("_part", F.spark_partition_id()).transform(materialize, "price_counts"))
    earlier = (Window.unboundedPreceding, -1)
    parts = per_price.groupBy(group, "_part").agg(F.sum("_at_price").alias("_in_part"))
    before = parts.select(group, "_part", F.sum("_in_part").over(
        Window.partitionBy(group).orderBy("_part").rowsBetween(*earlier)).alias("_before"))
    above = F.sum("_at_price").over(Window.partitionBy(group, "_part").orderBy(F.col(price).desc()).rowsBetween(*earlier))
    ranks = attach_summary(per_price.withColumn("_above", above), before, [group, "_part"]).select(
        group, price, (F.coalesce("_above", F.lit(0)) + F.coalesce("_before", F.lit(0)) + 1).cast("int").alias(name))
    return attach_summary(df, ranks, [group, price])


def group_top_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    """Every row at its group's highest ``value`` (ties kept)."""
    tops = df.groupBy(group).agg(F.max(value).alias("_top"))
    return (attach_summary(df, tops, [group])
            .where(F.col(value) == F.col("_top")).drop("_top"))


def top_n_per_group(df: DataFrame, group: str, order: list[Column], n: int,
                    name: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Spark keeps only ``n`` rows per group in each task before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n).withColumn(
        name, F.col(name).cast("int"))


def price_bands(df: DataFrame, group: str, price: str, width: int = 100) -> DataFrame:
    """Rows per (group, band) with band_low = width * floor(price / width)."""
    band = (F.floor(F.col(price) / width) * width).cast("bigint")
    return df.groupBy(F.col(group), band.alias("band_low")).agg(F.count(F.lit(1)).alias("laptops"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position."""
    return first_rows_with_position(df, order, k, name).withColumn(name, F.col(name).cast("int"))


def unbeaten(df: DataFrame, group: str, low: tuple[str, str], high: str) -> DataFrame:
    """Rows that no other row of their group beats: as low in both ``low`` columns
    and as high in ``high``, and better in one of the three.

    Only the lowest first value for each pair of the other two can stay, and of
    those only the steps at which it falls; these few steps are compared with
    each other and the rows are looked up among them.
    """
    first, second = low
    lowest = df.groupBy(group, high, second).agg(F.min(first).alias(first))
    before = Window.partitionBy(group, high).orderBy(second).rowsBetween(Window.unboundedPreceding, -1)
    steps = (lowest.withColumn("_before", F.min(first).over(before))
             .where(F.col("_before").isNull() | (F.col(first) < F.col("_before"))).drop("_before")
             .transform(materialize, "steps"))
    a, b = steps.alias("a"), steps.alias("b")
    beaten = ((F.col(f"a.{group}") == F.col(f"b.{group}")) & (F.col(f"b.{high}") > F.col(f"a.{high}"))
              & (F.col(f"b.{first}") <= F.col(f"a.{first}")) & (F.col(f"b.{second}") <= F.col(f"a.{second}")))
    best = a.join(b, beaten, "left_anti").transform(materialize, "unbeaten")
    return df.join(best, [group, high, first, second], "left_semi")
