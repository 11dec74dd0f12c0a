"""Building blocks shared by the operators: stored intermediate tables, joins of summaries and global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.session import scratch_path


def materialize(df: DataFrame, job: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor recomputes from this table, not from the
    start of the job) and stores columns compactly, which is faster than an
    RDD checkpoint of the same rows. Spark knows the size of a stored table
    while it plans, so a small one is broadcast and the other side of its join
    is not shuffled.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def attach_summary(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Every row of ``df`` with its group's other columns of ``summary``.

    ``summary`` has one row per combination of ``keys``; NULL is a group like
    any other. It is stored first, see ``materialize``.
    """
    side = materialize(summary.withColumnsRenamed({k: f"_summary_{k}" for k in keys}), "join_side")
    same = [F.col(k).eqNullSafe(F.col(f"_summary_{k}")) for k in keys]
    return df.join(side, same).drop(*[f"_summary_{k}" for k in keys])


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total ``order``.

    A window over the whole table would pull every row into one task. Instead
    the rows are range-partitioned and sorted by Spark, numbered inside each
    partition, and each partition's offset is the running total of the
    partition sizes before it (one small row per partition). The sorted rows
    are written once first, so the numbering and the offsets come from the
    same rows. ``order`` must be total (end it with a unique key).
    """
    ordered = df.orderBy(*order).withColumn("_row_mid", F.monotonically_increasing_id())
    ordered = ordered.transform(materialize)
    part = F.shiftright(F.col("_row_mid"), 33)
    sizes = ordered.groupBy(part.alias("_row_part")).agg(F.count(F.lit(1)).alias("_row_n"))
    offsets = sizes.select(
        "_row_part",
        F.coalesce(F.sum("_row_n").over(Window.orderBy("_row_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_row_offset"))
    within = F.col("_row_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.join(F.broadcast(offsets), part == F.col("_row_part"))
            .withColumn(name, F.col("_row_offset") + within + 1)
            .drop("_row_mid", "_row_part", "_row_offset"))


def first_rows_with_position(df: DataFrame, order: list[Column], n: int,
                             name: str = "position", skip: int = 0) -> DataFrame:
    """The rows at places ``skip + 1 .. skip + n`` of ``order``, numbered.

    Spark plans this as a top-k (each task keeps only its best rows) instead
    of a full sort; the numbering runs over the at most ``n`` rows kept.
    """
    top = df.orderBy(*order)
    if skip:
        top = top.offset(skip)
    top = top.limit(n)
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)))
