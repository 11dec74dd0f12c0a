"""Profiles of a table: counts, missing values, distinct and repeated values.

Every profile reads the table once. Per-column statistics are computed by
turning each row into (column, value) pairs inside the scan and aggregating
them; partial aggregation in each task shrinks common values before the
shuffle, so a value that fills a third of a column costs no more than a rare
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from catalogkit.operators.common import with_position


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str):
    """NULL, or NaN in a floating column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, name) else c.isNull()


# Typed slots a profiled value is carried in, so values are compared in their
# own type (no text conversion) and the shuffle carries compact values.
_SLOTS = {
    "string": "text", "bigint": "integral", "int": "integral", "smallint": "integral", "tinyint": "integral",
    "double": "floating", "float": "floating", "timestamp": "instant", "timestamp_ntz": "local_time",
    "date": "day", "boolean": "flag",
}
_SLOT_TYPES = {"text": "string", "integral": "bigint", "floating": "double", "instant": "timestamp",
               "local_time": "timestamp_ntz", "day": "date", "flag": "boolean", "other": "string"}


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, missing, distinct and repeated values.

    ``distinct_count`` counts distinct non-missing values (text compared
    exactly); ``repeated_value_count`` counts those found in two or more rows.
    Each value travels in a slot of its own type, so numbers and times are
    grouped as numbers and times, not as text.
    """
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    total = df.count()

    def slotted(i: int, name: str):
        slot = _SLOTS.get(types[name], "other")
        value = F.col(name) if slot != "other" else F.col(name).cast("string")
        fields = [F.lit(i + 1).alias("position")]
        for s_name, s_type in _SLOT_TYPES.items():
            fields.append((F.when(~missing(df, name), value) if s_name == slot
                           else F.lit(None).cast(s_type)).alias(s_name))
        return F.struct(*fields)

    pairs = (df.select(F.explode(F.array(*[slotted(i, n) for i, n in enumerate(names)])).alias("p"))
             .select("p.*"))
    present = F.lit(False)
    for s_name in _SLOT_TYPES:
        present = present | F.col(s_name).isNotNull()
    per_value = pairs.where(present).groupBy("position", *_SLOT_TYPES).agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("position").agg(
        F.sum("n").alias("non_missing_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.count_if(F.col("n") >= 2).alias("repeated_value_count"))
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, n, types[n]) for i, n in enumerate(names)],
        "position int, column_name string, data_type string")
    return (meta.join(per_column, "position", "left")
            .select(
                "column_name", "position", "data_type",
                F.lit(total).cast("bigint").alias("row_count"),
                (F.lit(total) - F.coalesce("non_missing_count", F.lit(0))).cast("bigint").alias("missing_count"),
                F.coalesce("non_missing_count", F.lit(0)).cast("bigint").alias("non_missing_count"),
                F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                F.coalesce("repeated_value_count", F.lit(0)).cast("bigint").alias("repeated_value_count")))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts in floating columns), one pass."""
    counts = df.agg(*[F.count_if(missing(df, n)).alias(n) for n in df.columns])
    return counts.unpivot([], df.columns, "column_name", "missing_count")


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per numeric column.

    NaN counts as missing, as NULL does. One aggregate over the table.
    """
    aggs = []
    for c in columns:
        v = F.when(~missing(df, c), F.col(c).cast("double"))
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max")))
    row = df.agg(F.array(*aggs).alias("stats"))
    return row.select(F.explode("stats").alias("s")).select("s.*")


def value_counts(df: DataFrame, column: str, n: int | None = None,
                 position: str = "position") -> DataFrame:
    """Rows per value (NULL is a value), most frequent first, ties by value.

    With ``n`` only the first ``n`` are kept (a top-k, not a full sort).
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("value").asc_nulls_first()]
    if n is None:
        return with_position(counts, order, position)
    return (counts.orderBy(*order).limit(n)
            .withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select(position, "value", "row_count"))


def duplicate_report(df: DataFrame, column: str) -> DataFrame:
    """Whether ``column`` repeats, and how many values occur more than once."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(F.col("n") > 1).alias("repeated_values")).select(
        F.lit(column).alias("column_name"), (F.col("repeated_values") > 0).alias("has_duplicates"),
        "repeated_values")
