"""Reading the shops' CSV drops with a declared schema, and the raw feed table.

A drop is a CSV file with a header; its lines carry the catalog fields plus
the drop name, line number and capture times. Lines that cannot be read with
the declared types are kept aside in a quarantine table instead of failing
the load or silently becoming NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from catalogkit.sources.tables import FEED_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"
FEED_KEY = ["feed_file", "feed_line"]


def with_corrupt_column(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(CORRUPT_COLUMN, StringType(), True)])


def csv_options(encoding: str = "UTF-8") -> dict[str, str]:
    """Reader options for drops: header line, doubled-quote escapes, quarantine column."""
    return {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_COLUMN,
        "encoding": encoding,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    }


def read_drops(spark: SparkSession, paths: list[str], encoding: str = "UTF-8",
               schema: StructType = FEED_SCHEMA) -> DataFrame:
    """Read drop files with the declared schema (no inference)."""
    return spark.read.schema(with_corrupt_column(schema)).options(**csv_options(encoding)).csv(paths)


def stream_drops(spark: SparkSession, landing: str, encoding: str = "UTF-8",
                 schema: StructType = FEED_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of drop lines from files landing under ``landing`` (a path or glob)."""
    reader = spark.readStream.schema(with_corrupt_column(schema)).options(**csv_options(encoding))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw table, with its declared schema: it may hold no line yet."""
    return spark.read.schema(StructType(FEED_SCHEMA.fields + [StructField("received_date", DateType())])).parquet(path)


def split_quarantine(lines: DataFrame, origin: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Readable lines (declared columns only) and unreadable ones (raw text).

    ``origin`` names further columns of ``lines`` that only the unreadable ones keep.
    """
    origin = origin or []
    good = lines.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN, *origin)
    bad = lines.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col(CORRUPT_COLUMN).alias("line"), F.current_timestamp().alias("quarantined_at"), *origin)
    return good, bad


def write_drops(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write catalog lines as CSV drops with a header (the format ``read_drops`` reads)."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", encoding).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))


def new_lines_only(batch: DataFrame, raw: DataFrame | None) -> DataFrame:
    """Lines of ``batch`` not yet in the raw table, each (file, line) once.

    The raw table is partitioned by received date, and only the partitions of
    the dates present in the batch are read (a short list: one entry per
    arrival day), so the check costs what the batch spans, not the whole
    history.
    """
    fresh = batch.dropDuplicates(FEED_KEY).withColumn("received_date", F.to_date("received_at"))
    if raw is None:
        return fresh
    days = [r[0] for r in fresh.select("received_date").distinct().collect()]
    seen = raw.where(F.col("received_date").isin(days)).select(*FEED_KEY, "received_date")
    return fresh.join(seen, [*FEED_KEY, "received_date"], "left_anti")
