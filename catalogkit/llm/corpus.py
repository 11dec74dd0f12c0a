"""Reading the corpus tables, and text helpers that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Bytes of text that a Python process is sent at once.
BATCH_BYTES = 4 << 20


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def send_small_batches(spark: SparkSession) -> None:
    """Limits the batches of rows that Python processes are sent, unless the session has a limit already.

    By default 10,000 rows go at once. With long texts these are tens of MB, held
    several times over by the executor and by each of its Python processes. The
    limit stays in the session, as Spark reads it when a result is asked for.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def remainder(key: Column, buckets: int) -> Column:
    """A repeatable bucket of a key: CRC-32 of its text, modulo ``buckets``."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
