"""Batch ingest of catalog CSV drops into the raw feed table, each file once.

The raw table is Parquet partitioned by ``received_date``. A manifest table
in the same folder lists every file already taken in; a run reads only the
files missing from it, appends the new lines, sets unreadable lines aside in a
quarantine table and then adds the files to the manifest. If a run dies before
that, the next run reads those files again but stores nothing twice:
lines already in the raw table are skipped by key, and unreadable lines by
their file, since those of a file are set aside all at once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.operators.common import materialize
from catalogkit.sources import feed_csv, fs, store


def new_files(spark: SparkSession, landing: str, raw_root: str) -> list[str]:
    """The files under the landing path or glob that the manifest lacks.

    Spark lists the files without reading them and leaves out the known ones, so
    only the new names reach the caller, however long the history is.
    """
    try:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    files = listed.select(F.col("path").alias("file"))
    taken = store.read_parts(spark, raw_root, "manifest")
    if taken is not None:
        files = files.join(taken, "file", "left_anti")
    return sorted(r.file for r in files.collect())


def ingest_drops(spark: SparkSession, landing: str, raw_root: str,
                 encodings: dict[str, str] | None = None) -> dict[str, int]:
    """Take in new drop files under ``landing`` once each.

    ``encodings`` maps a path fragment (for example a shop's folder) to the
    character set of its files; files matching no fragment are read as UTF-8.
    Returns counts of files, lines appended and lines quarantined.
    """
    raw_root = raw_root.rstrip("/")
    data_dir = f"{raw_root}/data"
    files = new_files(spark, landing, raw_root)
    if not files:
        return {"files": 0, "appended": 0, "quarantined": 0}
    groups: dict[str, list[str]] = {}
    for f in files:
        enc = next((e for frag, e in (encodings or {}).items() if frag in f), "UTF-8")
        groups.setdefault(enc, []).append(f)
    lines = None
    for enc, paths in groups.items():
        part = feed_csv.read_drops(spark, paths, enc).withColumn("file", F.col("_metadata.file_path"))
        lines = part if lines is None else lines.unionByName(part)
    lines = lines.transform(materialize)
    good, bad = feed_csv.split_quarantine(lines, ["file"])
    earlier = read_quarantine(spark, raw_root)
    if earlier is not None:
        bad = bad.join(earlier.select("file").distinct(), "file", "left_anti")
    raw = feed_csv.read_raw_table(spark, data_dir) if fs.exists(spark, data_dir) else None
    fresh = feed_csv.new_lines_only(good, raw).transform(materialize)
    appended = fresh.count()
    fresh.write.mode("append").partitionBy("received_date").parquet(data_dir)
    quarantined = bad.count()
    if quarantined:
        _add(bad, raw_root, "quarantine")
    _add(spark.createDataFrame([(f,) for f in files], "file string").withColumn("ingested_at", F.current_timestamp()),
         raw_root, "manifest")
    return {"files": len(files), "appended": appended, "quarantined": quarantined}


def _add(rows: DataFrame, raw_root: str, table: str) -> None:
    last = store.current_part(rows.sparkSession, raw_root, table)
    if not store.add_part(rows, raw_root, table, 0 if last is None else last + 1):
        raise RuntimeError(f"another run has just added to {table!r}; repeat this one")


def read_quarantine(spark: SparkSession, raw_root: str) -> DataFrame | None:
    """Every quarantined line, with the run or micro-batch that set it aside."""
    return store.read_parts(spark, raw_root, "quarantine")


def read_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw feed table (without its partition column)."""
    return feed_csv.read_raw_table(spark, f"{raw_root.rstrip('/')}/data").drop("received_date")
