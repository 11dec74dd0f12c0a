"""Records of raw CSV drops: reading them in any encoding and layout, and judging them.

A drop is one file as its shop sent it. A record is taken in if its bytes are
valid, it has a field for each column of its header, and its numbers are numbers.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.sources.tables import FEED_CATALOG_COLUMNS, FEED_SCHEMA

DECLARED_TYPES = {c: FEED_SCHEMA[c].dataType.simpleString() for c in FEED_CATALOG_COLUMNS}
WHOLE_NUMBER = r"\A-?[0-9]+\z"
NUMBER = r"\A-?[0-9]+([.][0-9]+)?\z"
BATCH_RECORDS = 2000
RECORD_SCHEMA = "drop_id long, feed_file string, record_no long, header array<string>, fields array<string>, undecodable boolean"


def file_records(content: bytes, encoding: str) -> Iterator[tuple[list[str], bool]]:
    """Each record's fields, and whether it holds bytes that are invalid in ``encoding``."""
    csv.field_size_limit(max(len(content), 1 << 17))
    # Invalid bytes become lone surrogates, so they stay in their own record.
    text = io.StringIO(content.decode(encoding, "surrogateescape"), newline="")
    for fields in csv.reader(text):
        if fields:
            shown = [f.encode("utf-8", "replace").decode() for f in fields]
            yield shown, any("\udc80" <= c <= "\udcff" for f in fields if not f.isascii() for c in f)


def drop_records(drops: DataFrame) -> DataFrame:
    """One row per record of each drop; number 0 is the header itself."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for drop in batch.to_pylist():
                records = enumerate(file_records(drop["content"], drop["encoding"]))
                header = None
                # A few records at a time, however large the file is.
                while part := list(islice(records, BATCH_RECORDS)):
                    header = header or part[0][1][0]
                    yield pa.RecordBatch.from_pylist(
                        [{"drop_id": drop["drop_id"], "feed_file": drop["feed_file"], "record_no": n,
                          "header": header, "fields": fields, "undecodable": bad} for n, (fields, bad) in part], schema)

    text = pa.list_(pa.string())
    schema = pa.schema([("drop_id", pa.int64()), ("feed_file", pa.string()), ("record_no", pa.int64()),
                        ("header", text), ("fields", text), ("undecodable", pa.bool_())])
    return drops.select("drop_id", "feed_file", "encoding", "content").mapInArrow(read, RECORD_SCHEMA)


def fits(value: Column, data_type: str) -> Column:
    """Whether a text is a value of ``data_type``; every text is a string."""
    if data_type == "bigint":
        return F.regexp_like(value, F.lit(WHOLE_NUMBER)) & value.try_cast("bigint").isNotNull()
    return F.regexp_like(value, F.lit(NUMBER)) if data_type == "double" else F.lit(True)


def field(name: str) -> Column:
    """A record's value in the column ``name``; NULL where its file lacks the column."""
    place = F.array_position("header", name).cast("int")
    return F.when(place > 0, F.get("fields", place - 1))


def reject_reason() -> Column:
    """Why a record can't be taken in; NULL if it can."""
    bad = F.lit(False)
    for name, data_type in DECLARED_TYPES.items():
        may_be_empty = F.lit(False) if name == "laptop_ID" else field(name) == ""
        bad = bad | F.coalesce(~(may_be_empty | fits(field(name), data_type)), F.lit(False))
    return (F.when(F.col("undecodable"), "undecodable")
            .when(F.size("fields") != F.size("header"), "field_count").when(bad, "bad_value"))


def catalog_rows(records: DataFrame) -> DataFrame:
    """Records in the catalog's declared columns and types; empty fields are NULL."""
    typed = [F.nullif(field(c), F.lit("")).try_cast(t).alias(c) for c, t in DECLARED_TYPES.items()]
    return records.select(*typed, "feed_file", F.col("record_no").alias("feed_line"), "drop_id")


def schema_drift(records: DataFrame) -> DataFrame:
    """Per source, the columns that drops add, lack or fill with another type.

    Values are first counted per drop and column, so a source with most of the
    files is spread over many groups.
    """
    declared = F.array(*[F.lit(c) for c in DECLARED_TYPES])
    headers = records.where("record_no = 0").select("drop_id", F.substring_index("feed_file", "/", 1).alias("source"), "header")
    cells = (whole_records(records)
             .select("drop_id", F.explode(F.arrays_zip("header", "fields")).alias("cell"))
             .select("drop_id", F.col("cell.header").alias("column_name"), F.col("cell.fields").alias("value")).where("value != ''"))
    misfit = F.lit(False)
    for name, data_type in DECLARED_TYPES.items():
        if data_type != "string":
            misfit = misfit | ((F.col("column_name") == name) & ~fits(F.col("value"), data_type))
    counts = cells.groupBy("drop_id", "column_name").agg(
        F.count_if(~fits(F.col("value"), "bigint")).alias("not_bigint"),
        F.count_if(~fits(F.col("value"), "double")).alias("not_double"), F.count_if(misfit).alias("misfits"))
    named = headers.select("drop_id", "source", F.explode(F.array_distinct("header")).alias("column_name"))
    known = F.col("column_name").isin(list(DECLARED_TYPES))
    change = F.when(~known, "added").when(F.col("misfits") > 0, "retyped")
    present = named.join(counts, ["drop_id", "column_name"], "left").withColumn("change", change).where("change is not null")
    missing = (headers.select("drop_id", "source", F.explode(F.array_except(declared, "header")).alias("column_name"))
               .withColumn("change", F.lit("missing")))
    types = F.create_map(*[F.lit(x) for item in DECLARED_TYPES.items() for x in item])
    found = (F.when(F.sum("not_bigint") == 0, "bigint").when(F.sum("not_double") == 0, "double")
             .when(F.sum("not_double") > 0, "string"))
    return (present.unionByName(missing, allowMissingColumns=True).groupBy("source", "column_name", "change")
            .agg(F.count(F.lit(1)).alias("drops"), found.alias("found_type"), F.coalesce(F.sum("misfits"), F.lit(0)).alias("misfits"))
            .select("source", "column_name", "change", F.try_element_at(types, "column_name").alias("declared_type"),
                    "found_type", "drops", "misfits"))


# Types that a column may get, narrowest first; a text that fits none of them makes it a string.
INFERRED_TYPES = ("bigint", "double", "date", "boolean")


def fits_inferred(value: Column, data_type: str) -> Column:
    """Whether a text is a value of one of ``INFERRED_TYPES``."""
    if data_type == "date":
        return F.regexp_like(value, F.lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")) & value.try_cast("date").isNotNull()
    if data_type == "boolean":
        return F.lower(value).isin("true", "false")
    return fits(value, data_type)


def inferred_columns(records: DataFrame) -> DataFrame:
    """The narrowest type that fits each column in every file: column_name, inferred_type, drops, filled.

    ``records`` are those of ``drop_records``. What a set of values leaves possible is one
    truth value for each type; sets are merged by AND, so Spark merges them within
    tasks first and a column costs one row for each task, however many files there
    are. A column without values is a string. Of columns that share a name within
    a file the first counts. Broken records are skipped.
    """
    named = (records.where("record_no = 0").select(F.explode(F.array_distinct("header")).alias("column_name"))
             .groupBy("column_name").agg(F.count(F.lit(1)).alias("drops")))
    cell = F.explode(F.transform(F.array_distinct("header"), lambda name: F.struct(
        name.alias("column_name"), F.get("fields", (F.array_position("header", name) - 1).cast("int")).alias("value"))))
    possible = [F.bool_and(fits_inferred(F.col("value"), t)).alias(t) for t in INFERRED_TYPES]
    found = (whole_records(records).select(cell.alias("cell")).select("cell.*").where("value != ''")
             .groupBy("column_name").agg(F.count(F.lit(1)).alias("filled"), *possible))
    narrowest = F.coalesce(*[F.when(F.col(t), F.lit(t)) for t in INFERRED_TYPES], F.lit("string"))
    return (named.join(found, "column_name", "left")
            .select("column_name", narrowest.alias("inferred_type"), "drops", F.coalesce("filled", F.lit(0)).alias("filled")))


def whole_records(records: DataFrame) -> DataFrame:
    """Records with valid bytes and a field for each column; headers are left out."""
    return records.where("record_no > 0 and not undecodable and size(fields) = size(header)")


def typed_records(records: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Whole records as a table with these (name, type) columns; empty and absent fields are NULL.

    Names that differ in letter case only can't stand in one table, nor can an
    empty one: such a column gets its place in the list as an ending.
    """
    used: set[str] = set()
    typed = []
    for place, (name, data_type) in enumerate(columns, 1):
        shown = name
        while not shown or shown.lower() in used:
            shown = f"{shown}_{place}"
        used.add(shown.lower())
        typed.append(F.nullif(field(name), F.lit("")).cast(data_type).alias(shown))
    return whole_records(records).select(*typed)
