"""Relational databases over JDBC: query scans, parallel reads and set-based upserts.

An upsert writes the source rows to a staging table with Spark's JDBC writer
(in parallel, batched) and then runs one ``INSERT ... ON CONFLICT`` (or
``MERGE``) statement from staging into the target, so the whole load
commits at once in the database. Identifiers are quoted; source keys must be
unique (reduce them first, e.g. with ``operators.lookup.latest_by_key``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """The result of a SQL query on the database as a DataFrame."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def read_table_parallel(spark: SparkSession, url: str, table: str, partition_column: str,
                        lower: int, upper: int, partitions: int, properties: dict[str, str]) -> DataFrame:
    """A whole table read by ``partitions`` tasks, split on a numeric column."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions).options(**properties).load())


def quote(identifier: str) -> str:
    """A double-quoted SQL identifier (embedded quotes doubled)."""
    return '"' + identifier.replace('"', '""') + '"'


def upsert_statement(target: str, staging: str, key: str, columns: list[str],
                     dialect: str = "postgresql") -> str:
    """The statement that upserts every staging row into the target by key.

    ``postgresql`` gives ``INSERT ... ON CONFLICT (key) DO UPDATE``; ``merge``
    gives a standard ``MERGE`` for databases that have it.
    """
    cols = [key] + [c for c in columns if c != key]
    col_list = ", ".join(quote(c) for c in cols)
    updates = [c for c in cols if c != key]
    if dialect == "postgresql":
        sets = ", ".join(f"{quote(c)} = EXCLUDED.{quote(c)}" for c in updates)
        return (f"INSERT INTO {quote(target)} ({col_list}) SELECT {col_list} FROM {quote(staging)} "
                f"ON CONFLICT ({quote(key)}) DO UPDATE SET {sets}")
    if dialect == "merge":
        sets = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in updates)
        values = ", ".join(f"s.{quote(c)}" for c in cols)
        return (f"MERGE INTO {quote(target)} t USING {quote(staging)} s ON t.{quote(key)} = s.{quote(key)} "
                f"WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({values})")
    raise ValueError(f"unknown dialect {dialect!r}")


def stage_and_upsert(df: DataFrame, url: str, target: str, key: str, properties: dict[str, str],
                     staging: str | None = None, dialect: str = "postgresql") -> None:
    """Write ``df`` to a staging table, then upsert it into ``target`` in one statement.

    The statement runs on one connection opened through the JVM's JDBC
    driver manager (PySpark has no public call for a single statement).
    """
    staging = staging or f"{target}_staging"
    df.write.mode("overwrite").jdbc(url, staging, properties=properties)
    sql = upsert_statement(target, staging, key, df.columns, dialect)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        conn.commit()
    finally:
        conn.close()
