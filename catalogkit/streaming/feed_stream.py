"""Structured Streaming jobs over the catalog drops landing folder.

All jobs keep their progress in a checkpoint folder, so a stopped job
restarted with the same checkpoint continues where it stopped: files already
processed are not read again, and a micro-batch that was cut off is replayed
with the same id. Sinks are idempotent for such replays:

* the raw table skips lines it already holds (by drop file and line);
* keyed tables take each micro-batch as a part named by its batch id
  (``catalogkit.sources.store``), so a replayed batch adds nothing, and readers
  take the newest row of each key;
* alerts and the per-key state are such tables too.

No job loses a line: those that can't be read are kept as text beside the job's
table, under its name with ``_unreadable``.

``run`` starts a query with the ``availableNow`` trigger: it processes what
has landed and stops, which suits scheduled runs; pass a processing-time
trigger for an always-on job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from catalogkit.functions.timeconv import instant_to_ntz, ntz_diff_micros, ntz_to_instant
from catalogkit.operators.common import materialize
from catalogkit.operators.lookup import latest_by_key
from catalogkit.sources import feed_csv, fs, store

DAY = "24 hours"


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming query that processes what is available, or runs by ``trigger``."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def finish(query: StreamingQuery) -> None:
    """Wait until the query ends; raises what made it fail."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> None:
    """Start a streaming query and wait until it has processed what is available."""
    finish(start(writer, checkpoint, trigger))


def set_unreadable_aside(batch: DataFrame, batch_id: int, root: str, table: str) -> DataFrame:
    """The readable lines of ``batch``; the others go to ``<table>_unreadable``."""
    good, bad = feed_csv.split_quarantine(batch)
    if not bad.isEmpty():
        store.add_part(bad, root, f"{table}_unreadable", batch_id)
    return good


def newest_rows(spark: SparkSession, root: str, table: str, keys: list[str],
                newest_first: list[Column] | None = None) -> DataFrame | None:
    """Each key's newest row over all micro-batches; None when ``table`` has none.

    ``newest_first`` orders a key's rows; by default a later batch wins.
    """
    rows = store.read_parts(spark, root, table)
    if rows is None:
        return None
    return latest_by_key(rows, keys, [*(newest_first or []), F.col(store.PART).desc()]).drop(store.PART)


# --- raw ingest ---------------------------------------------------------------

def ingest_stream(spark: SparkSession, landing: str, raw_root: str, checkpoint: str,
                  encoding: str = "UTF-8", trigger: dict | None = None) -> None:
    """Append newly landed drop lines to the raw table, quarantining bad lines."""
    raw_root = raw_root.rstrip("/")
    data_dir = f"{raw_root}/data"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.transform(materialize)
        good, bad = feed_csv.split_quarantine(lines)
        raw = feed_csv.read_raw_table(spark, data_dir) if fs.exists(spark, data_dir) else None
        feed_csv.new_lines_only(good, raw).write.mode("append").partitionBy("received_date").parquet(data_dir)
        if not bad.isEmpty():
            store.add_part(bad, raw_root, "quarantine", batch_id)

    run(feed_csv.stream_drops(spark, landing, encoding).writeStream.foreachBatch(each_batch),
        checkpoint, trigger)


# --- newest version per key ---------------------------------------------------

def _newest_first():
    return [F.col("received_at").desc(), F.col("feed_file").desc(), F.col("feed_line").desc()]


def latest_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                  table: str = "feed_latest", encoding: str = "UTF-8", trigger: dict | None = None) -> None:
    """Keep ``table`` holding the newest version of every ``laptop_ID``.

    Each micro-batch is reduced to its newest line per key, and readers choose
    between batches by the same rule, so an older version arriving late never
    replaces a newer one and repeated lines change nothing.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        good = set_unreadable_aside(batch.transform(materialize), batch_id, root, table)
        store.add_part(latest_by_key(good, "laptop_ID", _newest_first()), root, table, batch_id)

    run(feed_csv.stream_drops(spark, landing, encoding).writeStream.foreachBatch(each_batch),
        checkpoint, trigger)


# --- hourly listings ----------------------------------------------------------

def read_latest(spark: SparkSession, root: str, table: str = "feed_latest") -> DataFrame:
    """The newest version of every key, as of the last batch."""
    return newest_rows(spark, root, table, ["laptop_ID"], _newest_first())


def hourly_listings_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           table: str = "hourly_listings", encoding: str = "UTF-8",
                           trigger: dict | None = None) -> None:
    """Listings per hour of listing time and laptop type, late listings left out.

    A listing is late when it arrives more than a day after it was listed;
    those are filtered out, and the 24-hour watermark on the listing time lets
    Spark drop the state of hours that can no longer change. Repeated lines
    are dropped within the watermark. Each batch adds the counts that changed,
    and readers take the latest of each (window, type). Unreadable lines have a
    small stream of their own, since the counts no longer hold lines.
    """
    drops = feed_csv.stream_drops(spark, landing, encoding)
    lines, _ = feed_csv.split_quarantine(drops)
    on_time = lines.where(ntz_diff_micros("listed_at", "received_at") <= 86_400_000_000)
    counted = (on_time.withColumn("_event", ntz_to_instant("listed_at"))
               .withWatermark("_event", DAY)
               .dropDuplicatesWithinWatermark(feed_csv.FEED_KEY)
               .groupBy(F.window("_event", "1 hour"), "TypeName")
               .agg(F.count(F.lit(1)).alias("listings"))
               .select(instant_to_ntz(F.col("window.start")).alias("window_start"),
                       instant_to_ntz(F.col("window.end")).alias("window_end"),
                       "TypeName", "listings"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.add_part(batch, root, table, batch_id)

    def each_drop(batch: DataFrame, batch_id: int) -> None:
        set_unreadable_aside(batch, batch_id, root, table)

    aside = start(drops.writeStream.foreachBatch(each_drop), f"{checkpoint}_unreadable", trigger)
    run(counted.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, trigger)
    finish(aside)


def read_hourly_listings(spark: SparkSession, root: str, table: str = "hourly_listings") -> DataFrame:
    """Hourly listing counts as of the last batch (a later count replaces an earlier one)."""
    return newest_rows(spark, root, table, ["window_start", "TypeName"])


# --- price drop alerts --------------------------------------------------------

VERSION_ORDER = ["received_at", "feed_file", "feed_line"]


def price_drop_alerts(batch: DataFrame, last: DataFrame | None, drop_ratio: float = 0.8
                      ) -> tuple[DataFrame, DataFrame]:
    """Alerts of one micro-batch and each key's newest version afterwards.

    ``last`` holds the newest version of each key in each earlier batch (the
    state kept between batches); only the keys present in the batch are looked
    up in it. The batch's versions of a key are ordered after
    that version; versions not newer than it were seen before (a replay or a
    repeated line) and are left out. Each remaining version is compared with
    the one before it with ``lag`` over the key's versions, so the work stays
    in the JVM and only keys present in the batch are read from the state.
    """
    priced = (batch.where(F.col("Price_euros").isNotNull())
              .select("laptop_ID", *VERSION_ORDER, F.col("Price_euros").alias("price"))
              .dropDuplicates(["feed_file", "feed_line"]))
    if last is not None:
        seen = latest_by_key(last.join(priced.select("laptop_ID").distinct(), "laptop_ID", "left_semi"), "laptop_ID",
                             [F.col(c).desc() for c in VERSION_ORDER])
        newer = (priced.join(seen.select("laptop_ID", *[F.col(c).alias(f"_seen_{c}") for c in VERSION_ORDER]),
                             "laptop_ID", "left")
                 .where(F.col("_seen_received_at").isNull()
                        | (F.struct(*VERSION_ORDER) > F.struct(*[f"_seen_{c}" for c in VERSION_ORDER])))
                 .select(*priced.columns))
        versions = newer.withColumn("_from_state", F.lit(False)).unionByName(
            seen.select(*priced.columns).withColumn("_from_state", F.lit(True)))
    else:
        versions = priced.withColumn("_from_state", F.lit(False))
    key_order = Window.partitionBy("laptop_ID").orderBy(*VERSION_ORDER)
    compared = versions.withColumn("previous_price", F.lag("price").over(key_order))
    # Spark sorts NaN above all numbers, but a price after NaN is no drop.
    alerts = compared.where(~F.col("_from_state") & ~F.isnan("previous_price")
                            & (F.col("price") <= F.lit(drop_ratio) * F.col("previous_price")))
    alerts = alerts.select("laptop_ID", "feed_file", "feed_line", "received_at", "previous_price",
                           F.col("price").alias("new_price"))
    newest = latest_by_key(versions.drop("_from_state"), "laptop_ID",
                           [F.col(c).desc() for c in VERSION_ORDER])
    return alerts, newest


def price_drop_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      drop_ratio: float = 0.8, encoding: str = "UTF-8", trigger: dict | None = None) -> None:
    """Alert for every version priced at least 20% below its key's previous one.

    Tables under ``root``: ``price_alerts`` (the alerts) and
    ``price_last_version`` (each key's newest version, the state carried from
    batch to batch). Both take each micro-batch once by its id, so a batch
    replayed after a restart adds no alert twice.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        good = set_unreadable_aside(batch.transform(materialize), batch_id, root, "price_alerts")
        known = store.read_parts(spark, root, "price_last_version")
        alerts, newest = price_drop_alerts(good, known, drop_ratio)
        store.add_part(alerts, root, "price_alerts", batch_id)
        store.add_part(newest, root, "price_last_version", batch_id)

    run(feed_csv.stream_drops(spark, landing, encoding).writeStream.foreachBatch(each_batch),
        checkpoint, trigger)


def read_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert written so far, one per version."""
    return newest_rows(spark, root, "price_alerts", ["feed_file", "feed_line"])
