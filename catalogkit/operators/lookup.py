"""Key and price lookups over the catalog, answered for whole batches of probes.

A probe batch is a DataFrame; each operator returns one row per probe with
NULL on a miss. Price questions are answered from a per-price index (one row
per distinct price with the smallest and largest id at that price), which is
far smaller than the catalog.

"Next price above x" and "last price at or below x" are as-of lookups, which
Spark has no join for. They are answered by one sweep over the sorted amounts
and prices, see ``price_sweep``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.operators.common import materialize


def latest_by_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (e.g. the latest line).

    Spark plans the ``row_number() == 1`` filter as a group limit applied in
    each task before the shuffle, so a key repeated many times sends one row
    per task across the network, not all of its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank_in_key", F.row_number().over(w)).where("_rank_in_key = 1").drop("_rank_in_key")


def latest_catalog(inventory: DataFrame) -> DataFrame:
    """The lookup catalog: the row with the greatest ``line_no`` for each ``Id``."""
    return latest_by_key(inventory, "Id", [F.col("line_no").desc()])


def lookup_ids(probes: DataFrame, catalog: DataFrame, probe_column: str = "requested_id",
               key: str = "Id", columns: list[str] | None = None) -> DataFrame:
    """Left-join each probe to the catalog row with exactly that key.

    Keys are compared as exact text: padded keys miss and NULL never matches.
    The catalog side is stored first: Spark broadcasts it when it is small, and
    otherwise splits the probes of a popular key.
    """
    columns = columns or []
    side = catalog.select(F.col(key).alias("_hit_key"), *columns)
    joined = probes.join(materialize(side, "join_side"), F.col(probe_column) == F.col("_hit_key"), "left")
    return joined.withColumn("found", F.col("_hit_key").isNotNull()).drop("_hit_key")


def price_index(catalog: DataFrame, price: str = "Price", key: str = "Id") -> DataFrame:
    """One row per distinct price: its smallest and largest key and item count."""
    return (catalog.where(F.col(price).isNotNull())
            .groupBy(F.col(price).alias("price"))
            .agg(F.min(key).alias("min_key"), F.max(key).alias("max_key"),
                 F.count(F.lit(1)).alias("items")))


def exact_price(probes: DataFrame, index: DataFrame, amount: str = "amount") -> DataFrame:
    """The smallest key at exactly ``amount`` for each probe, NULL when none."""
    side = index.select(F.col("price").alias("_exact_price"), F.col("min_key").alias("_exact_key"))
    return (probes.join(materialize(side, "join_side"), F.col(amount) == F.col("_exact_price"), "left")
            .drop("_exact_price").withColumnRenamed("_exact_key", "match_key"))


def price_sweep(amounts: DataFrame, index: DataFrame) -> DataFrame:
    """The items around each amount: rows (amount, below, at_or_above, above).

    ``amounts`` has one column. Each answer is an entry of ``index`` as a struct
    (price, min_key, max_key): the last price up to the amount, the first from it
    on and the first beyond it, NULL where there is none.

    Amounts and prices are range-partitioned and sorted together once. Within a
    partition the last price seen is carried along, upwards and downwards; what
    a partition lacks at its borders comes from a scan over one row per partition.
    """
    entry = F.struct("price", "min_key", "max_key")
    values = (amounts.toDF("amount").where("amount is not null").distinct()
              .unionByName(index.select(F.col("price").alias("amount"), entry.alias("entry")), allowMissingColumns=True)
              .groupBy("amount").agg(F.max("entry").alias("entry")))
    ordered = (values.repartitionByRange("amount").withColumn("part", F.spark_partition_id()).transform(materialize, "price_sweep"))
    carried = (Window.unboundedPreceding, Window.currentRow)
    earlier = (Window.unboundedPreceding, -1)

    def last(column: str, order: Column, rows: tuple[int, int], *groups: str) -> Column:
        return F.last(column, ignorenulls=True).over(Window.partitionBy(*groups).orderBy(order).rowsBetween(*rows))

    ends = ordered.groupBy("part").agg(F.min("entry").alias("lowest"), F.max("entry").alias("highest"))
    borders = ends.select("part", last("highest", F.asc("part"), earlier).alias("before"),
                          last("lowest", F.desc("part"), earlier).alias("after"))
    return (ordered.select("amount", "part", "entry", last("entry", F.asc("amount"), carried, "part").alias("low"),
                           last("entry", F.desc("amount"), earlier, "part").alias("high"))
            # One row for each partition.
            .join(F.broadcast(borders), "part")
            .select("amount", F.coalesce("low", "before").alias("below"), F.coalesce("entry", "high", "after").alias("at_or_above"),
                    F.coalesce("high", "after").alias("above")))


def first_above(probes: DataFrame, index: DataFrame, amount: str = "amount") -> DataFrame:
    """The cheapest item strictly dearer than ``amount`` (smallest key on ties)."""
    found = price_sweep(probes.select(amount), index).select(F.col("amount").alias("_swept"), "above")
    return (probes.join(materialize(found, "join_side"), F.col(amount) == F.col("_swept"), "left")
            .withColumns({"above_price": F.col("above.price"), "above_key": F.col("above.min_key")}).drop("_swept", "above"))


def range_extremes(probes: DataFrame, index: DataFrame, low: str = "min_price",
                   high: str = "max_price") -> DataFrame:
    """Cheapest and dearest item with ``low <= price <= high``.

    The cheapest is the first price at or above ``low`` and the dearest the last
    at or below ``high``, both from one sweep. They are dropped when nothing lies in
    the range or it is reversed; ties take the smallest key for the cheapest and
    the largest key for the dearest.
    """
    asked = probes.select(low).union(probes.select(high))
    found = price_sweep(asked, index).select("amount", "below", "at_or_above").transform(materialize, "join_side")
    lows = found.select(F.col("amount").alias("_low"), F.col("at_or_above").alias("_first"))
    highs = found.select(F.col("amount").alias("_high"), F.col("below").alias("_last"))
    inside = (F.col("_first.price") <= F.col(high)) & (F.col("_last.price") >= F.col(low))
    return (probes.join(lows, F.col(low) == F.col("_low"), "left").join(highs, F.col(high) == F.col("_high"), "left")
            .withColumns({"cheapest_key": F.when(inside, F.col("_first.min_key")), "dearest_key": F.when(inside, F.col("_last.max_key"))})
            .drop("_low", "_first", "_high", "_last"))


# Whole amounts that a block of the price histogram spans.
BLOCK_SPAN = 1024
# Parts that the blocks are dealt to when their pairs are listed.
PAIR_PARTS = 16


def convolve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of items per asked sum, for pairs of histogram blocks. An item pairs with itself, too."""
    for batch in batches:
        sums: list[int] = []
        pairs: list[int] = []
        for row in batch.to_pylist():
            low, high = np.zeros(BLOCK_SPAN, np.int64), np.zeros(BLOCK_SPAN, np.int64)
            for counts, side in ((low, row["low"]), (high, row["high"])):
                for entry in side:
                    counts[entry["place"]] = entry["items"]
            found = np.convolve(low, high) * (1 if row["same"] else 2)
            asked = [s for s in row["asked"] if s - row["base"] < len(found)]
            sums += asked
            pairs += found[[s - row["base"] for s in asked]].tolist()
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(pairs, pa.int64())], names=["_sum", "_ordered"])


def pair_sums(amounts: DataFrame, index: DataFrame) -> DataFrame:
    """Rows (_sum, _pairs): unordered pairs of different items whose prices sum to an amount.

    An amount has a row, with zero pairs, also when only one item taken twice
    reaches it. Prices and amounts are whole numbers.

    The convolution of the price histogram with itself counts the pairs for every sum at
    once. It is worked out block by block, and only for pairs of blocks whose
    sums can reach an asked amount, so the work depends on the blocks in use and
    not on how many amounts and prices lie in them.
    """
    def block(value: Column) -> Column:
        return F.floor(value / F.lit(BLOCK_SPAN)).cast("long")

    price = F.col("price").cast("long")
    blocks = (index.groupBy(block(price).alias("block"))
              .agg(F.collect_list(F.struct(F.pmod(price, F.lit(BLOCK_SPAN)).alias("place"), "items")).alias("counts"))
              .transform(materialize, "price_blocks"))
    total = F.col("_sum").cast("long")
    # The sums of two blocks reach over two blocks.
    asked = (amounts.select(total.alias("sum"), F.explode(F.array(block(total), block(total) - 1)).alias("both"))
             .groupBy("both").agg(F.collect_set("sum").alias("asked")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PAIR_PARTS - 1)))))
    low = blocks.select(F.col("block").alias("low_block"), F.col("counts").alias("low"), F.pmod("block", F.lit(PAIR_PARTS)).cast("int").alias("part"))
    high = blocks.select(F.col("block").alias("high_block"), F.col("counts").alias("high"))
    pairs = (asked.join(low, "part").where("2 * low_block <= both").join(high, F.col("both") - F.col("low_block") == F.col("high_block"))
             .select("low", "high", "asked", (F.col("low_block") == F.col("high_block")).alias("same"), (F.col("both") * BLOCK_SPAN).alias("base")))
    ordered = (pairs.mapInArrow(convolve_blocks, "_sum long, _ordered long").groupBy("_sum").agg(F.sum("_ordered").alias("_ordered"))
               .where("_ordered > 0"))
    twice = index.select((price * 2).alias("_twice"), F.col("items").alias("_same"))
    return (ordered.join(twice, F.col("_sum") == F.col("_twice"), "left")
            .select("_sum", F.expr("(_ordered - coalesce(_same, 0)) div 2").alias("_pairs")))


def promotion_matches(probes: DataFrame, index: DataFrame, amount: str = "amount") -> DataFrame:
    """Items priced exactly at each ``amount`` and item pairs summing to it.

    Adds ``single_count`` (items at the amount), ``pair_count`` (unordered
    pairs of two different items whose prices sum to it) and ``has_match``
    (one item, or two items where the same item may be taken twice). A NULL
    amount gives NULLs.
    """
    amounts = probes.select(F.col(amount).alias("_sum")).where("_sum is not null").distinct()
    single = index.select(F.col("price").alias("_sum"), F.col("items").alias("_single"))
    found = amounts.join(single, "_sum", "left").join(pair_sums(amounts, index), "_sum", "left")
    known = F.col(amount).isNotNull()
    return (probes.join(materialize(found, "join_side"), F.col(amount) == F.col("_sum"), "left")
            .withColumn("single_count", F.when(known, F.coalesce("_single", F.lit(0))))
            .withColumn("pair_count", F.when(known, F.coalesce("_pairs", F.lit(0))))
            .withColumn("has_match", F.when(known, F.col("_single").isNotNull() | F.col("_pairs").isNotNull()))
            .drop("_sum", "_single", "_pairs"))
