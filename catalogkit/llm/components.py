"""Connected components of a link table, with every step a join or an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogkit.operators.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every linked node but the smallest of each component.

    ``links`` has two columns of node ids; ``component`` is the smallest id that
    a node can reach. Alternates two steps until nothing changes: every node
    links its larger neighbours to its smallest one, then its smaller
    neighbours. Each step only replaces links, so their number never grows.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .distinct().transform(materialize, "links"))
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links
        state = now
        both = links.union(links.select("component", "node")).toDF("at", "other")
        least = both.groupBy("at").agg(F.least("at", F.min("other")).alias("low"))
        large = both.where("other > at").join(least, "at").select(F.col("other").alias("at"), "low").distinct()
        least = large.groupBy("at").agg(F.min("low").alias("lowest"))
        small = large.join(least, "at")
        links = (small.select("at", "lowest").union(small.where("low > lowest").select("low", "lowest"))
                 .toDF("node", "component").distinct().transform(materialize, "links"))
