"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.session import saved


def join_hot(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``groups`` (one row per ``key``), where one key may hold a large share of ``rows``.

    The second join column makes Spark deal out both sides for this join
    alone, which lets adaptive execution split the hot key over many tasks.
    """
    deal = F.xxhash64(key)
    return rows.withColumn("_deal", deal).join(groups.withColumn("_deal", deal), [key, "_deal"]).drop("_deal")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as (node, component), the component being the smallest node reachable.

    Alternates two star operations until nothing changes: every node ties its
    larger neighbours to its smallest one, then its smaller neighbours.  The
    number of passes grows with the logarithm of a component's size.  Each pass
    is written to the shared folder.  Links with a NULL end are ignored; nodes
    whose only link is to themselves are not returned.
    """
    edges = saved(
        links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components"
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == state:
            return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = now
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        )
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = join_hot(both.filter("other > node"), least, "node").select(
            F.col("other").alias("node"), F.col("least").alias("other")
        ).distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = join_hot(large, least, "node").select(
            F.explode(F.array("node", "other")).alias("high"), F.col("least").alias("low")
        )
        edges = saved(small.filter("high != low").distinct(), "components")
