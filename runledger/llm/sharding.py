"""Sharding by jump consistent hashing.

A row's key and the number of shards alone decide its shard, without a ring
table.  When a shard is appended, only the rows that it takes move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.columns import set_aside

# A key jumps ln(shards) times on average; more than this many jumps has a
# chance far below one in 10**60 for any number of shards that fits an int.
MAX_JUMPS = 128
BLOCKS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; a NULL key has a fixed shard too.

    From bucket b the key jumps to floor((b + 1) / r), with r drawn from (0, 1]
    by a hash of key and b, until it would leave the range; the last bucket
    before that is the shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(bucket: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, bucket), 33) + 1) / F.lit(float(1 << 31))
        return F.floor((bucket + 1) / draw).cast("long")

    zero = F.lit(0).cast("long")
    state = F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))),
        F.struct(zero.alias("at"), jump(zero).alias("next")),
        lambda s, _: F.when(s["next"] < shards, F.struct(s["next"].alias("at"), jump(s["next"]).alias("next"))).otherwise(s),
    )
    return state["at"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key_col: str = "doc_id", spread_by: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    All columns stay; existing columns of these two names are replaced.  Rows
    with equal keys (NULL is one too) share a shard and may swap slots between
    runs.  Slots come from ``BLOCKS`` blocks per shard, numbered on their own
    and set behind each other by a table of ``shards`` x ``BLOCKS`` counts, so
    no task sorts a whole shard.  Where one key may hold very many rows, name
    columns that tell them apart in ``spread_by``.
    """
    aside, back = set_aside([c for c in docs.columns if c not in ("shard", "slot")])
    placed = docs.select(
        *aside,
        F.col(key_col).alias("key"),
        jump_shard(F.col(key_col), shards).alias("shard"),
        F.pmod(F.xxhash64(key_col, *spread_by, F.lit("block")), F.lit(BLOCKS)).cast("int").alias("block"),
    )
    in_block = Window.partitionBy("shard", "block").orderBy(F.xxhash64("key", F.lit("slot")), "key")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")
    )
    return (
        placed.withColumn("number", F.row_number().over(in_block))
        .join(offsets, ["shard", "block"])
        .select(*back, "shard", (F.col("ahead") + F.col("number") - 1).cast("long").alias("slot"))
    )
