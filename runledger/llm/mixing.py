"""Mixing sources to target weights with a splitting tree.

Each source gets a target from its weight.  Its documents lie in blocks; the
blocks of every full pass, and of the last part pass in a permuted order, make
up the source's quota.  A splitting tree halves the vector of quotas from the
whole mix down to single output shards; each half is a random draw without
replacement (multivariate hypergeometric), so every shard gets the exact number
of blocks and the mix's own proportions.  The shards then take disjoint runs of
each source's permuted blocks, and rows are shuffled inside their shard.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.columns import set_aside
from runledger.session import saved

WORD = "[^\\x20\\x09-\\x0D]+"  # runs of anything but ASCII white space
BLOCKS = 1024  # blocks of each source
FILLS = 4  # rows that may close the gap between a source and its target


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` (one row each) with ``weight``: ``weights`` dealt in order of the source's name, NULL last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), order % len(weights) + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, in words.

    The targets share the words of all sources by weight; one that would pass
    ``max_repeats`` times its source's size stops there, and the others share
    the excess by weight until none is above.  Sorted by limit per weight, the
    stopped sources come first, and one level fits all others.
    """
    limit = F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    earlier = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)

    def left(value: Column) -> Column:
        return F.sum(value).over(everything) - F.coalesce(F.sum(value).over(earlier), F.lit(0))

    spent = F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    level = (F.sum("source_size").over(everything) - spent) / left(F.col("weight"))
    levelled = sources.withColumn("_level", level).withColumn("_stops", limit <= F.col("weight") * F.col("_level"))
    shared = F.max(F.when(~F.col("_stops"), F.col("_level"))).over(everything)
    return levelled.withColumn(
        "target", F.when(F.col("_stops"), limit).otherwise(F.col("weight") * shared).cast("double")
    ).drop("_level", "_stops")


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``quotas`` (source_key, quota) drawn apart: one row per source with ``shard_of``, the shard of each of its blocks in turn.

    A node covers the shards ``low`` to ``high`` - 1 and holds the quotas of all
    sources.  Its left half draws its share of the node's blocks: block after
    block goes left with the chance (places left) / (blocks left), which is the
    exact hypergeometric draw.
    """
    whole = lambda x: F.lit(x).cast("long")
    tree = quotas.agg(F.sort_array(F.collect_list(F.struct("source_key", F.col("quota").cast("long").alias("n")))).alias("s")).select(
        whole(0).alias("low"), whole(shards).alias("high"), F.col("s.source_key").alias("keys"), F.col("s.n").alias("n")
    )
    low, high, middle = F.col("low"), F.col("high"), F.floor((F.col("low") + F.col("high")) / 2)

    def draw(state: Column, quota: Column) -> Column:
        def one(t: Column, _: Column) -> Column:
            chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), low, high, t["blocks"]), 33) / F.lit(float(1 << 31))
            goes = F.when(chance * t["blocks"] < t["places"], whole(1)).otherwise(whole(0))
            return F.struct(
                (t["blocks"] - 1).alias("blocks"), (t["places"] - goes).alias("places"), (t["got"] + goes).alias("got")
            )

        start = F.struct(state["blocks"].alias("blocks"), state["places"].alias("places"), whole(0).alias("got"))
        end = F.aggregate(F.array_repeat(F.lit(0), quota.cast("int")), start, one)
        return F.transform(
            F.array(end),
            lambda e: F.struct(
                e["blocks"].alias("blocks"), e["places"].alias("places"), F.concat(state["left"], F.array(e["got"])).alias("left")
            ),
        )[0]

    for _ in range(ceil(log2(shards))):
        total = F.aggregate("n", whole(0), lambda a, x: a + x)
        places = F.floor(total * (middle - low) / (high - low)).cast("long")
        start = F.struct(total.alias("blocks"), places.alias("places"), F.array().cast("array<bigint>").alias("left"))
        drawn = tree.withColumn("left", F.aggregate("n", start, draw, lambda s: s["left"]))
        halves = F.array(
            F.struct(low.alias("low"), middle.alias("high"), F.col("left").alias("n")),
            F.struct(middle.alias("low"), high.alias("high"), F.zip_with("n", "left", lambda a, b: a - b).alias("n")),
        )
        tree = drawn.select("keys", F.explode(F.filter(halves, lambda h: h["low"] < h["high"])).alias("h")).select(
            "keys", "h.low", "h.high", "h.n"
        )
    leaves = tree.select("low", F.explode(F.arrays_zip("keys", "n")).alias("q")).select(
        F.col("q.keys").alias("source_key"),
        F.struct("low", F.array_repeat(F.col("low").cast("int"), F.col("q.n").cast("int")).alias("run")).alias("run"),
    )
    return leaves.groupBy("source_key").agg(F.flatten(F.sort_array(F.collect_list("run"))["run"]).alias("shard_of"))


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...], shards: int = 8, max_repeats: int = 3, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the places that the mix gives the row.

    ``copies`` holds a struct (shard, place) for each time the row is taken:
    none, or up to ``max_repeats``; sort a shard by ``place`` for its shuffled
    order.  Sizes count words.  All rows and columns stay; existing columns of
    the four names are replaced.  NULL texts have size 0; the rows without a
    source are a source of their own.

    A source's last pass takes permuted rows as long as they fit into the rest
    of the target, then fills the gap with the largest of the other rows that
    fit, one after the other.  What remains is less than half of the smallest
    row left, or so small that ``FILLS`` rows could not close it.  Rows that
    repeat id and text are taken together.  Equal inputs give equal mixes.

    Which rows are taken is decided on hashes and sizes alone; the other
    columns only meet the result.
    """
    results = ("size", "source_size", "target", "copies")
    aside, back = set_aside([c for c in docs.columns if c not in results])
    rows = docs.select(
        *aside,
        word_count(F.col(text_col)).alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source_key"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("_pick"),
    )
    units = saved(rows.groupBy("source_key", "_pick").agg(F.sum("size").alias("words")), "mix-rows").withColumn(
        "block", F.pmod("_pick", F.lit(BLOCKS)).cast("int")
    )
    blocks = saved(units.groupBy("source_key", "block").agg(F.sum("words").alias("words")), "mix-blocks")
    sources = blocks.groupBy("source_key").agg(F.sum("words").alias("source_size")).withColumn(
        "source", F.when(F.col("source_key") != "", F.expr("substring(source_key, 2)"))
    )
    targets = source_targets(cyclic_weights(sources, weights), max_repeats).drop("source", "weight")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    # The part pass goes through the blocks in an order of its own; "before" counts the words ahead of each block.
    ahead = Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(seed), "source_key", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    plan = saved(
        blocks.join(targets, "source_key").withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0))), "mix-plan"
    )
    part = F.when(F.col("before") < F.col("rest"), F.array(F.col("passes"))).otherwise(F.array().cast("array<int>"))
    full = F.when(F.col("passes") > 0, F.sequence(F.lit(0), F.col("passes") - 1)).otherwise(F.array().cast("array<int>"))
    draws = plan.select("source_key", "block", F.explode(F.concat(full, part)).alias("pass"))
    turn = Window.partitionBy("source_key").orderBy("pass", F.xxhash64(F.lit(seed), "pass", "source_key", "block"), "block")
    turns = draws.withColumn("turn", F.row_number().over(turn))
    shard_of = split_quotas(draws.groupBy("source_key").agg(F.count(F.lit(1)).alias("quota")), shards, seed)
    placed = turns.join(shard_of, "source_key").groupBy("source_key", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", F.element_at("shard_of", F.col("turn")).alias("shard")))).alias("draws")
    )
    plan = plan.drop("words").join(placed, ["source_key", "block"], "left")

    in_block = Window.partitionBy("source_key", "block").orderBy("_pick")
    last = F.col("before") + F.sum("words").over(in_block)
    units = saved(units.join(plan, ["source_key", "block"]).withColumn("fits", last <= F.col("rest")), "mix-fits")
    fillers = fill_gaps(units.select("source_key", "_pick", "words", "rest", "fits")).select("source_key", "_pick", F.lit(True).alias("fills"))

    def place(number: Column) -> Column:
        return F.xxhash64(F.lit(seed), number, F.col("_pick")).alias("place")

    drawn = F.filter(
        F.coalesce("draws", F.array().cast("array<struct<pass:int,shard:int>>")), lambda d: (d["pass"] < F.col("passes")) | F.col("fits")
    )
    copies = F.transform(drawn, lambda d: F.struct(d["shard"].alias("shard"), place(d["pass"])))
    filler = F.struct(F.pmod("_pick", F.lit(shards)).cast("int").alias("shard"), place(F.col("passes")))
    copies = F.when(F.col("fills"), F.concat(copies, F.array(filler))).otherwise(copies)
    decided = units.join(fillers, ["source_key", "_pick"], "left").select("source_key", "_pick", "source_size", "target", copies.alias("copies"))
    return rows.join(decided, ["source_key", "_pick"]).select(*back, "size", "source_size", "target", "copies")


def fill_gaps(units: DataFrame) -> DataFrame:
    """Rows that bring each source nearer to its ``rest``, as (source_key, _pick, words).

    ``units`` has the rows that the last pass takes as ``fits``.  Each step adds
    the largest unused row that fits the gap; the last one adds the smallest if
    that leaves less than the gap.
    """
    taken = F.coalesce(F.sum(F.when(F.col("fits"), F.col("words"))), F.lit(0))
    open_gaps = saved(units.groupBy("source_key").agg((F.max("rest") - taken).alias("gap")), "mix-gaps")
    chosen = None
    for step in range(FILLS + 1):
        gaps, free = open_gaps, units.filter("NOT fits AND words > 0")
        if chosen is not None:
            filled = chosen.groupBy("source_key").agg(F.sum("words").alias("filled"))
            gaps = gaps.join(filled, "source_key", "left").withColumn("gap", F.col("gap") - F.coalesce("filled", F.lit(0))).drop("filled")
            free = free.join(chosen.select("source_key", "_pick"), ["source_key", "_pick"], "left_anti")
        free = free.join(gaps, "source_key")
        row = F.struct("words", "_pick")
        best = (
            free.filter("words <= gap").groupBy("source_key").agg(F.max(row).alias("best")) if step < FILLS
            else free.filter("words < 2 * gap").groupBy("source_key").agg(F.min(row).alias("best"))
        )
        found = best.select("source_key", "best._pick", "best.words")
        chosen = saved(found if chosen is None else chosen.unionByName(found), "mix-fillers")
    return chosen
