"""Exact de-duplication by two passes over a Bloom filter.

The first pass hashes every text into a filter cell set and keeps the cells
that two or more rows hit.  The second pass tests every row against that
filter: a row with a cell of its own cannot have a copy and is answered on the
spot; only the rest are grouped by digest.  A false positive of the filter
costs one narrow row in a shuffle and changes no result.

The filter keeps its size for any number of rows: where one would not do, the
hashes are divided into parts, and each part has a filter of its own in turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.session import saved, shared_dir

BITMAP_BITS = 32768  # bits of one bitmap of Spark's bitmap functions (4 KB)
CELLS_PER_ROW = 16
PROBES = 3
MAX_BITMAPS = 65536  # 256 MB of filter; more rows are handled in several parts


def _bitmap_number(h: Column, bitmaps: int) -> Column:
    return F.shiftrightunsigned(h, 15 * PROBES) % bitmaps


def _probes(h: Column) -> list[Column]:
    return [F.shiftrightunsigned(h, 15 * i).bitwiseAND(F.lit(BITMAP_BITS - 1)) for i in range(PROBES)]


def repeated_cells(hashes: DataFrame, bitmaps: int) -> DataFrame:
    """The filter: one bitmap per ``bitmap`` number, with the cells that several of ``hashes.h`` hit."""
    cells = hashes.select(
        _bitmap_number(F.col("h"), bitmaps).alias("bitmap"), F.explode(F.array(*_probes(F.col("h")))).alias("cell")
    )
    shared = cells.groupBy("bitmap", "cell").count().filter("count > 1")
    return shared.groupBy("bitmap").agg(F.bitmap_construct_agg("cell").alias("bits"))


def _is_set(bits: Column, cell: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.shiftright(cell, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.bit_get(byte, cell.bitwiseAND(F.lit(7)).cast("int")) == 1


def _tested(hashed: DataFrame, bitmaps: int) -> DataFrame:
    """``hashed`` with ``may_repeat``, by a filter of its own."""
    rows = hashed.withColumn("bitmap", _bitmap_number(F.col("h"), bitmaps))
    may_repeat = F.col("bits").isNotNull()
    for cell in _probes(F.col("h")):
        may_repeat = may_repeat & _is_set(F.col("bits"), cell)
    filter_ = repeated_cells(hashed.select("h"), bitmaps)
    joined = rows.join(F.broadcast(filter_), "bitmap", "left")
    return saved(joined.select("id", "text_sha256", "n_chars", may_repeat.alias("may_repeat")), "exact-dedup")


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bitmaps: int = MAX_BITMAPS
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical; NULL counts as empty.  ``keep_id`` is the
    largest id of the group.  Rows that repeat the id as well as the text are
    all ``kept``, as nothing tells them apart; in a group without any id
    ``keep_id`` is NULL and no row is kept.  Other columns are not read.

    The filter takes ``CELLS_PER_ROW`` bits a row in bitmaps of 4 KB, and is the
    only thing broadcast.  With more than ``max_bitmaps`` of them, equal texts
    still meet in the same part of the rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    needed = docs.count() * CELLS_PER_ROW // BITMAP_BITS + 1
    parts = -(-needed // max_bitmaps)
    bitmaps = -(-needed // parts)
    hashed = docs.select(
        F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"), F.length(text).alias("n_chars"), F.xxhash64(text).alias("h")
    ).withColumn("part", F.pmod(F.xxhash64("h"), F.lit(parts)).cast("int"))
    if parts > 1:
        path = shared_dir(docs.sparkSession, "text-hashes")
        hashed.write.partitionBy("part").parquet(path)
        hashed = docs.sparkSession.read.schema(hashed.schema).parquet(path)
    else:
        hashed = saved(hashed, "text-hashes")
    tested = reduce(DataFrame.unionByName, [_tested(hashed.filter(F.col("part") == i), bitmaps) for i in range(parts)])

    alone = tested.filter(~F.col("may_repeat")).select(
        F.col("id"), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    suspects = tested.filter("may_repeat")
    groups = suspects.groupBy("text_sha256").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.max("n_chars").alias("n_chars")
    )
    # Joining on the length as well deals both sides out anew after the
    # aggregation, so that adaptive execution can split a text with very many copies.
    grouped = suspects.join(groups, ["text_sha256", "n_chars"]).select("id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256",
    )
