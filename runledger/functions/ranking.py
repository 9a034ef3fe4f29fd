"""Numbering rows within groups without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.session import checkpoint_dir, saved


def positions_within(df: DataFrame, group: str, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group`` by ``order``.

    ``row_number()`` over a window partitioned by ``group`` sorts each group in
    a single task, which fails when one group holds a large share of the rows.
    Here the rows are range-partitioned and sorted across all tasks; each task
    counts its rows per group, a small table of per-(group, task) offsets is
    built from those counts, and every row's position is its offset plus its
    index inside the task.  The sorted, numbered rows are checkpointed to the
    shared checkpoint folder first so both uses read identical partitions, and
    the offsets are saved so that their size lets Spark broadcast them.  NULL is
    a group too.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(group, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted_rows.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(
        counts.select(
            F.col(group).alias("_of"), F.col("_part").alias("_in"), "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
        ),
        "positions",
    )
    same = sorted_rows[group].eqNullSafe(offsets["_of"]) & (sorted_rows["_part"] == offsets["_in"])
    return (
        sorted_rows.join(offsets, same)
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_row", "_first", "_offset", "_of", "_in")
    )
