"""Writing micro-batch outputs so that a replayed batch neither deletes nor repeats."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path`` unless that folder is there already.

    Each attempt goes to a folder of its own, whose name starts with ``_`` so
    that readers pass over it, and takes its final name when it is complete.  A
    batch that Spark replays finds its earlier output and skips it; an attempt
    that never finished is not seen, whatever it left behind.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = name(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(name(path)):
        return
    attempt = f"{path.rsplit('/', 1)[0]}/_attempt-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    if not files.rename(name(attempt), name(path)):
        raise OSError(f"could not move {attempt} to {path}")
