"""Hub exports as files: text files turned into numbered lines.

Spark reads a large file in several parts, in different tasks, and says for
every line only which part it came from.  Counting the lines of each part first
gives every line its number in the whole file, so that the file's header can be
told from its data wherever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.session import saved

# Only a newline ends a line; a carriage return belongs to the line before it.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
PART = ["file", "part"]


def _path_within(folder: str) -> Column:
    """The file's path below ``folder``, as it was written.  Spark gives paths as URIs."""
    decoded = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    name = folder.split("://", 1)[-1].split(":", 1)[-1].strip("/") + "/"
    return F.substr(decoded, F.instr(decoded, F.lit(name)) + F.lit(len(name)))


def numbered_lines(text: DataFrame, folder: str) -> DataFrame:
    """The lines of text files below ``folder`` as feed lines: ``path``, ``fetched_at``, ``line_no``, ``line``.

    ``text`` comes from ``with_places``, or is a batch of it.  ``path`` is relative to
    ``folder``, ``fetched_at`` the time at which the file was last changed, and
    ``line_no`` counts from 0, the header.
    """
    text = text.withColumn("at", F.monotonically_increasing_id())  # grows by one from line to line within a part
    counts = text.groupBy(*PART).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file").orderBy("part")) - F.col("lines")
    offsets = saved(counts.select(*PART, (before - F.col("first")).alias("offset")), "export-offsets")
    return text.join(offsets, PART).select(
        _path_within(folder).alias("path"), "fetched_at", (F.col("at") + F.col("offset")).cast("int").alias("line_no"), "line"
    )


def with_places(text: DataFrame) -> DataFrame:
    """A text source's lines with the file and part they come from."""
    return text.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the export files below ``folder``, in the form of the feed lines table.

    The files are listed once, when this is called.
    """
    return numbered_lines(with_places(spark.read.options(**TEXT_OPTIONS).text(folder)), folder)
