"""Taking in hub exports as their files arrive.

Each micro-batch holds whole files.  Its lines are numbered and saved first, in
the form of the feed lines table, and everything else follows from them: the
accepted runs, the rejected lines, and the files that can't be used.  Every
batch writes folders of its own exactly once, so a stream that was stopped
midway continues without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runledger.schemas import FEED_COLUMNS
from runledger.sources import feeds
from runledger.sources.exports import TEXT_OPTIONS, numbered_lines, with_places
from runledger.streaming.batches import write_once

TABLES = ("feed_lines", "runs", "rejected_lines", "unusable_files")


def take_in(lines: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write the tables of one batch of numbered ``lines``."""
    def target(table):
        return f"{out_dir.rstrip('/')}/{table}/batch={batch_id}"

    write_once(lines, target("feed_lines"))
    lines = lines.sparkSession.read.schema(lines.schema).parquet(target("feed_lines"))
    headers = feeds.export_headers(lines)
    write_once(feeds.parse_feed(lines, headers), target("runs"))
    write_once(feeds.rejected_feed_rows(lines, headers), target("rejected_lines"))
    missing = F.array_except(F.array(*map(F.lit, FEED_COLUMNS)), "header").alias("missing_columns")
    write_once(headers.filter("NOT usable").select("path", "datahub", "fetched_at", missing), target("unusable_files"))


def start_export_intake(
    spark: SparkSession, exports_dir: str, out_dir: str, files_per_batch: int = 1000, available_now: bool = True
) -> StreamingQuery:
    """Take in the export files below ``exports_dir``; tables and progress go under ``out_dir``.

    A file has to appear under its final name when it is complete.  With
    ``available_now`` the stream ends when all files present have been read;
    starting it again takes in only what has arrived since.
    """
    files = spark.readStream.options(**TEXT_OPTIONS).option("maxFilesPerTrigger", files_per_batch).text(exports_dir)
    stream = (
        with_places(files).writeStream.foreachBatch(lambda batch, i: take_in(numbered_lines(batch, exports_dir), out_dir, i))
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    )
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")).start()


def taken_in(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of ``TABLES`` with the rows of all batches so far."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{table}").drop("batch")
