"""Per-row derivations on run rows: read file paths, sequencer, read layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import DEFAULT_PREFIXES, sequencer_of, strip_prefixes
from runledger.sources.feeds import READ_RUN_FEED_SQL


def normalize_runs(runs: DataFrame, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Read file paths without archive host prefixes, and the sequencer name."""
    return runs.select(
        "path",
        "line_no",
        strip_prefixes("fastq_ftp", prefixes).alias("fastq_files"),
        sequencer_of("instrument_platform").alias("sequencer"),
    )


def read_layout(fastq_files, fastq_md5) -> dict:
    """Columns for pair, fastq1, fastq2, their checksums and an error.

    A ';' in the file list makes a pair.  Paths and checksums are paired by
    position before filtering, so a checksum always stays with its file; the
    first two paths containing '_' are the two reads.  With fewer than two such
    paths the row gets the error 'unpaired list' and no files.  A single read
    keeps the whole list and checksum, and empty second read values.
    """
    paths = F.split(fastq_files, ";", -1)
    sums = F.split(fastq_md5, ";", -1)
    zipped = F.transform(paths, lambda p, i: F.struct(p.alias("p"), F.get(sums, i).alias("m")))
    kept = F.filter(zipped, lambda x: x["p"].contains("_"))
    pair = fastq_files.contains(";")
    enough = F.size(kept) >= 2

    def pick(i, field):
        return F.when(enough, F.get(kept, i)[field])

    return {
        "pair": pair,
        "fastq1": F.when(pair, pick(0, "p")).otherwise(fastq_files),
        "fastq2": F.when(pair, pick(1, "p")).otherwise(F.lit("")),
        "fastq1_md5": F.when(pair, pick(0, "m")).otherwise(fastq_md5),
        "fastq2_md5": F.when(pair, pick(1, "m")).otherwise(F.lit("")),
        "error": F.when(pair & ~enough, F.lit("unpaired list")),
    }


def split_read_pairs(runs: DataFrame, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Read layout of each run row from its file and checksum lists."""
    files = strip_prefixes("fastq_ftp", prefixes)
    layout = read_layout(files, F.col("fastq_md5"))
    return runs.select("path", "line_no", *[c.alias(n) for n, c in layout.items()])


# ---- reference SQL (DuckDB) -----------------------------------------------
_FILES_SQL = (
    "replace(replace(fastq_ftp, 'ftp.seqarchive.example/vol1/', ''), 'ftp.hub-private.example/vol1/', '')"
)

NORMALIZE_RUNS_SQL = f"""
SELECT path, line_no, {_FILES_SQL} AS fastq_files,
       CASE WHEN lower(instrument_platform) LIKE '%illumina%' THEN 'Illumina'
            WHEN lower(instrument_platform) LIKE '%454%' THEN 'LS454'
            WHEN lower(instrument_platform) LIKE '%solid%' THEN 'ABI SOLiD'
            WHEN lower(instrument_platform) LIKE '%torrent%' THEN 'Ion Torrent' END AS sequencer
FROM ({READ_RUN_FEED_SQL})
"""

SPLIT_READ_PAIRS_SQL = f"""
WITH r AS (
  SELECT path, line_no, {_FILES_SQL} AS files, fastq_md5 FROM ({READ_RUN_FEED_SQL})
),
k AS (
  SELECT path, line_no, files, fastq_md5, contains(files, ';') AS pair,
         list_filter(
           list_transform(generate_series(1, len(string_split(files, ';'))), lambda i:
                          {{'p': string_split(files, ';')[i], 'm': string_split(fastq_md5, ';')[i]}}),
           lambda x: contains(x.p, '_')) AS kept
  FROM r
)
SELECT path, line_no, pair,
       CASE WHEN NOT pair THEN files WHEN len(kept) >= 2 THEN kept[1].p END AS fastq1,
       CASE WHEN NOT pair THEN '' WHEN len(kept) >= 2 THEN kept[2].p END AS fastq2,
       CASE WHEN NOT pair THEN fastq_md5 WHEN len(kept) >= 2 THEN kept[1].m END AS fastq1_md5,
       CASE WHEN NOT pair THEN '' WHEN len(kept) >= 2 THEN kept[2].m END AS fastq2_md5,
       CASE WHEN pair AND len(kept) < 2 THEN 'unpaired list' END AS error
FROM k
"""
