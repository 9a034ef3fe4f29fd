"""Cluster job logs stored as lines, tagged from their file names.

Log files are named ``<stage>_<process_id>.<job_id>.<stream>`` with stream
``out`` or ``err``.  The name is parsed once per line with column
expressions, so the scan stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.schemas import STAGES

LOG_NAME_PATTERN = r"^(" + "|".join(STAGES) + r")_(.+)\.([0-9]+)\.(out|err)$"


def read_job_logs(job_logs: DataFrame) -> DataFrame:
    """Log lines with stage, process, job and stream recovered from the file name.

    Names of another form give NULL for all four.
    """
    name = F.col("file_name")
    ok = name.rlike(LOG_NAME_PATTERN)

    def part(i):
        return F.when(ok, F.regexp_extract(name, LOG_NAME_PATTERN, i))

    return job_logs.select(
        "file_name",
        part(1).alias("stage_name"),
        part(2).alias("process_id"),
        part(3).try_cast("bigint").alias("job_id"),
        part(4).alias("stream"),
        "line_no",
        "line",
    )


READ_JOB_LOGS_SQL = f"""
SELECT file_name,
       CASE WHEN regexp_matches(file_name, '{LOG_NAME_PATTERN}') THEN regexp_extract(file_name, '{LOG_NAME_PATTERN}', 1) END AS stage_name,
       CASE WHEN regexp_matches(file_name, '{LOG_NAME_PATTERN}') THEN regexp_extract(file_name, '{LOG_NAME_PATTERN}', 2) END AS process_id,
       CASE WHEN regexp_matches(file_name, '{LOG_NAME_PATTERN}') THEN TRY_CAST(regexp_extract(file_name, '{LOG_NAME_PATTERN}', 3) AS BIGINT) END AS job_id,
       CASE WHEN regexp_matches(file_name, '{LOG_NAME_PATTERN}') THEN regexp_extract(file_name, '{LOG_NAME_PATTERN}', 4) END AS stream,
       line_no, line
FROM job_logs
"""


def read_log_files(spark, path: str) -> DataFrame:
    """Job log files under ``path`` as (file_name, line_no, line) rows, line numbers from 1.

    Each file is read whole (job logs are small) and split into lines in the
    task that read it; a final empty line after the last newline is dropped.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("file_name"), F.col("value")
    )
    body = F.regexp_replace("value", r"\n$", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", r"\r$", "").alias("line")
    )
