"""Job log analytics: exit codes, resource usage, error lines, stage outcomes.

Every job-level result is one ``groupBy`` over the log lines of that job,
using ``max_by(value, line_no)`` over the matching lines to take the last
occurrence, so partial aggregation runs map-side and no job's lines are
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.schemas import EXECUTE, FETCH

JOB_KEY = ["stage_name", "process_id", "job_id"]
SUCCESS_LINE = "Successfully completed."
EXIT_PATTERN = r"^Exited with exit code ([0-9]+)\.\z"


def _out_lines(log_lines: DataFrame) -> DataFrame:
    return log_lines.filter(F.col("stream") == "out")


def _last(value: Column, matches: Column) -> Column:
    """Value of the matching line with the highest line number (NULL if none)."""
    return F.max_by(value, F.when(matches, F.col("line_no")))


def _code() -> tuple[Column, Column]:
    line = F.col("line")
    success = line == SUCCESS_LINE
    exited = line.rlike(EXIT_PATTERN)
    code = F.when(success, F.lit(0)).when(exited, F.regexp_extract(line, EXIT_PATTERN, 1).try_cast("int"))
    return success | exited, code


def outcome_codes(log_lines: DataFrame) -> DataFrame:
    """Exit code per job from its outcome lines alone (jobs without one are absent).

    Only the one or two outcome lines of each output log are aggregated, so
    this is much cheaper than ``job_exit_codes`` when only the codes matter.
    """
    is_outcome, code = _code()
    return (
        _out_lines(log_lines)
        .filter(is_outcome)
        .groupBy(*JOB_KEY)
        .agg(F.max_by(code, F.col("line_no")).cast("int").alias("exit_code"))
    )


def job_exit_codes(log_lines: DataFrame) -> DataFrame:
    """Per job: exit code of the last outcome line of its output log, and completeness."""
    is_outcome, code = _code()
    return (
        _out_lines(log_lines)
        .groupBy(*JOB_KEY)
        .agg(
            _last(code, is_outcome).cast("int").alias("exit_code"),
            F.bool_or(F.col("line").contains("stderr")).alias("complete"),
        )
    )


# Patterns of the resource summary of a job's output log.  Each field takes
# the last line whose label matches; its value is NULL when it cannot be read.
_DATE = r"(?:at|on) \w+ (\w{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\d{4})"
RESOURCE_FIELDS = {
    # name: (label pattern, value pattern, type)
    "host": (r"^Job was executed on host\(s\) <", r"^Job was executed on host\(s\) <([^>]*)>", "string"),
    "working_dir": (r"> was used as the working directory\.", r"^<(.*)> was used as the working directory\.", "string"),
    "cpu_seconds": (r"^\s+CPU time\s*:", r"^\s+CPU time\s*:\s*([0-9]+(?:\.[0-9]+)?) sec\.", "double"),
    "max_memory_mb": (r"^\s+Max Memory\s*:", r"^\s+Max Memory\s*:\s*([0-9]+) MB", "bigint"),
    "requested_memory_mb": (
        r"^\s+Total Requested Memory\s*:",
        r"^\s+Total Requested Memory\s*:\s*([0-9]+(?:\.[0-9]+)?) MB",
        "double",
    ),
    "max_processes": (r"^\s+Max Processes\s*:", r"^\s+Max Processes\s*:\s*([0-9]+)", "int"),
    "max_threads": (r"^\s+Max Threads\s*:", r"^\s+Max Threads\s*:\s*([0-9]+)", "int"),
}
_TIME_FIELDS = {"started": r"^Started ", "ended": r"^Results reported "}


def _timestamp(label: str) -> tuple[Column, Column]:
    line = F.col("line")
    pattern = label + _DATE
    text = F.concat_ws(" ", *[F.regexp_extract(line, pattern, i) for i in (1, 2, 3, 4)], F.lit("+0000"))  # logs are in UTC
    value = F.when(line.rlike(pattern), F.try_to_timestamp(text, F.lit("MMM d HH:mm:ss yyyy Z")))
    return line.rlike(label + r"(?:at|on) "), value


def job_resource_stats(log_lines: DataFrame) -> DataFrame:
    """Per job: host, folder, CPU time, memory, processes, threads, start, end, wall time."""
    line = F.col("line")
    aggs = []
    for name, (label, pattern, kind) in RESOURCE_FIELDS.items():
        value = F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))
        if kind != "string":
            value = value.try_cast(kind)
        aggs.append(_last(value, line.rlike(label)).alias(name))
    for name, label in _TIME_FIELDS.items():
        matches, value = _timestamp(label)
        aggs.append(_last(value, matches).alias(name))
    stats = _out_lines(log_lines).groupBy(*JOB_KEY).agg(*aggs)
    return stats.withColumn(
        "wall_seconds", (F.unix_seconds("ended") - F.unix_seconds("started")).cast("bigint")
    )


def job_runtime_quantiles(stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of job wall time per stage.

    ``percentile_approx`` keeps a bounded sketch per stage that merges across
    tasks, so a stage with most of the jobs costs no more than any other.
    With ``accuracy`` 10000 the rank error is at most 0.01% of the jobs.
    """
    q = F.percentile_approx("wall_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        stats.filter(F.col("wall_seconds").isNotNull())
        .groupBy("stage_name")
        .agg(F.count(F.lit(1)).alias("jobs"), q.alias("q"))
        .select(
            "stage_name",
            "jobs",
            *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        )
    )


def error_lines(log_lines: DataFrame, exit_codes: DataFrame) -> DataFrame:
    """Error lines of output logs with the previous line as context, plus every
    line of the error log of each job that exited with a non-zero code.

    ``exit_codes`` may be ``job_exit_codes`` or the cheaper ``outcome_codes``;
    only jobs with a non-zero code are used.

    The lines before flagged ones are picked from the log by their (file, line
    number) and then attached, so a very long log is never sorted in one task,
    and only these few lines are ever the build side of a join.  A line is
    either in an output or in an error log, so the two kinds never overlap.
    """
    lines = log_lines.select("file_name", "line_no", "line", "stream", *JOB_KEY)
    flagged = lines.filter((F.col("stream") == "out") & F.lower("line").contains("error")).select(
        "file_name", "line_no", "line"
    )
    wanted = flagged.select("file_name", (F.col("line_no") - 1).alias("line_no"))
    previous = lines.join(wanted, ["file_name", "line_no"], "left_semi").select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("context")
    )
    with_context = flagged.join(previous, ["file_name", "line_no"], "left")
    failed = exit_codes.filter(F.col("exit_code").isNotNull() & (F.col("exit_code") != 0)).select(*JOB_KEY)
    err = (
        lines.filter(F.col("stream") == "err")
        .join(failed, JOB_KEY, "left_semi")
        .select("file_name", "line_no", "line", F.lit(None).cast("string").alias("context"))
    )
    return with_context.unionByName(err).select("file_name", "line_no", "line", "context")


def tool_log_lines(printed: DataFrame, stage: str, job_id: int = 1) -> DataFrame:
    """Everything that tools printed, as job log lines (file_name, line_no, line).

    ``printed`` comes from ``tool_runs.printed_lines``.  The output log ends
    with the outcome line that ``job_exit_codes`` looks for.
    """
    # A program that a signal ends has a negative code here; shells and cluster logs count it from 128.
    code = F.when(F.col("exit_code") < 0, 128 - F.col("exit_code")).otherwise(F.col("exit_code"))
    outcome = F.when(code == 0, SUCCESS_LINE).otherwise(F.concat(F.lit("Exited with exit code "), code.cast("string"), F.lit(".")))
    last_lines = printed.groupBy("process_id").agg(
        F.coalesce(F.max(F.when(F.col("stream") == "out", F.col("line_no"))), F.lit(0)).alias("line_no"), F.max("exit_code").alias("exit_code")
    ).select("process_id", F.lit("out").alias("stream"), F.col("line_no") + 1, outcome)
    name = F.concat(F.lit(f"{stage}_"), "process_id", F.lit(f".{job_id}."), "stream")
    lines = printed.filter("stream IS NOT NULL").select("process_id", "stream", "line_no", "line").union(last_lines)
    return lines.select(name.alias("file_name"), F.col("line_no").cast("int").alias("line_no"), "line")


def stage_outcomes(stages: DataFrame, exit_codes: DataFrame, now) -> DataFrame:
    """One finish or error event per running fetch or analysis stage.

    A stage finishes when it has at least one job and every exit code is 0;
    otherwise it gets an error listing each bad job in job order, or 'no job
    log' when no job exists.  Job results are reduced per (process, stage)
    before the join; the per-stage job list is as long as its number of jobs.
    """
    running = stages.filter(
        F.col("stage_name").isin(FETCH, EXECUTE)
        & F.col("stage_start").isNotNull()
        & F.col("stage_end").isNull()
        & F.col("stage_error").isNull()
    ).select("process_id", "stage_name")
    code_text = F.coalesce(F.col("exit_code").cast("string"), F.lit("unknown"))
    bad = ~F.col("exit_code").eqNullSafe(F.lit(0))
    per_stage = exit_codes.groupBy("process_id", "stage_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.bool_and(~bad).alias("all_ok"),
        F.array_sort(
            F.collect_list(
                F.when(bad, F.struct("job_id", F.concat(F.lit("job "), F.col("job_id").cast("string"), F.lit(": exit code "), code_text).alias("text")))
            )
        ).alias("bad_jobs"),
    )
    j = running.join(per_stage, ["process_id", "stage_name"], "left")
    finish = F.coalesce(F.col("jobs"), F.lit(0)) > 0
    finish = finish & F.coalesce(F.col("all_ok"), F.lit(False))
    error = F.when(finish, F.lit(None).cast("string")).when(
        F.coalesce(F.col("jobs"), F.lit(0)) == 0, F.lit("no job log")
    ).otherwise(F.array_join(F.transform("bad_jobs", lambda x: x["text"]), "\n"))
    return j.select(
        "process_id",
        "stage_name",
        F.when(finish, "finish").otherwise("error").alias("kind"),
        F.lit(now).cast("timestamp").alias("ts"),
        error.alias("error"),
    )


def stage_attempts(events: DataFrame) -> DataFrame:
    """Per (process, stage): distinct start attempts, errors and finishes, first start, last finish.

    Replayed events collapse (counts are of distinct times, or distinct
    time and text for errors), so the figures show real retries.  One
    aggregation per (process, stage); distinct counts are planned as a
    two-phase aggregation.
    """
    kind = F.lower("kind")
    rows = events.filter(F.col("stage_name").isNotNull()).select("process_id", "stage_name", kind.alias("k"), "ts", "error")
    return rows.groupBy("process_id", "stage_name").agg(
        F.count_distinct(F.when(F.col("k") == "start", F.col("ts"))).alias("attempts"),
        F.count_distinct(F.when(F.col("k") == "error", F.struct("ts", F.coalesce("error", F.lit(""))))).alias("errors"),
        F.count_distinct(F.when(F.col("k") == "finish", F.col("ts"))).alias("finishes"),
        F.min(F.when(F.col("k") == "start", F.col("ts"))).alias("first_start"),
        F.max(F.when(F.col("k") == "finish", F.col("ts"))).alias("last_finish"),
    )


STAGE_ATTEMPTS_SQL = """
SELECT process_id, stage_name,
       CAST(count(DISTINCT ts) FILTER (WHERE lower(kind) = 'start') AS BIGINT) AS attempts,
       CAST(count(DISTINCT (ts, coalesce(error, ''))) FILTER (WHERE lower(kind) = 'error') AS BIGINT) AS errors,
       CAST(count(DISTINCT ts) FILTER (WHERE lower(kind) = 'finish') AS BIGINT) AS finishes,
       min(ts) FILTER (WHERE lower(kind) = 'start') AS first_start,
       max(ts) FILTER (WHERE lower(kind) = 'finish') AS last_finish
FROM stage_events WHERE stage_name IS NOT NULL GROUP BY 1, 2
"""


def collect_errors(events: DataFrame, max_len: int | None = None) -> DataFrame:
    """One message per (process, stage) from its error events.

    Messages are joined in time order (ties by arrival) with a newline after
    removing apostrophes; ``max_len`` keeps only the first characters.  A
    process's error events are few, so collecting them per group is bounded.
    """
    seq = F.col("seq") if "seq" in events.columns else F.lit(0)
    errs = events.filter(
        (F.lower("kind") == "error") & F.col("stage_name").isNotNull() & F.col("error").isNotNull()
    ).select("process_id", "stage_name", F.struct("ts", seq.alias("seq"), F.replace("error", F.lit("'"), F.lit("")).alias("msg")).alias("e"))
    msg = F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda x: x["msg"]), "\n")
    out = errs.groupBy("process_id", "stage_name").agg(msg.alias("message"))
    if max_len is not None:
        out = out.withColumn("message", F.substring("message", 1, max_len))
    return out


# ---- reference SQL (DuckDB) -----------------------------------------------

def job_exit_codes_sql(read_job_logs_sql: str) -> str:
    return f"""
WITH o AS (SELECT * FROM ({read_job_logs_sql}) WHERE stream = 'out'),
c AS (
  SELECT stage_name, process_id, job_id, line_no,
         CASE WHEN line = '{SUCCESS_LINE}' THEN 0
              ELSE TRY_CAST(regexp_extract(line, '{EXIT_PATTERN}', 1) AS INTEGER) END AS code
  FROM o WHERE line = '{SUCCESS_LINE}' OR regexp_matches(line, '{EXIT_PATTERN}')
)
SELECT j.stage_name, j.process_id, j.job_id,
       (SELECT c.code FROM c WHERE c.stage_name = j.stage_name AND c.process_id = j.process_id
          AND c.job_id = j.job_id ORDER BY c.line_no DESC LIMIT 1) AS exit_code,
       j.complete
FROM (SELECT stage_name, process_id, job_id, bool_or(contains(line, 'stderr')) AS complete
      FROM o GROUP BY 1, 2, 3) j
"""


def stage_outcomes_sql(exit_codes_sql: str, now_text: str) -> str:
    return f"""
WITH s AS (
  SELECT DISTINCT process_id, stage_name FROM process_stages
  WHERE stage_name IN ('data_provider', 'core_executor') AND stage_start IS NOT NULL
    AND stage_end IS NULL AND stage_error IS NULL
), e AS ({exit_codes_sql}),
g AS (
  SELECT process_id, stage_name, count(*) AS jobs, bool_and(coalesce(exit_code = 0, false)) AS ok,
         string_agg(CASE WHEN exit_code IS DISTINCT FROM 0 THEN
                    'job ' || CAST(job_id AS VARCHAR) || ': exit code ' || coalesce(CAST(exit_code AS VARCHAR), 'unknown')
                    END, chr(10) ORDER BY job_id) AS msg
  FROM e GROUP BY 1, 2
)
SELECT s.process_id, s.stage_name,
       CASE WHEN coalesce(g.jobs, 0) > 0 AND g.ok THEN 'finish' ELSE 'error' END AS kind,
       TIMESTAMPTZ '{now_text}+00' AS ts,
       CASE WHEN coalesce(g.jobs, 0) > 0 AND g.ok THEN NULL
            WHEN coalesce(g.jobs, 0) = 0 THEN 'no job log' ELSE g.msg END AS error
FROM s LEFT JOIN g ON g.process_id = s.process_id AND g.stage_name = s.stage_name
"""


def error_lines_sql(read_job_logs_sql: str, exit_codes_sql: str) -> str:
    return f"""
WITH l AS ({read_job_logs_sql}),
o AS (
  SELECT a.file_name, a.line_no, a.line,
         (SELECT max(b.line) FROM l b WHERE b.file_name = a.file_name AND b.line_no = a.line_no - 1) AS context
  FROM l a WHERE a.stream = 'out' AND contains(lower(a.line), 'error')
),
f AS (SELECT stage_name, process_id, job_id FROM ({exit_codes_sql}) WHERE exit_code IS NOT NULL AND exit_code <> 0),
e AS (
  SELECT l.file_name, l.line_no, l.line, CAST(NULL AS VARCHAR) AS context FROM l
  JOIN f ON f.stage_name = l.stage_name AND f.process_id = l.process_id AND f.job_id = l.job_id
  WHERE l.stream = 'err'
)
SELECT DISTINCT * FROM (SELECT * FROM o UNION ALL SELECT * FROM e)
"""


def _field_sql(label: str, pattern: str, kind: str) -> str:
    duck = {"string": "VARCHAR", "double": "DOUBLE", "bigint": "BIGINT", "int": "INTEGER"}[kind]
    value = f"CASE WHEN regexp_matches(line, '{pattern}') THEN TRY_CAST(regexp_extract(line, '{pattern}', 1) AS {duck}) END"
    return f"arg_max_null({value}, line_no) FILTER (WHERE regexp_matches(line, '{label}'))"


def _time_sql(label: str) -> str:
    pattern = label + _DATE
    parts = " || ' ' || ".join(f"regexp_extract(line, '{pattern}', {i})" for i in (1, 2, 3, 4))
    value = f"CASE WHEN regexp_matches(line, '{pattern}') THEN try_strptime({parts}, '%b %d %H:%M:%S %Y') END"
    return f"arg_max_null({value}, line_no) FILTER (WHERE regexp_matches(line, '{label}(?:at|on) '))"


def job_resource_stats_sql(read_job_logs_sql: str) -> str:
    fields = ",\n       ".join(f"{_field_sql(*spec)} AS {name}" for name, spec in RESOURCE_FIELDS.items())
    times = ",\n       ".join(f"timezone('UTC', {_time_sql(label)}) AS {name}" for name, label in _TIME_FIELDS.items())
    return f"""
WITH s AS (
  SELECT stage_name, process_id, job_id,
       {fields},
       {times}
  FROM ({read_job_logs_sql}) WHERE stream = 'out' GROUP BY 1, 2, 3
)
SELECT *, CAST(epoch(ended) - epoch(started) AS BIGINT) AS wall_seconds FROM s
"""


def job_runtime_quantiles_sql(stats_sql: str) -> str:
    def q(p):
        return f"CAST(min(w) FILTER (WHERE rn >= ceil({p} * n)) AS DOUBLE)"

    return f"""
WITH v AS (
  SELECT stage_name, wall_seconds AS w,
         row_number() OVER (PARTITION BY stage_name ORDER BY wall_seconds) AS rn,
         count(*) OVER (PARTITION BY stage_name) AS n
  FROM ({stats_sql}) WHERE wall_seconds IS NOT NULL
)
SELECT stage_name, CAST(max(n) AS BIGINT) AS jobs, {q(0.5)} AS p50, {q(0.9)} AS p90, {q(0.99)} AS p99
FROM v GROUP BY stage_name
"""
