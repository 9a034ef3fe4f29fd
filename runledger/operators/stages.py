"""Stage table jobs: readiness for each stage, lookups, bulk updates.

Readiness is computed with one aggregation per process instead of
one self-join per stage: every stage row is scanned once,
shuffled once by ``process_id`` (combined map-side) and reduced to a few
flags.  Process ids spread evenly, so no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import states
from runledger.functions.text import utc_clock
from runledger.schemas import ARCHIVE, EXECUTE, FETCH, REPORT, STAGES

STAGE_COLUMNS = ["process_id", "stage_name", "selection_id", "stage_start", "stage_end", "stage_error"]


def _any(stage: str, cond: Column) -> Column:
    return F.coalesce(F.bool_or((F.col("stage_name") == stage) & cond), F.lit(False))


def _selection_of(stage: str, cond: Column) -> Column:
    return F.max(F.when((F.col("stage_name") == stage) & cond, F.col("selection_id")))


def stage_flags(stages: DataFrame) -> DataFrame:
    """Per process: which stages are pending, touched, finished or succeeded.

    Columns ``<stage>_pending``, ``<stage>_touched``, ``<stage>_finished``,
    ``<stage>_succeeded`` (booleans, false when the row is missing),
    ``<stage>_selection`` (selection id of the pending row, if any) and
    ``<stage>_end_time`` (latest end of the stage's rows).
    """
    aggs = []
    for stage in STAGES:
        aggs += [
            _any(stage, states.pending()).alias(f"{stage}_pending"),
            _any(stage, states.touched()).alias(f"{stage}_touched"),
            _any(stage, states.finished()).alias(f"{stage}_finished"),
            _any(stage, states.succeeded()).alias(f"{stage}_succeeded"),
            _selection_of(stage, states.pending()).alias(f"{stage}_selection"),
        ]
    unstarted = F.col("stage_start").isNull() & F.col("stage_end").isNull()
    aggs.append(_any(FETCH, unstarted).alias("fetch_unstarted"))
    aggs += [F.max(F.when(F.col("stage_name") == s, F.col("stage_end"))).alias(f"{s}_end_time") for s in STAGES]
    return (
        stages.filter(F.col("stage_name").isin(STAGES))
        .select("process_id", "stage_name", "selection_id", "stage_start", "stage_end", "stage_error")
        .groupBy("process_id")
        .agg(*aggs)
    )


def _ready(flags: DataFrame, stage: str, cond: Column) -> DataFrame:
    return flags.filter(F.col(f"{stage}_pending") & cond).select(
        "process_id", F.col(f"{stage}_selection").alias("selection_id")
    )


def execution_condition(strict: bool = False) -> Column:
    fetched = F.col(f"{FETCH}_succeeded") if strict else F.col(f"{FETCH}_finished")
    return fetched & ~F.col(f"{REPORT}_touched") & ~F.col(f"{ARCHIVE}_touched")


def submission_condition() -> Column:
    return F.col(f"{FETCH}_succeeded") & F.col(f"{EXECUTE}_succeeded") & ~F.col(f"{ARCHIVE}_touched")


def archival_condition() -> Column:
    return F.col(f"{FETCH}_succeeded") & F.col(f"{EXECUTE}_succeeded") & F.col(f"{REPORT}_succeeded")


def ready_for_fetch(stages: DataFrame) -> DataFrame:
    """Processes whose fetch stage has neither start nor end (the error is not looked at)."""
    return stages.filter(
        (F.col("stage_name") == FETCH) & F.col("stage_start").isNull() & F.col("stage_end").isNull()
    ).select("process_id", "selection_id")


def ready_for_execution(stages: DataFrame, strict: bool = False) -> DataFrame:
    """Executor pending, fetch finished (``strict``: succeeded), later stages untouched."""
    return _ready(stage_flags(stages), EXECUTE, execution_condition(strict))


def ready_for_submission(stages: DataFrame) -> DataFrame:
    """Reporter pending, fetch and analysis succeeded, archival untouched."""
    return _ready(stage_flags(stages), REPORT, submission_condition())


def ready_for_archival(stages: DataFrame) -> DataFrame:
    """Archival pending and all three earlier stages succeeded."""
    return _ready(stage_flags(stages), ARCHIVE, archival_condition())


def next_stage(strict: bool = False) -> Column:
    """The one stage that a row of stage flags is ready for, or NULL."""
    return (
        F.when(F.col("fetch_unstarted"), FETCH)
        .when(F.col(f"{EXECUTE}_pending") & execution_condition(strict), EXECUTE)
        .when(F.col(f"{REPORT}_pending") & submission_condition(), REPORT)
        .when(F.col(f"{ARCHIVE}_pending") & archival_condition(), ARCHIVE)
    )


def readiness(stages: DataFrame, strict: bool = False, keep_flags: bool = False) -> DataFrame:
    """Per process, the one stage it is ready for (``ready_for``), or NULL.

    ``keep_flags`` keeps the per-stage flags and end times beside it.
    """
    flags = stage_flags(stages)
    if keep_flags:
        return flags.withColumn("ready_for", next_stage(strict))
    return flags.select("process_id", next_stage(strict).alias("ready_for"))


def process_status(stages: DataFrame, process_ids) -> DataFrame:
    """All stage rows of the given process(es), columns unchanged.

    ``process_ids`` is one id or a DataFrame with a ``process_id`` column (a
    semi-join then looks up many processes in one pass).
    """
    rows = stages.select(*STAGE_COLUMNS)
    if isinstance(process_ids, DataFrame):
        return rows.join(process_ids.select("process_id"), "process_id", "left_semi")
    return rows.filter(F.col("process_id") == F.lit(process_ids))


def incomplete_stages(stages: DataFrame) -> DataFrame:
    """Stage rows whose start or end is NULL, pending rows included."""
    return stages.filter(states.incomplete()).select(*STAGE_COLUMNS)


def failed_stages(stages: DataFrame) -> DataFrame:
    """Stage rows carrying an error (an empty error counts)."""
    return stages.filter(states.failed()).select(*STAGE_COLUMNS)


def reset_stages(stages: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Clear start, end and error of the keyed ``(process_id, stage_name)`` rows.

    Default keys are the failed rows.  Later stages of the same process are
    left as they are.
    """
    if keys is None:
        hit = states.failed()
        out = stages
    else:
        marks = keys.select("process_id", "stage_name").distinct().withColumn("_reset", F.lit(True))
        out = stages.join(marks, ["process_id", "stage_name"], "left")
        hit = F.coalesce(F.col("_reset"), F.lit(False))
    null_ts = F.lit(None).cast("timestamp")
    return out.select(
        "process_id",
        "stage_name",
        "selection_id",
        F.when(hit, null_ts).otherwise(F.col("stage_start")).alias("stage_start"),
        F.when(hit, null_ts).otherwise(F.col("stage_end")).alias("stage_end"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("stage_error")).alias("stage_error"),
    )


def waive_errors(stages: DataFrame, pattern: str, now) -> DataFrame:
    """Where the error is LIKE ``pattern``: end set to ``now``, error cleared."""
    hit = F.coalesce(F.col("stage_error").like(pattern), F.lit(False))
    return stages.select(
        "process_id",
        "stage_name",
        "stage_start",
        F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("stage_end")).alias("stage_end"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("stage_error")).alias("stage_error"),
    )


def seed_stages(processes: DataFrame, now) -> DataFrame:
    """Four pending stage rows per new process, audited at ``now`` (UTC wall clock)."""
    return processes.select(
        "process_id",
        F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage_name"),
        "selection_id",
        utc_clock(now).alias("audit_time"),
        F.lit(None).cast("timestamp").alias("stage_start"),
        F.lit(None).cast("timestamp").alias("stage_end"),
        F.lit(None).cast("string").alias("stage_error"),
    )


def _normalised_events(events: DataFrame) -> DataFrame:
    cols = ["process_id", "stage_name", F.lower("kind").alias("kind"), "ts", "error"]
    if "seq" in events.columns:
        cols.append("seq")
    else:
        cols.append(F.lit(0).alias("seq"))
    return events.select(*cols).filter(F.col("kind").isin("start", "finish", "error"))


def event_summary(events: DataFrame) -> DataFrame:
    """Per (process, stage): earliest start, latest finish, error of the latest error event.

    Ties between error events at the same time go to the later arrival
    (``seq``).  Replaying events does not change the summary.
    """
    e = _normalised_events(events).filter(F.col("stage_name").isNotNull())
    return e.groupBy("process_id", "stage_name").agg(
        F.min(F.when(F.col("kind") == "start", F.col("ts"))).alias("ev_start"),
        F.max(F.when(F.col("kind") == "finish", F.col("ts"))).alias("ev_end"),
        F.bool_or(F.col("kind") == "error").alias("ev_has_error"),
        F.max_by(
            F.when(F.col("kind") == "error", F.col("error")),
            F.when(F.col("kind") == "error", F.struct("ts", "seq")),
        ).alias("ev_error"),
    )


def apply_stage_events(stages: DataFrame, events: DataFrame) -> DataFrame:
    """The stage table after applying start, finish and error events.

    A start sets an unstarted stage's start to the earliest start; a finish
    sets the end to the latest finish; the latest error wins.  Events are
    reduced per (process, stage) before joining, so the join is one row to one.
    """
    summary = event_summary(events)
    joined = stages.join(summary, ["process_id", "stage_name"], "left")
    has_error = F.coalesce(F.col("ev_has_error"), F.lit(False))
    return joined.select(
        "process_id",
        "stage_name",
        "selection_id",
        F.coalesce(F.col("stage_start"), F.col("ev_start")).alias("stage_start"),
        F.coalesce(F.col("ev_end"), F.col("stage_end")).alias("stage_end"),
        F.when(has_error, F.col("ev_error")).otherwise(F.col("stage_error")).alias("stage_error"),
    )


# ---- reference SQL (DuckDB), in self-join form, independent of the aggregation above ----
_PENDING = "{a}.stage_start IS NULL AND {a}.stage_end IS NULL AND {a}.stage_error IS NULL"
_FINISHED = "{a}.stage_start IS NOT NULL AND {a}.stage_end IS NOT NULL"
_SUCCEEDED = _FINISHED + " AND {a}.stage_error IS NULL"
_TOUCHED = "({a}.stage_start IS NOT NULL OR {a}.stage_end IS NOT NULL)"


def _exists(stage: str, cond: str, alias: str = "o") -> str:
    return (
        f"EXISTS (SELECT 1 FROM process_stages {alias} WHERE {alias}.process_id = t.process_id "
        f"AND {alias}.stage_name = '{stage}' AND {cond.format(a=alias)})"
    )


READY_FOR_FETCH_SQL = """
SELECT DISTINCT process_id, selection_id FROM process_stages
WHERE stage_name = 'data_provider' AND stage_start IS NULL AND stage_end IS NULL
"""


def ready_for_execution_sql(strict: bool = False) -> str:
    fetched = _SUCCEEDED if strict else _FINISHED
    return f"""
SELECT DISTINCT t.process_id, t.selection_id FROM process_stages t
WHERE t.stage_name = 'core_executor' AND {_PENDING.format(a='t')}
  AND {_exists(FETCH, fetched)}
  AND NOT {_exists(REPORT, _TOUCHED)} AND NOT {_exists(ARCHIVE, _TOUCHED)}
"""


READY_FOR_EXECUTION_SQL = ready_for_execution_sql(False)

READY_FOR_SUBMISSION_SQL = f"""
SELECT DISTINCT t.process_id, t.selection_id FROM process_stages t
WHERE t.stage_name = 'analysis_reporter' AND {_PENDING.format(a='t')}
  AND {_exists(FETCH, _SUCCEEDED)} AND {_exists(EXECUTE, _SUCCEEDED)}
  AND NOT {_exists(ARCHIVE, _TOUCHED)}
"""

READY_FOR_ARCHIVAL_SQL = f"""
SELECT DISTINCT t.process_id, t.selection_id FROM process_stages t
WHERE t.stage_name = 'process_archival' AND {_PENDING.format(a='t')}
  AND {_exists(FETCH, _SUCCEEDED)} AND {_exists(EXECUTE, _SUCCEEDED)} AND {_exists(REPORT, _SUCCEEDED)}
"""

_STAGE_COLS_SQL = "process_id, stage_name, selection_id, stage_start, stage_end, stage_error"

PROCESS_STATUS_SQL = f"""
SELECT {_STAGE_COLS_SQL} FROM process_stages
WHERE process_id = (SELECT min(process_id) FROM process_stages)
"""

INCOMPLETE_STAGES_SQL = f"SELECT {_STAGE_COLS_SQL} FROM process_stages WHERE stage_start IS NULL OR stage_end IS NULL"

FAILED_STAGES_SQL = f"SELECT {_STAGE_COLS_SQL} FROM process_stages WHERE stage_error IS NOT NULL"

RESET_STAGES_SQL = """
SELECT process_id, stage_name, selection_id,
       CASE WHEN stage_error IS NULL THEN stage_start END AS stage_start,
       CASE WHEN stage_error IS NULL THEN stage_end END AS stage_end,
       CAST(NULL AS VARCHAR) AS stage_error
FROM process_stages WHERE stage_error IS NOT NULL
UNION ALL
SELECT process_id, stage_name, selection_id, stage_start, stage_end, stage_error
FROM process_stages WHERE stage_error IS NULL
"""


def waive_errors_sql(pattern: str, now_text: str) -> str:
    return f"""
SELECT process_id, stage_name, stage_start,
       CASE WHEN stage_error LIKE '{pattern}' THEN TIMESTAMPTZ '{now_text}+00' ELSE stage_end END AS stage_end,
       CASE WHEN stage_error LIKE '{pattern}' THEN NULL ELSE stage_error END AS stage_error
FROM process_stages
"""
