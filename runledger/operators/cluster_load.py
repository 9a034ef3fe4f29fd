"""How full the cluster was hour by hour, from the jobs' resource summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.schemas import EXECUTE

HOUR = 3600
MEMORY = "decimal(28,6)"  # sums and differences stay exact


def cluster_load(jobs: DataFrame, max_jobs: int = 75) -> DataFrame:
    """Per clock hour (UTC): most jobs and most requested memory at one moment, job hours, seconds over the limit.

    ``jobs`` comes from ``logs.job_resource_stats``; those without a start and a
    later end are left out.  ``seconds_over`` counts the seconds in which more
    than ``max_jobs`` analysis jobs run.

    A job counts from its start up to its end in every hour that it touches.
    Starts and ends are summed by moment and then added up within each hour, so
    no task has to walk through the whole time line.
    """
    ran = jobs.select(
        F.unix_seconds("started").alias("start"), F.unix_seconds("ended").alias("end"), (F.col("stage_name") == EXECUTE).cast("int").alias("analysis"),
        F.coalesce("requested_memory_mb", F.lit(0)).cast(MEMORY).alias("memory"),
    ).filter("end > start")
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    hourly = ran.withColumn("hour", F.explode(hours)).withColumn("hour", F.col("hour") * HOUR)
    ends_within = F.when(F.col("end") < F.col("hour") + HOUR, F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = F.array_compact(F.array(F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("change")), ends_within))
    moments = (
        hourly.select("hour", "analysis", "memory", F.explode(changes).alias("c"))
        .groupBy("hour", "c.at")
        .agg(F.sum("c.change").alias("jobs"), F.sum(F.col("c.change") * F.col("analysis")).alias("analysis"), F.sum(F.col("c.change") * F.col("memory")).alias("memory"))
    )
    so_far = Window.partitionBy("hour").orderBy("at")
    lasts = F.coalesce(F.lead("at").over(so_far), F.col("hour") + HOUR) - F.col("at")
    states = moments.select("hour", lasts.alias("lasts"), *[F.sum(c).over(so_far).alias(c) for c in ("jobs", "analysis", "memory")])
    return states.groupBy(F.timestamp_seconds("hour").alias("hour")).agg(
        F.max("jobs").alias("running"),
        F.max("memory").cast("double").alias("requested_memory_mb"),
        (F.sum(F.col("jobs") * F.col("lasts")) / HOUR).cast("double").alias("job_hours"),
        F.coalesce(F.sum(F.when(F.col("analysis") > max_jobs, F.col("lasts"))), F.lit(0)).cast("long").alias("seconds_over"),
    )


# ---- reference SQL (DuckDB) -----------------------------------------------
def cluster_load_sql(job_resource_stats_sql: str, max_jobs: int = 75) -> str:
    """Looks at every moment at which a job starts or ends and at every full hour."""
    return f"""
WITH j AS (SELECT CAST(epoch(started) AS BIGINT) AS s, CAST(epoch(ended) AS BIGINT) AS e, stage_name, coalesce(requested_memory_mb, 0) AS memory
           FROM ({job_resource_stats_sql}) WHERE ended > started),
moments AS (SELECT s AS t FROM j UNION SELECT e FROM j
            UNION SELECT unnest(range((SELECT min(s) // 3600 FROM j), (SELECT max(e) // 3600 + 2 FROM j))) * 3600),
spans AS (SELECT t, lead(t) OVER (ORDER BY t) - t AS lasts FROM moments),
states AS (SELECT t, lasts, count(*) AS jobs, sum(memory) AS memory, count(*) FILTER (WHERE stage_name = 'core_executor') AS analysis
           FROM spans JOIN j ON s <= t AND t < e GROUP BY ALL)
SELECT to_timestamp(t // 3600 * 3600) AS hour, max(jobs) AS running, max(memory) AS requested_memory_mb,
       sum(jobs * lasts) / 3600 AS job_hours, CAST(coalesce(sum(lasts) FILTER (WHERE analysis > {max_jobs}), 0) AS BIGINT) AS seconds_over
FROM states GROUP BY 1
"""
