"""Data quality: declared constraints, feed profiles and conflicting feed values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import strip
from runledger.schemas import FEED_COLUMNS, PRIMARY_KEYS, REQUIRED


def constraint_problems(name: str, df: DataFrame) -> DataFrame:
    """Rows of table ``name`` with the problems they have, as an array column ``problems``.

    Problems are ``null:<column>`` for a NULL required column and
    ``duplicate:<key>`` for every row sharing a repeated primary key.  Keys
    with a NULL part are not compared, so they are left out of the key count
    (all NULL keys would otherwise form one huge group).
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED.get(name, [])]
    key = PRIMARY_KEYS.get(name, [])
    out = df
    if key:
        complete = F.lit(True)
        for c in key:
            complete = complete & F.col(c).isNotNull()
        repeated = (
            df.filter(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("_key_rows"))
            .filter(F.col("_key_rows") > 1)
        )
        out = out.join(repeated, key, "left")
        checks.append(F.when(F.col("_key_rows").isNotNull(), F.lit("duplicate:" + ",".join(key))))
    problems = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    out = out.withColumn("problems", problems)
    cols = [c for c in df.columns] + ["problems"]
    return out.select(*cols)


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and problem, the number of offending rows (problems with none omitted)."""
    counts = None
    for name, df in tables.items():
        c = (
            constraint_problems(name, df)
            .select(F.explode("problems").alias("problem"))
            .groupBy("problem")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "problem", "rows")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def write_validated(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table's clean rows to ``clean/<table>`` and the others, with their problems, to ``quarantine/<table>``.

    Returns what ``validate_tables`` does, counted in the quarantine.
    """
    counts = []
    for name, df in tables.items():
        checked = constraint_problems(name, df)
        checked.filter(F.size("problems") == 0).drop("problems").write.parquet(f"{out_dir}/clean/{name}")
        checked.filter(F.size("problems") > 0).write.parquet(f"{out_dir}/quarantine/{name}")
        bad = df.sparkSession.read.parquet(f"{out_dir}/quarantine/{name}")
        counts.append(bad.select(F.lit(name).alias("table_name"), F.explode("problems").alias("problem")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "problem").agg(F.count(F.lit(1)).alias("rows"))


def feed_hub_profile(runs: DataFrame) -> DataFrame:
    """Per hub over all exports: accepted lines and distinct runs, studies, samples.

    The distinct counts are exact.  Spark plans several ``count_distinct``
    columns as one expand-and-aggregate: values are first reduced per (hub,
    column, value) across all tasks, then counted per hub, so a hub with a
    third of all lines is spread over many tasks.  (Fine-grained HyperLogLog
    sketches were slower and far larger per group for the required accuracy.)
    """
    return runs.groupBy("datahub").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(strip("run_accession")).cast("double").alias("runs"),
        F.count_distinct(strip("study_accession")).cast("double").alias("studies"),
        F.count_distinct(strip("sample_accession")).cast("double").alias("samples"),
    )


def hub_feed_latency(runs: DataFrame, ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hub: days from a run's first listing in an export to its first process.

    ``runs`` are accepted rows of every export with their fetch time.  Both
    sides are reduced to one row per (hub, run) before the join; the median is
    a mergeable percentile sketch, so a hub with most of the runs costs no
    more than any other.
    """
    listed = runs.groupBy("datahub", strip("run_accession").alias("run")).agg(F.min("fetched_at").alias("_listed"))
    opened = (
        ledger.filter(F.col("run_accession").isNotNull() & F.col("process_report_start_time").isNotNull())
        .groupBy("datahub", strip("run_accession").alias("run"))
        .agg(F.min("process_report_start_time").alias("_opened"))
    )
    days = (F.unix_micros("_opened") - F.unix_micros("_listed")).cast("double") / F.lit(86400e6)
    return (
        listed.join(opened, ["datahub", "run"])
        .select("datahub", days.alias("days"))
        .groupBy("datahub")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("days").alias("mean_days"),
            F.percentile_approx("days", 0.5, accuracy).alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


def hub_feed_latency_sql(read_run_feed_sql: str, headers_sql: str) -> str:
    ws = "' ' || chr(9) || chr(13) || chr(10)"
    return f"""
WITH listed AS (
  SELECT r.datahub, trim(r.run_accession, {ws}) AS run, min(h.fetched_at) AS listed
  FROM ({read_run_feed_sql}) r JOIN ({headers_sql}) h ON h.path = r.path GROUP BY 1, 2
),
opened AS (
  SELECT datahub, trim(run_accession, {ws}) AS run, min(process_report_start_time) AS opened FROM ledger
  WHERE run_accession IS NOT NULL AND process_report_start_time IS NOT NULL GROUP BY 1, 2
),
d AS (
  SELECT l.datahub, CAST(epoch_us(o.opened) - epoch_us(l.listed) AS DOUBLE) / 86400e6 AS days
  FROM listed l JOIN opened o ON o.datahub = l.datahub AND o.run = l.run
),
v AS (
  SELECT datahub, days, row_number() OVER (PARTITION BY datahub ORDER BY days) AS rn,
         count(*) OVER (PARTITION BY datahub) AS n FROM d
)
SELECT datahub, CAST(count(*) AS BIGINT) AS runs, avg(days) AS mean_days,
       min(days) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_days, max(days) AS max_days
FROM v GROUP BY datahub
"""


def feed_conflicts(runs: DataFrame) -> DataFrame:
    """Runs whose values differ between lines or exports of a hub.

    Lines are first reduced to distinct value tuples per (hub, run, sample), so
    a run repeated in every snapshot contributes one row per version.
    """
    values = [strip(c).alias(c) for c in FEED_COLUMNS]
    rows = runs.select("datahub", "fetched_at", *values)
    key = ["datahub", "run_accession", "sample_accession"]
    versions = rows.groupBy(*key, *[c for c in FEED_COLUMNS if c not in key]).agg(
        F.count(F.lit(1)).alias("_lines"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_fetched"),
            F.max("_last").alias("last_fetched"),
        )
        .filter(F.col("versions") > 1)
    )


# ---- reference SQL (DuckDB) -----------------------------------------------

def validate_tables_sql() -> str:
    parts = []
    for name, cols in REQUIRED.items():
        for c in cols:
            parts.append(
                f"SELECT '{name}' AS table_name, 'null:{c}' AS problem, CAST(count(*) AS BIGINT) AS rows "
                f"FROM {name} WHERE {c} IS NULL HAVING count(*) > 0"
            )
        key = PRIMARY_KEYS.get(name, [])
        if key:
            k = ", ".join(key)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(
                f"SELECT '{name}', 'duplicate:{','.join(key)}', CAST(sum(n) AS BIGINT) FROM "
                f"(SELECT {k}, count(*) AS n FROM {name} WHERE {nn} GROUP BY {k} HAVING count(*) > 1) "
                f"HAVING count(*) > 0"
            )
    return " UNION ALL ".join(parts)


def feed_hub_profile_sql(read_run_feed_sql: str) -> str:
    ws = "' ' || chr(9) || chr(13) || chr(10)"
    return f"""
SELECT datahub, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT trim(run_accession, {ws})) AS DOUBLE) AS runs,
       CAST(count(DISTINCT trim(study_accession, {ws})) AS DOUBLE) AS studies,
       CAST(count(DISTINCT trim(sample_accession, {ws})) AS DOUBLE) AS samples
FROM ({read_run_feed_sql}) GROUP BY datahub
"""


def feed_conflicts_sql(read_run_feed_sql: str, headers_sql: str) -> str:
    ws = "' ' || chr(9) || chr(13) || chr(10)"
    values = ", ".join(f"trim({c}, {ws}) AS {c}" for c in FEED_COLUMNS)
    every = ", ".join(FEED_COLUMNS)
    return f"""
WITH r AS (
  SELECT r.datahub, h.fetched_at, {values}
  FROM ({read_run_feed_sql}) r JOIN ({headers_sql}) h ON h.path = r.path
)
SELECT datahub, run_accession, sample_accession, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT [{every}]) AS BIGINT) AS versions,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM r GROUP BY 1, 2, 3 HAVING count(DISTINCT [{every}]) > 1
"""
