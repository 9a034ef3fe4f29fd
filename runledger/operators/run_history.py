"""The history of listed runs: which details held from when to when, and when a run was withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.text import strip
from runledger.schemas import FEED_COLUMNS

PAIR = ["datahub", "run_accession", "sample_accession"]
DETAILS = [c for c in FEED_COLUMNS if c not in PAIR]


def run_history(runs: DataFrame) -> DataFrame:
    """One row per run, sample and series of successive exports that list them with the same details.

    ``runs`` comes from ``feeds.parse_feed``.  All rows of a hub with the same
    fetch time are one export, a full snapshot; of repeated listings in it, the
    one with the greatest path and line counts.  ``valid_to`` is the time of the
    hub's next export after the series, and ``withdrawn`` tells that it no longer
    lists the run.

    Exports are numbered in a table of their own, with a row for each, so the
    listings of a large hub are only ever brought together by run and sample.
    """
    listed = runs.select("datahub", "fetched_at", "path", "line_no", *[strip(c).alias(c) for c in FEED_COLUMNS])
    in_hub = Window.partitionBy("datahub").orderBy("fetched_at")
    exports = runs.select("datahub", "fetched_at").distinct().withColumns(
        {"export": F.row_number().over(in_hub), "next_export_at": F.lead("fetched_at").over(in_hub)}
    )
    snapshots = (
        listed.groupBy(*PAIR, "fetched_at")
        .agg(F.max_by(F.struct(*DETAILS), F.struct("path", "line_no")).alias("details"))
        .join(exports, ["datahub", "fetched_at"])
    )
    pair = Window.partitionBy(*PAIR).orderBy("export")
    continues = (F.lag("export").over(pair) == F.col("export") - 1) & (F.lag("details").over(pair) == F.col("details"))
    listed_next = F.coalesce(F.lead("export").over(pair) == F.col("export") + 1, F.lit(False))
    series = snapshots.withColumns({"starts": F.when(continues, 0).otherwise(1), "listed_next": listed_next}).withColumn(
        "series", F.sum("starts").over(pair)
    )
    return series.groupBy(*PAIR, "series").agg(
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_export_at", "export").alias("valid_to"),
        F.count(F.lit(1)).alias("exports"),
        F.max_by(F.col("next_export_at").isNotNull() & ~F.col("listed_next"), "export").alias("withdrawn"),
        F.first("details").alias("details"),
    ).select(*PAIR, "valid_from", "valid_to", "exports", "withdrawn", *[f"details.{c}" for c in DETAILS])


# ---- reference SQL (DuckDB) -----------------------------------------------
def run_history_sql(read_run_feed_sql: str, headers_sql: str) -> str:
    white_space = "' ' || chr(9) || chr(13) || chr(10)"
    stripped = ", ".join(f"trim(r.{c}, {white_space}) AS {c}" for c in FEED_COLUMNS)
    details = ", ".join(DETAILS)
    return f"""
WITH r AS (SELECT r.datahub, h.fetched_at, r.path, r.line_no, {stripped}
           FROM ({read_run_feed_sql}) r JOIN ({headers_sql}) h ON h.path = r.path),
e AS (SELECT datahub, fetched_at, row_number() OVER w AS export, lead(fetched_at) OVER w AS next_at
      FROM (SELECT DISTINCT datahub, fetched_at FROM r) WINDOW w AS (PARTITION BY datahub ORDER BY fetched_at)),
s AS (SELECT r.*, e.export, e.next_at FROM r JOIN e USING (datahub, fetched_at)
      QUALIFY row_number() OVER (PARTITION BY datahub, run_accession, sample_accession, fetched_at ORDER BY path DESC, line_no DESC) = 1),
g AS (SELECT *, export - row_number() OVER (PARTITION BY datahub, run_accession, sample_accession, {details} ORDER BY export) AS series FROM s),
h AS (SELECT datahub, run_accession, sample_accession, {details}, series, min(fetched_at) AS valid_from,
             arg_max(coalesce(next_at, TIMESTAMPTZ '9999-01-01'), export) AS until,
             count(*) AS exports, max(export) AS last_export
      FROM g GROUP BY ALL)
SELECT h.datahub, h.run_accession, h.sample_accession, h.valid_from, nullif(until, TIMESTAMPTZ '9999-01-01') AS valid_to, h.exports,
       until < TIMESTAMPTZ '9999-01-01' AND NOT EXISTS (
         SELECT 1 FROM s WHERE s.datahub = h.datahub AND s.run_accession = h.run_accession
         AND s.sample_accession = h.sample_accession AND s.export = h.last_export + 1) AS withdrawn,
       {", ".join("h." + c for c in DETAILS)}
FROM h
"""
