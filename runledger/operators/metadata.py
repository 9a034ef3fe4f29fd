"""Keeping the descriptive details of processes in step with the hubs' exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import non_empty, strip
from runledger.schemas import FEED_COLUMNS, FEED_TO_ATTRIBUTE
from runledger.sources import feeds

IDENTITY = ["datahub", "run_accession", "sample_accession"]
# Attribute key -> feed column of the details that an export may correct later.
DETAILS = {
    FEED_TO_ATTRIBUTE.get(c, c): c for c in FEED_COLUMNS if c not in (*IDENTITY, "fastq_ftp", "fastq_md5")
}


def refresh_metadata(attrs: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Each process's details by its hub's latest export: process_id, attribute_key, attribute_value, changed, listed.

    A detail that the export leaves empty keeps its recorded value.  ``listed``
    tells whether the export still holds the process's run and sample; it is
    NULL when the hub has no export with an accepted row.
    """
    recorded = attrs.filter(non_empty("process_id")).groupBy("process_id").agg(
        *[F.max(F.when(F.col("attribute_key") == k, F.col("attribute_value"))).alias(k) for k in IDENTITY],
        *[F.max(F.when(F.col("attribute_key") == k, F.col("attribute_value"))).alias("_old_" + k) for k in DETAILS],
    )
    feed = feeds.current_feed(feed_lines)
    hubs = feed.select("datahub").distinct().withColumn("_exported", F.lit(True))
    rows = (
        feed.select("line_no", *[strip(c).alias(c) for c in IDENTITY], F.struct(*[strip(c).alias(k) for k, c in DETAILS.items()]).alias("_new"))
        .groupBy(*IDENTITY)
        .agg(F.max_by("_new", "line_no").alias("_new"))
    )
    details = F.array(*[
        F.struct(F.lit(k).alias("key"), F.col("_old_" + k).alias("old"), F.nullif(F.col("_new")[k], F.lit("")).alias("new"))
        for k in DETAILS
    ])
    value = F.coalesce("d.new", "d.old")
    return (
        recorded.join(hubs, "datahub", "left")
        .join(rows, IDENTITY, "left")
        .select("process_id", F.when(F.col("_exported"), F.col("_new").isNotNull()).alias("listed"), F.explode(details).alias("d"))
        .select(
            "process_id", F.col("d.key").alias("attribute_key"), value.alias("attribute_value"),
            (~value.eqNullSafe(F.col("d.old"))).alias("changed"), "listed",
        )
    )


def next_attributes(attrs: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The attributes table with the details of ``refreshed``; all other rows are unchanged."""
    replaced = non_empty("process_id") & F.coalesce(F.col("attribute_key").isin(list(DETAILS)), F.lit(False))
    return attrs.filter(~replaced).unionByName(refreshed.select("process_id", "attribute_key", "attribute_value"))


# ---- reference SQL (DuckDB) -----------------------------------------------

def refresh_metadata_sql(current_feed_sql: str) -> str:
    ws = "' ' || chr(9) || chr(13) || chr(10)"
    pairs = ", ".join(f"('{k}', trim(f.{c}, {ws}))" for k, c in DETAILS.items())
    keys = ", ".join(f"('{k}')" for k in DETAILS)
    return f"""
WITH a AS (SELECT process_id, attribute_key AS k, max(attribute_value) AS v FROM process_attrs
           WHERE process_id <> '' GROUP BY ALL),
p AS (SELECT process_id, max(v) FILTER (k = 'datahub') AS hub, max(v) FILTER (k = 'run_accession') AS run,
             max(v) FILTER (k = 'sample_accession') AS sample FROM a GROUP BY process_id),
f AS (SELECT *, trim(run_accession, {ws}) AS run, trim(sample_accession, {ws}) AS sample FROM ({current_feed_sql})),
g AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY datahub, run, sample ORDER BY line_no DESC) = 1),
n AS (SELECT f.datahub, f.run, f.sample, x.k, x.v FROM g f, LATERAL (VALUES {pairs}) x(k, v))
SELECT p.process_id, k.k AS attribute_key, coalesce(nullif(n.v, ''), a.v) AS attribute_value,
       coalesce(nullif(n.v, ''), a.v) IS DISTINCT FROM a.v AS changed,
       CASE WHEN p.hub IN (SELECT datahub FROM f) THEN n.k IS NOT NULL END AS listed
FROM p CROSS JOIN (VALUES {keys}) k(k)
LEFT JOIN a ON a.process_id = p.process_id AND a.k = k.k
LEFT JOIN n ON n.datahub = p.hub AND n.run = p.run AND n.sample = p.sample AND n.k = k.k
"""
