"""Result files of processes: selection by output spec, gaps, checksums, archive lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.text import file_name_of, non_empty
from runledger.operators.attributes import attribute_table, attribute_values
from runledger.operators.tools import fill
from runledger.schemas import RESULT_SLOTS


def _placeholders():
    return {"base": F.col("base"), "name": F.col("name")}


def select_artifacts(files: DataFrame, context: DataFrame) -> DataFrame:
    """Bundle members and summary files of each process by its pipeline's output spec.

    ``context`` comes from ``tools.process_context``.  A member is a listed
    folder or path (a file inside a folder counts); pipelines with
    ``drop_empty`` leave empty files out.  A summary is a listed source; its
    published name is the process name plus the source's suffix and its slot
    counts the earlier summaries present.
    """
    spec = context.select(
        "process_id", "drop_empty", "name",
        F.transform("members", lambda m: fill(m, _placeholders())).alias("_members"),
        F.transform("summaries", lambda s: F.struct(fill(s["source"], _placeholders()).alias("source"), s["suffix"].alias("suffix"))).alias("_summaries"),
    )
    path = F.col("rel_path")
    is_member = F.exists("_members", lambda m: (path == m) | path.startswith(F.concat(m, F.lit("/")))) & ~(
        F.coalesce(F.col("drop_empty"), F.lit(False)) & (F.col("size") == 0)
    )
    places = F.filter(F.transform("_summaries", lambda s, i: F.when(s["source"] == path, i)), lambda i: i.isNotNull())
    # A file has a place of its own for each role: NULL as a member, and its number in the list as a summary.
    roles = F.concat(F.when(is_member, F.array(F.lit(None).cast("int"))).otherwise(F.array().cast("array<int>")), places)
    is_summary = F.col("_place").isNotNull()
    slot = F.dense_rank().over(Window.partitionBy("process_id", is_summary).orderBy("_place"))
    return files.join(spec, "process_id").select("process_id", "rel_path", "name", "_summaries", F.explode(roles).alias("_place")).select(
        "process_id", "rel_path", F.when(is_summary, "summary").otherwise("member").alias("role"),
        F.concat("name", F.get("_summaries", F.col("_place"))["suffix"]).alias("published_name"),
        F.when(is_summary, slot).cast("int").alias("slot"),
    )


def required_artifacts(context: DataFrame) -> DataFrame:
    """The bundle and the first summary every process must have, by published name.

    A process without a sample accession can't have published either, so both are still asked for.
    """
    name = F.coalesce("name", F.concat("process_id", F.lit("_")))
    bundle = F.concat(name, F.lit("_analysis_"), F.col("pipeline_name"), F.lit("_all.tar.gz"))
    first_summary = F.concat(name, F.get(F.col("summaries"), 0)["suffix"])
    return context.select("process_id", F.explode(F.array_compact(F.array(bundle, first_summary))).alias("file_name"))


def missing_artifacts(ready: DataFrame, context: DataFrame, files: DataFrame) -> DataFrame:
    """Ready processes whose bundle or first summary is missing or empty."""
    required = required_artifacts(context.join(ready.select("process_id"), "process_id", "left_semi"))
    sizes = files.groupBy("process_id", F.col("rel_path").alias("file_name")).agg(F.max("size").alias("_size"))
    problem = F.when(F.col("_size").isNull(), "missing").when(F.col("_size") == 0, "empty")
    return (
        required.join(sizes, ["process_id", "file_name"], "left")
        .select("process_id", "file_name", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def scan_artifacts(files: DataFrame, resolved: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Every result file with an empty flag, its process's pipeline and whether it is dropped."""
    pipes = resolved.select("process_id", F.col("pipeline_name").alias("pipeline")).join(
        pipelines.select(F.col("pipeline_name").alias("pipeline"), "drop_empty"), "pipeline", "left"
    )
    is_empty = F.col("size") == 0
    return files.join(pipes, "process_id", "left").select(
        "process_id",
        "rel_path",
        "size",
        is_empty.alias("is_empty"),
        "pipeline",
        (is_empty & F.coalesce(F.col("drop_empty"), F.lit(False))).alias("drop"),
    )


def expected_uploads(attrs: DataFrame) -> DataFrame:
    """Recorded result files per process: file name and local MD5 of each non-empty slot."""
    keys = [k for slot in RESULT_SLOTS for k in (slot, slot + "_md5")]
    wide = attribute_table(attrs, keys)
    slots = F.array(*[F.struct(F.col(s).alias("path"), F.col(s + "_md5").alias("md5")) for s in RESULT_SLOTS])
    return (
        wide.select("process_id", F.explode(slots).alias("s"))
        .filter(non_empty(F.col("s.path")))
        .select("process_id", file_name_of(F.col("s.path")).alias("file_name"), F.col("s.md5").alias("expected_md5"))
    )


def reconcile_checksums(attrs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per recorded file: does the MD5 read back after the last upload match?"""
    last = uploads.groupBy("process_id", "file_name").agg(F.max_by("remote_md5", "attempt").alias("observed_md5"))
    verdict = (
        F.when(F.col("observed_md5").isNull(), "missing")
        .when(F.lower("observed_md5") == F.lower("expected_md5"), "match")
        .otherwise("mismatch")
    )
    return expected_uploads(attrs).join(last, ["process_id", "file_name"], "left").select(
        "process_id", "file_name", "expected_md5", "observed_md5", verdict.alias("verdict")
    )


def archive_processes(files: DataFrame, ready: DataFrame, archive_root: str | None = None) -> DataFrame:
    """Files each ready process copies to the archive, unzipped ``.fastq`` reads excluded.

    ``target`` is ``<process_id>/<rel_path>``, under ``archive_root`` when given.
    """
    prefix = "" if archive_root is None else archive_root.rstrip("/") + "/"
    return (
        files.join(ready.select("process_id"), "process_id", "left_semi")
        .filter(~F.col("rel_path").endswith(".fastq"))
        .select(
            "process_id", "rel_path", "size",
            F.concat(F.lit(prefix), F.col("process_id"), F.lit("/"), F.col("rel_path")).alias("target"),
        )
    )


DEFAULT_BASE_URI = "ftp://"


def input_manifest(
    ready: DataFrame, attrs: DataFrame, base_uri: str = DEFAULT_BASE_URI, workdir: str = "/data/processes"
) -> DataFrame:
    """One transfer row per listed input file of each ready process."""
    files = attribute_values(attrs, "fastq_files").join(ready.select("process_id"), "process_id", "left_semi")
    items = F.filter(F.split(F.col("value"), ";", -1), lambda p: p != "")
    return files.select("process_id", F.posexplode(items).alias("_pos", "path")).select(
        "process_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.concat(F.lit(base_uri), F.col("path")).alias("source"),
        F.concat(F.lit(workdir.rstrip("/") + "/"), F.col("process_id"), F.lit("/"), file_name_of("path")).alias("target"),
    )


# ---- reference SQL (DuckDB) -----------------------------------------------
_SLOTS_SQL = " UNION ALL ".join(
    f"SELECT process_id, '{s}' AS slot, max(attribute_value) FILTER (WHERE attribute_key = '{s}') AS path, "
    f"max(attribute_value) FILTER (WHERE attribute_key = '{s}_md5') AS md5 FROM process_attrs "
    f"WHERE process_id <> '' GROUP BY process_id"
    for s in RESULT_SLOTS
)

RECONCILE_CHECKSUMS_SQL = f"""
WITH e AS (
  SELECT process_id, regexp_extract(path, '[^/]*$', 0) AS file_name, md5 AS expected_md5
  FROM ({_SLOTS_SQL}) WHERE path IS NOT NULL AND path <> ''
),
u AS (SELECT process_id, file_name, arg_max(remote_md5, attempt) AS observed_md5 FROM uploads GROUP BY 1, 2)
SELECT e.process_id, e.file_name, e.expected_md5, u.observed_md5,
       CASE WHEN u.observed_md5 IS NULL THEN 'missing'
            WHEN lower(u.observed_md5) = lower(e.expected_md5) THEN 'match' ELSE 'mismatch' END AS verdict
FROM e LEFT JOIN u ON u.process_id = e.process_id AND u.file_name = e.file_name
"""


def archive_processes_sql(ready_sql: str) -> str:
    return f"""
SELECT process_id, rel_path, size, process_id || '/' || rel_path AS target FROM result_files
WHERE process_id IN (SELECT process_id FROM ({ready_sql})) AND NOT suffix(rel_path, '.fastq')
"""


def input_manifest_sql(ready_sql: str) -> str:
    return f"""
WITH f AS (
  SELECT process_id, max(attribute_value) AS files FROM process_attrs
  WHERE attribute_key = 'fastq_files' AND process_id <> ''
    AND process_id IN (SELECT process_id FROM ({ready_sql})) GROUP BY 1
), items AS (
  SELECT process_id, list_filter(string_split(files, ';'), lambda p: p <> '') AS paths FROM f
)
SELECT process_id, CAST(i AS INTEGER) AS position, '{DEFAULT_BASE_URI}' || paths[i] AS source,
       '/data/processes/' || process_id || '/' || regexp_extract(paths[i], '[^/]*$', 0) AS target
FROM items, range(1, len(paths) + 1) t(i)
"""


def scan_artifacts_sql(resolve_sql: str) -> str:
    return f"""
WITH k AS (SELECT process_id, pipeline_name AS pipeline FROM ({resolve_sql}))
SELECT f.process_id, f.rel_path, f.size, f.size = 0 AS is_empty, k.pipeline,
       (f.size = 0 AND coalesce(p.drop_empty, false)) AS "drop"
FROM result_files f LEFT JOIN k ON k.process_id = f.process_id
LEFT JOIN pipelines p ON p.pipeline_name = k.pipeline
"""


def missing_artifacts_sql(context_sql: str) -> str:
    return f"""
WITH c AS ({context_sql}),
req AS (
  SELECT process_id, coalesce(name, process_id || '_') || '_analysis_' || pipeline_name || '_all.tar.gz' AS file_name FROM c
  UNION ALL
  SELECT process_id, coalesce(name, process_id || '_') || summaries[1].suffix FROM c WHERE summaries[1].suffix IS NOT NULL
),
s AS (SELECT process_id, rel_path AS file_name, max(size) AS size FROM result_files GROUP BY 1, 2)
SELECT * FROM (
  SELECT req.process_id, req.file_name,
         CASE WHEN s.size IS NULL THEN 'missing' WHEN s.size = 0 THEN 'empty' END AS problem
  FROM req LEFT JOIN s ON s.process_id = req.process_id AND s.file_name = req.file_name
) WHERE problem IS NOT NULL
"""


def select_artifacts_sql(context_sql: str) -> str:
    def filled(x: str) -> str:
        return f"replace(replace({x}, '{{base}}', coalesce(base, '')), '{{name}}', coalesce(name, ''))"

    return f"""
WITH c AS ({context_sql}),
m AS (SELECT process_id, drop_empty, list_transform(members, lambda x: {filled('x')}) AS ms FROM c),
member_rows AS (
  SELECT f.process_id, f.rel_path, 'member' AS role, CAST(NULL AS VARCHAR) AS published_name,
         CAST(NULL AS INTEGER) AS slot
  FROM result_files f JOIN m ON m.process_id = f.process_id
  WHERE len(list_filter(m.ms, lambda x: f.rel_path = x OR starts_with(f.rel_path, x || '/'))) > 0
    AND NOT (coalesce(m.drop_empty, false) AND f.size = 0)
),
s AS (
  SELECT process_id, idx, {filled('src')} AS rel_path, name || suffix AS published_name
  FROM (SELECT process_id, name, base, unnest(summaries).source AS src, unnest(summaries).suffix AS suffix,
               generate_subscripts(summaries, 1) AS idx FROM c)
),
present AS (
  SELECT s.*, CAST(dense_rank() OVER (PARTITION BY s.process_id ORDER BY s.idx) AS INTEGER) AS slot
  FROM s WHERE EXISTS (SELECT 1 FROM result_files f WHERE f.process_id = s.process_id AND f.rel_path = s.rel_path)
)
SELECT * FROM member_rows
UNION ALL
SELECT f.process_id, f.rel_path, 'summary', p.published_name, p.slot
FROM present p JOIN result_files f ON f.process_id = p.process_id AND f.rel_path = p.rel_path
"""
