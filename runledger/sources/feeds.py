"""Hub exports: raw tab-separated lines bound to run columns by each file's header.

A hub export is stored as lines (``path``, ``fetched_at``, ``line_no``,
``line``), line 0 being the file's header.  Headers differ between files
(shuffled, extra or missing columns), so values are bound by name: each data
line is joined to its own file's header.  The header table has one row per
file and is saved once, so every later step reads that small table and Spark
plans the join by its true size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import strip
from runledger.schemas import FEED_COLUMNS
from runledger.session import saved

EXPORT_SUFFIX = "_run_metadata.tsv"
_HUB_PATTERN = r"([^/]*)_run_metadata\.tsv$"


def hub_of_path(path: Column | str) -> Column:
    """``dcc_`` plus the export file name before ``_run_metadata.tsv`` (NULL otherwise)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.rlike(_HUB_PATTERN), F.concat(F.lit("dcc_"), F.regexp_extract(p, _HUB_PATTERN, 1)))


def _fields(line: Column) -> Column:
    return F.split(strip(line), "\t", -1)


def export_headers(feed_lines: DataFrame) -> DataFrame:
    """One row per export file: path, hub, fetch time, header names and usability.

    Header lines of one file are copies of each other; one per file is saved.
    """
    lines = feed_lines.filter(F.col("line_no") == 0).select("path", "fetched_at", "line").distinct()
    headers = saved(lines, "export-headers").withColumn("header", _fields(F.col("line")))
    usable = F.lit(True)
    for name in FEED_COLUMNS:
        usable = usable & F.array_contains("header", name)
    return headers.select(
        "path",
        hub_of_path("path").alias("datahub"),
        "fetched_at",
        "header",
        F.size("header").alias("header_fields"),
        usable.alias("usable"),
    )


def export_slices(feed_lines: DataFrame, size: int) -> DataFrame:
    """Feed lines with a ``slice`` column that parts every export after each ``size`` data lines.

    Each slice gets a copy of its export's header, so it can be stored and
    parsed without the others, and no file has to hold a whole large export.
    """
    is_header = F.col("line_no").eqNullSafe(0)
    data = feed_lines.filter(~is_header).withColumn("slice", F.floor((F.col("line_no") - 1) / size))
    slices = data.select("path", "slice").distinct()
    return feed_lines.filter(is_header).join(slices, "path", "left").unionByName(data)


def _data_lines(feed_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines joined to their file's header; fields are split after the join
    so only raw lines move if the join shuffles."""
    data = feed_lines.filter(F.col("line_no") > 0).select("path", "line_no", "line", "fetched_at")
    joined = data.join(headers.drop("fetched_at"), "path").withColumn("fields", _fields(F.col("line")))
    return joined.withColumn("n_fields", F.size("fields"))


def parse_feed(feed_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Accepted rows of every export, with ``fetched_at`` kept for history queries.

    A row is accepted when its file's header names all twelve required columns
    and its field count equals the header's.  Values are bound by header name;
    extra columns are dropped and values are left exactly as split.
    """
    headers = export_headers(feed_lines) if headers is None else headers
    rows = _data_lines(feed_lines, headers.filter("usable"))
    accepted = rows.filter(F.col("n_fields") == F.col("header_fields"))
    bound = [
        F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(c)).cast("int") - 1).alias(c)
        for c in FEED_COLUMNS
    ]
    return accepted.select("path", "line_no", "datahub", "fetched_at", *bound)


def read_run_feed(feed_lines: DataFrame) -> DataFrame:
    """Run rows of all exports: path, line_no, datahub and the twelve run columns."""
    return parse_feed(feed_lines).drop("fetched_at")


def rejected_feed_rows(feed_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines whose field count after stripping differs from their header's.

    Every file with a header line counts, usable or not.  A line whose only
    defect is empty last fields is rejected too, because stripping removes its
    trailing tabs.
    """
    rows = _data_lines(feed_lines, export_headers(feed_lines) if headers is None else headers)
    return rows.filter(F.col("n_fields") != F.col("header_fields")).select(
        "path", "line_no", "line", F.col("n_fields").alias("fields"), "header_fields"
    )


def latest_exports(feed_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Each hub's latest export file (greatest fetch time, then greatest path)."""
    headers = export_headers(feed_lines) if headers is None else headers
    return (
        headers.filter(F.col("datahub").isNotNull())
        .groupBy("datahub")
        .agg(F.max_by(F.struct("path", "usable"), F.struct("fetched_at", "path")).alias("latest"))
        .select("datahub", F.col("latest.path").alias("path"), F.col("latest.usable").alias("usable"))
    )


def current_feed(feed_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Accepted rows of each hub's latest export only."""
    headers = export_headers(feed_lines) if headers is None else headers
    latest = latest_exports(feed_lines, headers).select("path")
    return parse_feed(feed_lines, headers.join(latest, "path", "left_semi"))


def stripped_accessions(feed: DataFrame) -> list[Column]:
    """Study, run and sample accession of feed rows, stripped of white space."""
    return [
        strip("study_accession").alias("study_accession"),
        strip("run_accession").alias("run_accession"),
        strip("sample_accession").alias("sample_accession"),
    ]


# ---- reference SQL (DuckDB) over the raw lines ----------------------------
# White space set used by stripping, written with chr() so no escape rules apply.
_WS_SQL = "' ' || chr(9) || chr(13) || chr(10)"
_REQUIRED_SQL = "[" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + "]"

FEED_HEADERS_SQL = f"""
SELECT path, max(fetched_at) AS fetched_at,
       max(string_split(trim(line, {_WS_SQL}), chr(9))) AS header
FROM feed_lines WHERE line_no = 0 GROUP BY path
"""

READ_RUN_FEED_SQL = f"""
WITH h AS ({FEED_HEADERS_SQL}),
u AS (SELECT * FROM h WHERE list_has_all(header, {_REQUIRED_SQL})),
d AS (
  SELECT f.path, f.line_no, string_split(trim(f.line, {_WS_SQL}), chr(9)) AS fields, u.header
  FROM feed_lines f JOIN u ON f.path = u.path WHERE f.line_no > 0
)
SELECT path, line_no,
       CASE WHEN regexp_matches(path, '([^/]*)_run_metadata\\.tsv$')
            THEN 'dcc_' || regexp_extract(path, '([^/]*)_run_metadata\\.tsv$', 1) END AS datahub,
       {", ".join(f"fields[list_position(header, '{c}')] AS {c}" for c in FEED_COLUMNS)}
FROM d WHERE len(fields) = len(header)
"""

REJECTED_FEED_ROWS_SQL = f"""
WITH h AS ({FEED_HEADERS_SQL})
SELECT f.path, f.line_no, f.line,
       CAST(len(string_split(trim(f.line, {_WS_SQL}), chr(9))) AS INTEGER) AS fields,
       CAST(len(h.header) AS INTEGER) AS header_fields
FROM feed_lines f JOIN h ON f.path = h.path
WHERE f.line_no > 0 AND len(string_split(trim(f.line, {_WS_SQL}), chr(9))) <> len(h.header)
"""

# Accepted rows of each hub's latest export (greatest fetch time, then path).
CURRENT_FEED_SQL = f"""
WITH files AS (
  SELECT path, fetched_at, 'dcc_' || regexp_extract(path, '([^/]*)_run_metadata\\.tsv$', 1) AS datahub
  FROM ({FEED_HEADERS_SQL}) WHERE regexp_matches(path, '([^/]*)_run_metadata\\.tsv$')
),
latest AS (SELECT datahub, arg_max(path, (fetched_at, path)) AS path FROM files GROUP BY datahub)
SELECT r.* FROM ({READ_RUN_FEED_SQL}) r JOIN latest l ON r.path = l.path
"""

FEED_FAILURES_SQL_TEMPLATE = """
WITH h AS ({headers}),
files AS (
  SELECT path, fetched_at, 'dcc_' || regexp_extract(path, '([^/]*)_run_metadata\\.tsv$', 1) AS datahub,
         list_has_all(header, {required}) AS usable
  FROM h WHERE regexp_matches(path, '([^/]*)_run_metadata\\.tsv$')
),
latest AS (SELECT datahub, arg_max(path, (fetched_at, path)) AS path, arg_max(usable, (fetched_at, path)) AS usable
           FROM files GROUP BY datahub),
acc AS (SELECT path, count(*) AS n FROM ({read_run_feed}) GROUP BY path),
r AS (SELECT p.selection_id, p.datahub FROM ({pending}) p JOIN ({active}) a ON a.account_id = p.datahub),
e AS (
  SELECT r.selection_id, r.datahub,
         CASE WHEN l.path IS NULL THEN 'no_feed' WHEN NOT l.usable THEN 'missing_columns'
              WHEN coalesce(acc.n, 0) = 0 THEN 'empty' END AS error
  FROM r LEFT JOIN latest l ON l.datahub = r.datahub LEFT JOIN acc ON acc.path = l.path
)
SELECT * FROM e WHERE error IS NOT NULL
"""


def feed_failures_sql(pending_sql: str, active_sql: str) -> str:
    return FEED_FAILURES_SQL_TEMPLATE.format(
        headers=FEED_HEADERS_SQL, required=_REQUIRED_SQL, read_run_feed=READ_RUN_FEED_SQL,
        pending=pending_sql, active=active_sql,
    )
