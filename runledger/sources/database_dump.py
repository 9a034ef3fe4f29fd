"""Workflow tables from a plain-text PostgreSQL dump, without a database.

A dump holds each table's rows between a ``COPY table (columns) FROM stdin;``
line and a ``\\.`` line.  Both are found first; a row then belongs to the block
around its line number, whichever task reads it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.functions.text import utc_clock
from runledger.schemas import TABLE_SCHEMAS
from runledger.session import saved
from runledger.sources.exports import TEXT_OPTIONS, numbered_lines, with_places
from runledger.sources.tables import save_table

# Tables of the dump and the workflow tables that they become.
DUMP_TABLES = {
    "account": "accounts",
    "process_selection": "selections",
    "process_report": "ledger",
    "process_stages": "process_stages",
    "process_attributes": "process_attrs",
}
COPY_LINE = r'^COPY (?:"?\w+"?\.)?"?(\w+)"? \((.*)\) FROM stdin;\s*$'
END_LINE = "\\."
# Escapes of single characters in a dump, apart from that of the backslash itself.
ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r", "\\b": "\b", "\\f": "\f", "\\v": "\v"}


def dump_blocks(lines: DataFrame) -> DataFrame:
    """One row per block of a known table: ``path``, ``start``, ``end``, ``table_name`` and its ``columns`` in order.

    Within a block, a line that looks like the start of another is data.
    """
    marks = lines.filter((F.col("line") == END_LINE) | F.col("line").rlike(COPY_LINE))
    ended = F.count_if(F.col("line") == END_LINE).over(
        Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.min_by("line", "line_no")
    blocks = marks.withColumn("block", ended).groupBy("path", "block").agg(
        F.min("line_no").alias("start"), F.max("line_no").alias("end"), F.regexp_extract(first, COPY_LINE, 1).alias("name"),
        F.split(F.replace(F.regexp_extract(first, COPY_LINE, 2), F.lit('"'), F.lit("")), ", *").alias("columns"),
    )
    names = F.create_map(*[F.lit(x) for pair in DUMP_TABLES.items() for x in pair])
    return blocks.select("path", "start", "end", F.try_element_at(names, F.col("name")).alias("table_name"), "columns").filter("table_name IS NOT NULL")


def _unescaped(field: Column) -> Column:
    """The value of a field; ``\\N`` is NULL."""
    def without_escapes(part):
        return reduce(lambda text, e: F.replace(text, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), part)

    # Between doubled backslashes, every backslash starts an escape of one character.
    value = F.array_join(F.transform(F.split(field, r"\\\\"), without_escapes), "\\")
    return F.when(field == "\\N", None).when(field.contains("\\"), value).otherwise(field)


def dump_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the workflow tables in the dump at ``path``: ``table_name`` and its values by column name.

    Columns that the workflow tables don't declare, such as passwords, are left out.
    """
    lines = numbered_lines(with_places(spark.read.options(**TEXT_OPTIONS).text(path)), path)
    blocks = saved(dump_blocks(lines), "dump-blocks")
    wanted = F.create_map(*[
        x for name in DUMP_TABLES.values()
        for x in (F.lit(name), F.array(*map(F.lit, StructType.fromDDL(TABLE_SCHEMAS[name]).names)))
    ])
    within = (lines["path"] == blocks["path"]) & (lines["line_no"] > blocks["start"]) & (lines["line_no"] < blocks["end"])
    cells = F.filter(F.arrays_zip("columns", F.split("line", "\t", -1).alias("fields")), lambda c: F.array_contains(wanted[F.col("table_name")], c["columns"]))
    return lines.join(F.broadcast(blocks), within).select(  # a dump has one block per table
        "table_name", F.map_from_entries(F.transform(cells, lambda c: F.struct(c["columns"], _unescaped(c["fields"])))).alias("row")
    )


def import_dump(spark: SparkSession, path: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the five workflow tables of the dump at ``path`` under ``out_dir``, with their declared types.

    ``path`` is a dump file or a folder that holds it.  A value that doesn't fit
    its type stops the import.  Returns the tables by name.
    """
    out = out_dir.rstrip("/")
    save_table(dump_rows(spark, path), f"{out}/rows", partition_by=["table_name"])
    tables = {}
    for name in DUMP_TABLES.values():
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        rows = spark.read.schema("row map<string,string>, table_name string").parquet(f"{out}/rows").filter(F.col("table_name") == name)
        save_table(rows.select(*[F.col("row")[f.name].cast(f.dataType).alias(f.name) for f in schema]), f"{out}/{name}.parquet")
        tables[name] = spark.read.schema(schema).parquet(f"{out}/{name}.parquet")
    return tables


def rows_as_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of ``tables`` in one form: ``table_name`` and ``cells``, the values as text by column name.

    Times have six decimals, and are in UTC where they have a zone.
    """
    def text(field):
        column = F.col(f"`{field.name}`")
        if field.dataType.typeName().startswith("timestamp"):
            clock = (column if field.dataType.typeName() == "timestamp_ntz" else utc_clock(column)).cast("string")
            return F.rpad(F.when(clock.contains("."), clock).otherwise(F.concat(clock, F.lit("."))), 26, "0")
        return column.cast("string")

    parts = []
    for name, df in tables.items():
        fields = sorted(df.schema.fields, key=lambda f: f.name)
        cells = F.array(*[F.struct(F.lit(f.name).alias("name"), text(f).alias("value")) for f in fields])
        parts.append(df.select(F.lit(name).alias("table_name"), cells.alias("cells")))
    return reduce(DataFrame.unionByName, parts)
