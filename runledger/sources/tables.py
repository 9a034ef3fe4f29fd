"""Readers and writers for the workflow tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<tables_dir>/<name>.parquet`` under its declared schema.

    Giving the schema up front skips schema inference, keeps the column types
    fixed whatever the files say, and lets Catalyst prune columns and push
    filters into the Parquet scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def arrival_order() -> Column:
    """Position of a row in its table: file name, then row index within the file.

    Tables such as the stage events are stored in arrival order; this column
    recovers that order from the Parquet scan without a shuffle.
    """
    return F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage events with an ``seq`` column holding their arrival order."""
    return read_table(spark, tables_dir, "stage_events").withColumn("seq", arrival_order())


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table's next contents to a new location (never over its input)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def list_rules(rules: DataFrame) -> DataFrame:
    """The rule listing: every rule, all 17 columns, values unchanged."""
    return rules.select(*[f.name for f in rules.schema.fields])


def list_accounts(accounts: DataFrame) -> DataFrame:
    """The account listing; only id, e-mail and type, so no secret column can leak."""
    return accounts.select("account_id", "email", "account_type")


def export_records(ledger: DataFrame) -> DataFrame:
    """Each ledger row as a JSON object keyed by column name, NULLs written as null."""
    cols = [f.name for f in ledger.schema.fields]
    return ledger.select(
        "process_report_id",
        F.to_json(
            F.struct(*cols),
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        ).alias("record"),
    )


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write exported records to the new folder ``path`` as JSON lines, and return them as read back."""
    records.select("record").write.mode("errorifexists").text(path)
    written = records.sparkSession.read.schema("record string").text(path)
    return written.select(F.get_json_object("record", "$.process_report_id").cast("bigint").alias("process_report_id"), "record")
