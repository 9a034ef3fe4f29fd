"""Process attributes: key/value rows, one value per key, and the wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import non_empty
from runledger.schemas import ATTRIBUTE_KEYS


def _with_process(attrs: DataFrame) -> DataFrame:
    return attrs.filter(non_empty("process_id"))


def attribute_values(attrs: DataFrame, key: str) -> DataFrame:
    """One attribute's value per process: ``(process_id, value)``.

    A repeated key keeps its greatest value (string order, NULLs ignored); a
    process without the key does not appear.  The filter on the key reaches the
    Parquet scan, and the per-process ``max`` is combined map-side.
    """
    return (
        _with_process(attrs)
        .filter(F.col("attribute_key") == F.lit(key))
        .groupBy("process_id")
        .agg(F.max("attribute_value").alias("value"))
    )


def attribute_table(attrs: DataFrame, keys: list[str]) -> DataFrame:
    """Several keys at once: ``process_id`` plus one column per key.

    Each column has attribute_values semantics (greatest of repeats, NULL when
    absent).  Only processes holding at least one of ``keys`` appear.  One scan
    and one aggregation replace a self-join per key.
    """
    rows = _with_process(attrs).filter(F.col("attribute_key").isin(keys))
    return rows.groupBy("process_id").agg(
        *[F.max(F.when(F.col("attribute_key") == k, F.col("attribute_value"))).alias(k) for k in keys]
    )


def pivot_attributes(attrs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key/value rows to one record per process, one column per known key.

    Empty strings become NULL; unknown keys are ignored, but a process with
    only unknown keys still gets a row of NULLs.
    """
    keys = list(keys or ATTRIBUTE_KEYS)
    value = F.nullif(F.col("attribute_value"), F.lit(""))
    return (
        _with_process(attrs)
        .groupBy("process_id")
        .agg(*[F.max(F.when(F.col("attribute_key") == k, value)).alias(k) for k in keys])
    )


def attribute_maps(attrs: DataFrame) -> DataFrame:
    """All attributes of each process as one map, whatever their keys.

    Repeated keys resolve as in ``attribute_values``: the greatest value stays.
    A key whose values are all NULL is kept with NULL.
    """
    values = _with_process(attrs).filter(F.col("attribute_key").isNotNull()).groupBy("process_id", "attribute_key").agg(F.max("attribute_value").alias("value"))
    entries = F.sort_array(F.collect_list(F.struct("attribute_key", "value")))
    return values.groupBy("process_id").agg(F.map_from_entries(entries).alias("attributes"))


def unpivot_attributes(wide: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Wide records (``process_id`` plus one string column per key) to key/value rows.

    NULLs and keys missing from ``wide`` become ``''`` so that every key has a
    row; empty process ids are skipped.
    """
    keys = list(keys or ATTRIBUTE_KEYS)
    def value(k):
        return F.col(k).cast("string") if k in wide.columns else F.lit(None).cast("string")

    cast = wide.select("process_id", *[F.coalesce(value(k), F.lit("")).alias(k) for k in keys])
    return cast.filter(non_empty("process_id")).unpivot(
        "process_id", keys, "attribute_key", "attribute_value"
    )


# ---- reference SQL (DuckDB) -----------------------------------------------

def attribute_values_sql(key: str) -> str:
    return f"""
SELECT process_id, max(attribute_value) AS value FROM process_attrs
WHERE attribute_key = '{key}' AND process_id IS NOT NULL AND process_id <> ''
GROUP BY process_id
"""


# One scalar subquery per key, independent of the single-pass aggregation above.
PIVOT_ATTRIBUTES_SQL = (
    "SELECT p.process_id, "
    + ", ".join(
        f"(SELECT nullif(max(a.attribute_value), '') FROM process_attrs a "
        f"WHERE a.process_id = p.process_id AND a.attribute_key = '{k}') AS {k}"
        for k in ATTRIBUTE_KEYS
    )
    + " FROM (SELECT DISTINCT process_id FROM process_attrs WHERE process_id <> '') p"
)
