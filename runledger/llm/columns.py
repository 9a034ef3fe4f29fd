"""Names and schemas of columns that the operators carry along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def id_and(rows: DataFrame, others: str) -> StructType:
    """The column ``id`` of ``rows`` followed by ``others`` (name type, ...)."""
    return StructType([rows.schema["id"], *StructType.fromDDL(others).fields])


def set_aside(columns: list[str]) -> tuple[list[Column], list[Column]]:
    """``columns`` under numbered names that clash with no others, and the same back under their own.

    They stay columns of their own, so that Spark drops those that nobody reads.
    """
    names = [f"_column{i}" for i in range(len(columns))]
    return [F.col(c).alias(n) for c, n in zip(columns, names)], [F.col(n).alias(c) for c, n in zip(columns, names)]
