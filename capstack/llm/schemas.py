"""Schemas of functions that add columns to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_columns(df: DataFrame, added: str) -> StructType:
    """The schema of df followed by the columns of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
