"""Schemas of data frames that get further columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def schema_with(frame: DataFrame, **added: str) -> StructType:
    """The schema of ``frame`` followed by new columns, given as name=type."""
    fields = [field for name, kind in added.items() for field in StructType.fromDDL(f"`{name}` {kind}").fields]
    return StructType([*frame.schema.fields, *fields])
