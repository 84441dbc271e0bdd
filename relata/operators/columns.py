"""Schema changes expressed as projections: add, drop and rewrite columns.

A stored table is never altered in place; each step returns a new DataFrame
and consecutive steps collapse into one projection in the optimized plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_columns(df: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """Append all-NULL columns of the given types, in the given order."""
    clash = [c for c in columns if c in df.columns]
    if clash:
        raise ValueError(f"columns already exist: {clash}")
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in columns.items()})


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, failing on a name the frame does not have (Spark's own
    ``drop`` ignores unknown names silently)."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*columns)


def update_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Recompute ``name`` on every row, keeping its type and position."""
    if name not in df.columns:
        raise ValueError(f"unknown column: {name}")
    return df.withColumn(name, expr.cast(df.schema[name].dataType))
