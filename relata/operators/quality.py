"""Constraint and normal-form checks, each a distributed job that returns the violations.

Spark's file tables do not enforce keys, NOT NULL or varchar widths, so the
checks run as queries: aggregations with map-side combine (skewed keys are
collapsed before the shuffle) and anti-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions.text import over_width, trimmed_length


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row.

    Columns: ``key_value`` (the key, NULL for the NULL key) and ``occurrences``.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_column`` value.

    Repeated child rows are all returned; a NULL foreign key is never an orphan.
    Adaptive execution splits a value shared by very many child rows across tasks.
    """
    keys = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti").select(*child.columns)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column in ``columns``: ``column_name`` (lower case) and ``null_rows``."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c.lower()}', _n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)").select(
        "column_name", F.col("null_rows").cast("bigint"))


def length_violations(df: DataFrame, key: str, column: str, width: int) -> DataFrame:
    """Rows whose ``column`` does not fit ``varchar(width)``: ``row_key`` and ``name_length``."""
    return (df.where(over_width(column, width))
              .select(F.col(key).alias("row_key"), trimmed_length(column).alias("name_length")))


def candidate_key_report(df: DataFrame, column_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Test whether each column set identifies a row.

    One row per set: ``key_columns`` (names joined by commas), ``rows``,
    ``distinct_values`` (NULLs equal), ``null_rows`` (a NULL in any column of
    the set) and ``is_key``.
    """
    reports = []
    for cols in column_sets:
        any_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
        per_value = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
        reports.append(per_value.agg(
            F.lit(",".join(cols)).alias("key_columns"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("is_key", (F.col("distinct_values") == F.col("rows")) & (F.col("null_rows") == 0))


def dependency_violations(df: DataFrame, determinant: Sequence[str], dependents: Sequence[str],
                          count_name: str = "variants") -> DataFrame:
    """Determinant values with more than one combination of dependents.

    Tests a functional dependency ``determinant -> dependents`` (NULL equals
    NULL, text compared exactly).  The distinct step collapses repeats map-side,
    so a heavily repeated determinant value costs little in the shuffle.
    """
    return (df.select(*determinant, *dependents).distinct()
              .groupBy(*determinant).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))
