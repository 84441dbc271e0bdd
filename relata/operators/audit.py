"""Row audits: total against unique rows, NULL profiles, approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_audit(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (all rows) and ``distinct_rows`` (after removing exact copies).

    Every column is compared; NULL equals NULL and floating values compare by
    value.  One aggregation over all columns yields both counts: the partial
    aggregate collapses copies before the shuffle.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
                   F.count(F.lit(1)).alias("distinct_rows")))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``rows`` and ``null_rows``.

    A single scan computes every count (no shuffle beyond one row per task).
    Empty text and NaN are values, not NULL.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c.lower()}', _n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_rows)",
                           "_rows as rows").select(
        "column_name", F.col("rows").cast("bigint"), F.col("null_rows").cast("bigint"))


def row_fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row that tells NULL apart from every value and
    keeps the position of each NULL (a plain row hash skips NULL fields)."""
    cols = [F.col(c) for c in df.columns]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def approx_distinct_rows(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact ``rows`` and ``approx_distinct_rows``, a HyperLogLog++
    estimate of unique rows (relative standard deviation ``rsd``).

    No shuffle of the rows: each task builds a fixed-size sketch of row
    fingerprints.  The estimate never exceeds the exact row count.
    """
    return (df.select(row_fingerprint(df).alias("_fp"))
              .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("_fp", rsd).alias("_est"))
              .select(F.col("rows").cast("bigint"),
                      F.least(F.col("_est"), F.col("rows")).cast("bigint").alias("approx_distinct_rows")))
