"""Fill missing values from other rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def peer_lookup(df: DataFrame, key: str, column: str) -> DataFrame:
    """The smallest non-NULL ``column`` per non-NULL ``key`` (binary text order)."""
    return (df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
              .groupBy(key).agg(F.min(column).alias("_fill")))


def fill_from_peers(df: DataFrame, key: str, column: str) -> DataFrame:
    """Replace a NULL ``column`` by the smallest non-NULL value among rows with the same ``key``.

    Non-NULL values (empty text included) never change, and the row count never
    changes: the lookup holds one value per key, so the join cannot multiply
    rows.  Only rows with a NULL ``column`` go through the join; the others
    pass through without a shuffle, which matters when gaps are rare.  The
    lookup is an aggregation with map-side combine, so a key with very many
    rows is collapsed before the shuffle.
    """
    lookup = peer_lookup(df, key, column)
    present = df.where(F.col(column).isNotNull())
    missing = df.where(F.col(column).isNull())
    filled = (missing.join(lookup, key, "left")
              .withColumn(column, F.col("_fill")).drop("_fill"))
    return present.unionByName(filled.select(*df.columns))


def peer_value_conflicts(df: DataFrame, key: str, column: str, count_name: str) -> DataFrame:
    """Keys whose rows hold two or more distinct non-NULL values of ``column``
    (NULL keys form one group, as in SQL ``GROUP BY``)."""
    return (df.where(F.col(column).isNotNull()).select(key, column).distinct()
              .groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) >= 2))
