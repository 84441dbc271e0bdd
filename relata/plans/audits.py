"""Audits of the raw tables before loading: duplicates, missing values, cheap distinct estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.audit import approx_distinct_rows as approx_rows
from relata.operators.audit import null_profile as column_nulls
from relata.operators.audit import row_audit
from relata.schemas import RAW_TABLES, SCHEMAS
from relata.sources.tables import read_table

#: Tables large enough that an estimate of their unique rows is worth having.
LARGE_TABLES = ["orderdetail", "shop_transactions", "property_sales", "case_series",
                "vaccination_series"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: ``rows``, ``distinct_rows`` and ``duplicate_rows``."""
    return _union([
        row_audit(df).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))
        for name, df in tables.items()])


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: ``rows`` and ``null_rows``."""
    return _union([column_nulls(df).select(F.lit(name).alias("table_name"), "column_name",
                                           "rows", "null_rows")
                   for name, df in tables.items()])


def distinct_estimates(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per table: exact ``rows`` and ``approx_distinct_rows`` (HyperLogLog++)."""
    return _union([approx_rows(df, rsd).select(F.lit(name).alias("table_name"), "rows",
                                               "approx_distinct_rows")
                   for name, df in tables.items()])


def table_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, unique and duplicate row counts of every raw table."""
    return duplicate_audit({t: read_table(spark, data_dir, t) for t in RAW_TABLES})


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of every raw table."""
    return missing_value_profile({t: read_table(spark, data_dir, t) for t in RAW_TABLES})


def approx_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and estimated unique-row count of the large tables."""
    return distinct_estimates({t: read_table(spark, data_dir, t) for t in LARGE_TABLES})


TABLE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in RAW_TABLES)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
    f"COUNT(*) - COUNT({c}) AS null_rows FROM {t}"
    for t in RAW_TABLES for c in SCHEMAS[t].fieldNames())
