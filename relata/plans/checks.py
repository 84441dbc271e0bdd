"""Constraint checks over the sales schema: keys, foreign keys, required columns, name widths.

Each check returns the violations as rows; an empty result means the
constraint holds.  Spark broadcasts small parents by their size; others are
anti-joined with a shuffle that adaptive execution splits when a foreign key
value is heavily repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.quality import key_violations, length_violations, null_counts, orphans
from relata.schemas import NAME_WIDTH, SALES_CONSTRAINTS, SCHEMAS
from relata.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, key values that are NULL or repeated: ``table_name, key_value, occurrences``."""
    return _union([
        key_violations(tables[c.name], c.key).select(
            F.lit(c.name).alias("table_name"), F.col("key_value").cast("bigint"), "occurrences")
        for c in SALES_CONSTRAINTS])


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent: ``child, child_key, missing_value``."""
    frames = []
    for c in SALES_CONSTRAINTS:
        for fk in c.foreign_keys:
            parent = tables[fk.parent].select(fk.parent_column)
            missing = orphans(tables[c.name], fk.column, parent, fk.parent_column)
            frames.append(missing.select(
                F.lit(f"{c.name}.{fk.column}").alias("child"),
                F.col(c.key).cast("bigint").alias("child_key"),
                F.col(fk.column).cast("bigint").alias("missing_value")))
    return _union(frames)


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column: ``table_name, column_name, null_rows``."""
    return _union([
        null_counts(tables[c.name], c.required(SCHEMAS[c.name])).select(
            F.lit(c.name).alias("table_name"), "column_name", "null_rows")
        for c in SALES_CONSTRAINTS])


def name_length_violations(tables: dict[str, DataFrame], width: int = NAME_WIDTH) -> DataFrame:
    """Names longer than ``width`` once trailing spaces are removed."""
    return _union([
        length_violations(tables[c.name], c.key, name, width).select(
            F.lit(c.name).alias("table_name"), F.col("row_key").cast("bigint"),
            F.col("name_length").cast("int"))
        for c in SALES_CONSTRAINTS for name in c.names])


def _sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {c.name: read_table(spark, data_dir, c.name) for c in SALES_CONSTRAINTS}


def sales_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values of the sales tables that are NULL or repeated."""
    return primary_key_violations(_sales_tables(spark, data_dir))


def sales_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose non-NULL foreign key has no parent row."""
    return foreign_key_violations(_sales_tables(spark, data_dir))


def sales_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every required column of the sales tables."""
    return not_null_report(_sales_tables(spark, data_dir))


def sales_name_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales names longer than their declared 50 characters."""
    return name_length_violations(_sales_tables(spark, data_dir))


# Reference SQL (DuckDB), generated from the declared constraints.

PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.name}' AS table_name, CAST({c.key} AS BIGINT) AS key_value, "
    f"COUNT(*) AS occurrences FROM {c.name} GROUP BY {c.key} "
    f"HAVING {c.key} IS NULL OR COUNT(*) > 1"
    for c in SALES_CONSTRAINTS)

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.name}.{fk.column}' AS child, CAST(t.{c.key} AS BIGINT) AS child_key, "
    f"CAST(t.{fk.column} AS BIGINT) AS missing_value FROM {c.name} t "
    f"WHERE t.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = t.{fk.column})"
    for c in SALES_CONSTRAINTS for fk in c.foreign_keys)

NOT_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.name}' AS table_name, '{col}' AS column_name, "
    f"COUNT(*) - COUNT({col}) AS null_rows FROM {c.name}"
    for c in SALES_CONSTRAINTS for col in c.required(SCHEMAS[c.name]))

NAME_LENGTH_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.name}' AS table_name, CAST({c.key} AS BIGINT) AS row_key, "
    f"CAST(LENGTH(RTRIM({name}, ' ')) AS INTEGER) AS name_length FROM {c.name} "
    f"WHERE LENGTH(RTRIM({name}, ' ')) > {NAME_WIDTH}"
    for c in SALES_CONSTRAINTS for name in c.names)
