"""Typed reads of the raw tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relata.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema (never inferred).

    The declared schema lets Parquet prune columns and push filters without a
    footer scan for schema inference; a stored type that does not match the
    declaration fails the read.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each raw table in ``data_dir`` as a temporary view of the same name,
    read with its declared schema, so the tables can be queried with Spark SQL."""
    registered = []
    for name in names or list(SCHEMAS):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
