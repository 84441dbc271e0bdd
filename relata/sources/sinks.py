"""Writes that either complete or leave their target untouched.

Spark has no multi-statement transactions, so each write goes through a staging
folder first.  Staging materializes every column (which is what validates a
load: a lazy ``count()`` would skip pruned columns) and cuts the lineage, so a
lost executor recomputes from the staged files rather than from the source.
The target is replaced from the staged copy only once staging succeeded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_staged(df: DataFrame, staging_root: str, name: str = "staged") -> DataFrame:
    """Write ``df`` to a new folder under ``staging_root`` and read it back."""
    path = f"{staging_root.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the Parquet folders that are the keys of ``tables``, all or none.

    The new rows are written in full beside each target before anything is replaced, so
    they may come from the target itself.  Then the folders are exchanged by renaming.  The
    earlier contents stay beside the target as ``<target>.replaced-<id>``, which also keeps
    them readable for queries under way; removing them is left to the table's owner.
    """
    run, done, fresh = uuid.uuid4().hex[:8], [], {}
    for target, df in tables.items():
        fresh[target] = f"{target.rstrip('/')}.new-{run}"
        df.write.mode("errorifexists").parquet(fresh[target])
    try:
        for target, df in tables.items():
            old = f"{target.rstrip('/')}.replaced-{run}"
            if _rename(df.sparkSession, target, old, missing_ok=True):
                done.append((df.sparkSession, old, target))
            _rename(df.sparkSession, fresh[target], target)
            done.append((df.sparkSession, target, fresh[target]))
    except Exception:
        for spark, now, before in reversed(done):
            _rename(spark, now, before)
        raise
    return {target: df.sparkSession.read.schema(df.schema).parquet(target)
            for target, df in tables.items()}


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists on whatever file system it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _rename(spark: SparkSession, old: str, new: str, missing_ok: bool = False) -> bool:
    """Rename a folder on whatever file system it lies; False if it is missing and may be."""
    if missing_ok and not folder_exists(spark, old):
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(old).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.rename(path(old), path(new)):
        raise OSError(f"cannot rename {old} to {new}")
    return True


def overwrite(df: DataFrame, target: str) -> DataFrame:
    """Replace the contents of the Parquet folder ``target`` with ``df``, or leave it as it is."""
    return replace_all({target: df})[target]


def create_table(df: DataFrame, target: str) -> DataFrame:
    """Persist ``df`` as a new Parquet table at ``target``; fails if it already exists."""
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def append_rows(df: DataFrame, target: str) -> DataFrame:
    """Append ``df``'s rows to the table at ``target``, binding columns by position.

    The column count must match, and values are cast to the target's types.
    Under ANSI mode an impossible cast fails the append, and the write commits
    no files from a failed job.
    """
    existing = df.sparkSession.read.parquet(target)
    if len(df.columns) != len(existing.columns):
        raise ValueError(f"{len(df.columns)} columns given, the table has {len(existing.columns)}")
    aligned = df.select(*[F.col(src).cast(field.dataType).alias(field.name)
                          for src, field in zip(df.columns, existing.schema.fields)])
    aligned.write.mode("append").parquet(target)
    return df.sparkSession.read.schema(existing.schema).parquet(target)


def append_wider(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to a catalog table, binding columns by name.

    Columns that the table lacks are added to it first, and are NULL in its earlier rows.
    Nothing that is stored gets rewritten.
    """
    spark = df.sparkSession
    known = {c.lower() for c in spark.table(table).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
    df.select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)
