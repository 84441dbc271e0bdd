"""Exactly-once ingest of arriving files into a stored Parquet table.

The file source records which files each micro-batch read and the file sink
records which output files each batch committed, both under the checkpoint
folder.  A query stopped at any point and started again with the same
checkpoint resumes after the last committed batch: every input row lands in
the table exactly once, repeats in the input stay repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with a declared schema (never inferred).

    ``path`` is a folder that receives files, or a single file.  It is read
    through an exact-match glob under its parent folder, which serves both cases
    on any file system without inspecting it first.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("basePath", parent or "/").parquet(f"{parent}/{{{name}}}")


def ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
           query_name: str | None = None):
    """Append ``stream`` to the Parquet table at ``target``; returns the started query.

    With ``available_now`` the query processes everything that has arrived and
    stops; otherwise it keeps running until stopped.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def ingest_until_caught_up(spark: SparkSession, source: str, schema: T.StructType, target: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run :func:`ingest` over everything that has arrived, then read the table."""
    query = ingest(file_stream(spark, source, schema, max_files_per_trigger), target, checkpoint)
    query.awaitTermination()
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], schema)
