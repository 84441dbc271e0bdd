"""Small helpers that the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from relata.session import work_dir

#: Rows handed to a Python step at once, so that few texts are held as Python objects.
ROWS_AT_ONCE = 256


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work storage and read it back.

    Later steps then start from files that every executor can read again, and Spark
    knows the table's size, so it can decide on broadcasts and split skewed joins.
    """
    path = f"{work_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_python(df: DataFrame, column: str, added: str,
                start: Callable[[], Callable[[list], list[list]]],
                several: bool = False) -> DataFrame:
    """Replace ``column`` by the columns ``added`` (a DDL string), computed in Python.

    ``start`` runs once per task and returns a function from a list of values to one
    list per added column.  All other columns pass through unchanged.  With ``several``,
    a value may give any number of rows: one more list, the first, then holds the number
    of the value that each result comes from.
    """
    kept = [c for c in df.columns if c != column]
    new = StructType.fromDDL(added)
    schema = StructType([*df.select(*kept).schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                values = work(rows.column(column).to_pylist())
                if several:
                    rows, values = rows.take(pa.array(values[0], pa.int64())), values[1:]
                yield pa.RecordBatch.from_pydict(
                    {c: rows.column(c) for c in kept}
                    | {f.name: pa.array(v, _ARROW[f.dataType.typeName()])
                       for f, v in zip(new.fields, values)})

    return df.select(*kept, column).mapInArrow(run, schema)


_ARROW = {"long": pa.int64(), "integer": pa.int32(), "double": pa.float64(),
          "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def slices(text: str, gap: re.Pattern, size: int = 1 << 20) -> Iterator[str]:
    """A long text in slices of about ``size`` characters, cut only where ``gap`` matches."""
    at = 0
    while len(text) - at > size and (cut := gap.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]
