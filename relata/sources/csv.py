"""CSV in and out, with the conventions of headed CSV exports (RFC 4180 quoting).

Fields bind to the declared schema by position (the header line is skipped,
not matched), quotes are doubled inside quoted fields, quoted fields may hold
line breaks, an unquoted empty field is NULL and a quoted empty field is empty
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relata.sources.sinks import write_staged

# Spark's reader turns a field equal to ``nullValue`` into NULL.  An unquoted
# empty field is already NULL; choosing a control character no real file
# contains keeps a quoted empty field as empty text.
_NO_NULL_TEXT = "\u0001"


def csv_options(multiline: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "multiLine": str(multiline).lower(),
        "nullValue": _NO_NULL_TEXT,
        "mode": "FAILFAST",
        "enforceSchema": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             multiline: bool = True) -> DataFrame:
    """Lazy typed CSV read.  Errors surface only when every column is materialized."""
    return spark.read.options(**csv_options(multiline)).schema(schema).csv(path)


def load_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             staging_root: str, multiline: bool = True) -> DataFrame:
    """Load CSV files into ``schema`` by position, failing whole on a malformed row.

    The rows are written to a staging folder with every column parsed, so a bad
    field count or an unparsable value anywhere raises before anything is
    returned.  ``multiline=False`` lets Spark split large files across tasks when
    no value holds a line break.
    """
    return write_staged(read_csv(spark, path, schema, multiline), staging_root, "csv-load")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV that :func:`load_csv` reads back unchanged."""
    (df.write.mode("errorifexists")
       .option("header", "true").option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
