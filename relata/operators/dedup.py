"""Keep one whole row per key, chosen deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the smallest by ``order_by`` and then by
    the remaining columns left to right (ascending, NULL first, binary text order).

    Implemented as ``min`` of a row struct inside a grouped aggregation, so the
    choice is made partially on each task before the shuffle: a key repeated
    millions of times sends one candidate per task, not every row.  The result
    is idempotent and contains only input rows.
    """
    rest = [c for c in df.columns if c not in order_by]
    ordered = [*order_by, *rest]
    best = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min(F.struct(*[F.col(c) for c in ordered])).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])
