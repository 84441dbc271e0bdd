"""Running totals per entity over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, partition_by: Sequence[str], order_by: str, value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same partition whose
    ``order_by`` is at or before this row's (rows with equal ``order_by`` share
    one total; NULL until the first non-NULL value).

    The sum is first reduced to one row per (partition, time) with map-side
    combine, the window runs over those per-time totals, and the result is
    joined back.  A partition with a huge number of rows therefore never sorts
    all of them in one task: the window only sees one row per distinct time.
    """
    keys = [*partition_by, order_by]
    per_time = df.groupBy(*keys).agg(F.sum(value).alias("_step"))
    w = (Window.partitionBy(*partition_by).orderBy(order_by)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = per_time.select(*[F.col(k).alias(f"_t{i}") for i, k in enumerate(keys)],
                             F.sum("_step").over(w).alias(name))
    same_key = [F.col(k).eqNullSafe(F.col(f"_t{i}")) for i, k in enumerate(keys)]
    cond = same_key[0]
    for c in same_key[1:]:
        cond = cond & c
    return df.join(totals, on=cond, how="inner").drop(*[f"_t{i}" for i in range(len(keys))])
