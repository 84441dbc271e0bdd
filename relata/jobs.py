"""Registry of the jobs that run over a data folder, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from relata.plans import audits, checks, cleaning, loading, normalization, sales, series, trends
from relata.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [audits, checks, cleaning, loading, normalization, sales, series, trends, streams]


def available_jobs() -> dict[str, Job]:
    """Every public function of the plan and streaming modules whose parameters
    are exactly ``(spark, data_dir)``."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if (inspect.isfunction(value) and value.__module__ == module.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(value).parameters) == ["spark", "data_dir"]):
                found[name] = value
    return dict(sorted(found.items()))
