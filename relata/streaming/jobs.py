"""Streaming jobs over a data folder: the series files are the arriving input.

Table, state and progress of a job lie in a folder named for its source, so the next call
goes on where the last one stopped and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relata.schemas import CASE_SERIES
from relata.session import source_key, work_dir
from relata.sources.tables import table_path
from relata.streaming.ingest import ingest_until_caught_up
from relata.streaming.running_totals import VaccinationTotals


def stream_daily_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the case series files into a stored table, exactly once per row."""
    out = work_dir(spark, "stream_daily_series_ingest", source_key(data_dir))
    return ingest_until_caught_up(spark, table_path(data_dir, "case_series"), CASE_SERIES,
                                  f"{out}/case_series", f"{out}/_checkpoint")


def stream_vaccination_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep running vaccination totals current over both arriving series."""
    out = work_dir(spark, "stream_vaccination_running_totals", source_key(data_dir))
    totals = VaccinationTotals(spark, out, f"{out}/_checkpoint")
    return totals.run_until_caught_up(table_path(data_dir, "case_series"),
                                      table_path(data_dir, "vaccination_series"))

