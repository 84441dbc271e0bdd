"""Streaming: exactly-once ingest across stops, and late rows correcting running totals."""

from __future__ import annotations

import os
import time
from relata.schemas import CASE_SERIES
from relata.sources.tables import read_table
from relata.streaming.ingest import file_stream, ingest, ingest_until_caught_up
from relata.streaming.jobs import stream_daily_series_ingest, stream_vaccination_running_totals
from relata.streaming.running_totals import VaccinationTotals
from tests.oracle import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_ingest_job_reads_every_row_once(spark, data_dir):
    assert _rows(stream_daily_series_ingest(spark, data_dir)) == _rows(read_table(spark, data_dir, "case_series"))


def test_ingest_survives_stop_and_restart(spark, data_dir, tmp_dir):
    cases = read_table(spark, data_dir, "case_series")
    src, target, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/target", f"{tmp_dir}/ckpt"
    cases.repartition(4).write.parquet(src)
    query = ingest(file_stream(spark, src, CASE_SERIES, max_files_per_trigger=1), target, ckpt,
                   available_now=False)
    deadline = time.time() + 60
    while (query.lastProgress is None or query.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    cases.limit(50).write.mode("append").parquet(src)
    out = ingest_until_caught_up(spark, src, CASE_SERIES, target, ckpt, max_files_per_trigger=1)
    expected = spark.read.schema(CASE_SERIES).parquet(src)
    assert _rows(out) == _rows(expected)


def test_running_totals_before_any_input(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/cases")
    os.makedirs(f"{tmp_dir}/vacc")
    totals = VaccinationTotals(spark, f"{tmp_dir}/state", f"{tmp_dir}/ckpt")
    out = totals.run_until_caught_up(f"{tmp_dir}/cases", f"{tmp_dir}/vacc")
    assert out.count() == 0 and out.columns[-1] == "percentage_people_vaccinated"


def test_ingest_before_any_input(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/src")
    out = ingest_until_caught_up(spark, f"{tmp_dir}/src", CASE_SERIES, f"{tmp_dir}/t", f"{tmp_dir}/ck")
    assert out.count() == 0 and out.columns == CASE_SERIES.fieldNames()
